"""Reports on small invented tables, compared with rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lectern.plans import courses, exams, learners, loans, logs, text

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(df, want):
    assert _rows(df) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def views(spark):
    # Chapter 12 is listed in courses 1 and 2, chapter 99 in none.
    rows = [(7, 11, "2024-05-01 23:59:59", "views-2024-05-01.csv"),
            (7, 11, "2024-05-01 23:59:59", "views-2024-05-01.csv"),
            (7, 12, "2024-05-02 00:00:00", "views-2024-05-02.csv"),
            (8, 12, "2024-05-01 08:00:00", "views-2024-05-02.csv"),
            (8, 99, "2024-05-02 09:00:00", "views-2024-05-02.csv"),
            (9, 99, "2024-05-02 09:00:00", "late.csv"),
            (None, 12, "2024-05-02 10:00:00", "views-2024-05-02.csv"),
            (None, None, "2024-05-02 10:00:00", "late.csv"),
            (None, None, "2024-05-02 11:00:00", "late.csv")]
    return (spark.createDataFrame(rows, "user_id bigint, chapter_id int, viewed_at string, source_file string")
            .withColumn("viewed_at", F.to_timestamp("viewed_at")))


@pytest.fixture(scope="module")
def chapters(spark):
    return spark.createDataFrame([(11, 1), (12, 1), (12, 2), (21, 2), (22, 2), (23, 2), (23, 2)],
                                 "chapter_id int, course_id int")


def test_learner_progress(views, chapters):
    # Viewer 7: 2 of 2 and 1 of 5 chapters; viewer 8: 1 of 2 (exactly half) and 1 of 5.
    _same(courses.learner_progress(views, chapters), [(7, 2, 1, 10), (8, 2, 0, 2)])


def test_daily_course_views(views, chapters):
    _same(courses.daily_course_views(views, chapters), [
        (1, D(2024, 5, 1), 3, 2), (1, D(2024, 5, 2), 2, 1), (2, D(2024, 5, 1), 1, 1), (2, D(2024, 5, 2), 2, 1)])


def test_top_viewers(views):
    _same(courses.top_viewers(views), [(7, 3, 2, 1), (8, 2, 2, 2), (9, 1, 1, 3)])
    _same(courses.top_viewers(views.where("user_id > 7").dropDuplicates(["user_id"])).select("user_id", "position"),
          [(8, 1), (9, 2)])


def test_view_file_audit(views):
    _same(courses.view_file_audit(views), [
        ("views-2024-05-01.csv", 2, 1, 0, 0), ("views-2024-05-02.csv", 4, 0, 1, 1), ("late.csv", 3, 0, 2, None)])


def test_distinct_chapter_views(views):
    _same(courses.distinct_chapter_views(views), [
        (7, 11), (7, 12), (8, 12), (8, 99), (9, 99), (None, 12), (None, None)])


def test_learner_reports(spark, views):
    people = spark.createDataFrame([(7, " Ada", "2024-01-31 23:59:59"), (9, None, "2024-02-01 00:00:00"),
                                    (10, "Cy", "2024-02-29 12:00:00")], "user_id bigint, name string, joined_at string")
    people = people.withColumn("joined_at", F.to_timestamp("joined_at"))
    _same(learners.known_learner_visits(views, people), [(7, 3, " Ada"), (9, 1, None)])
    _same(learners.learner_cohorts(people, views), [(D(2024, 1, 1), 1, 1), (D(2024, 2, 1), 2, 1)])


def test_log_reports_by_year(spark):
    raw = spark.createDataFrame([
        ("level", "datetime"), ("ERROR", "2024-3-7 9:05:30"), ("ERROR", "2024-3-7 9:05:30"), ("error", "2024-3-8 1:00:00"),
        ("INFO", "2025-3-1 0:00:00"), ("FATAL", "2025-3-31 23:59:59"), ("INFO", "2025-13-1 0:00:00"),
        (None, "2025-3-1 0:00:00"), ("INFO", None)], "level string, datetime string")
    _same(logs.log_year_month_counts(raw), [
        ("ERROR", 2024, 3, 2), ("error", 2024, 3, 1), ("INFO", 2025, 3, 1), ("FATAL", 2025, 3, 1)])
    _same(logs.log_error_share_by_month(raw), [(2024, 3, 3, 2, 2 / 3), (2025, 3, 2, 1, 0.5)])


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame([
        (5, "Biology", "2007", "90", "A"), (5, "Biology", "2007", "90", "A"), (4, "Biology", " 2007", "60 ", "B"),
        (3, "French", "2008", "90", "C"), (3, "French", "2007", "90", "C"), (2, "French", "2008", "9O", "D"),
        (1, "French", "junk", "40", "A+"), (1, None, "2007", "101", "A"), (6, "french", "2007", "70", None)],
        "student_id bigint, subject string, year string, score string, grade string")


def test_exam_subject_year_stats(results):
    # Scores 90, 90 and 60 deviate from their mean of 80 by 10, 10 and -20.
    got = {(r.subject, r.year): (r.results, r.mean_score, r.std_dev) for r in
           exams.exam_subject_year_stats(results).collect()}
    assert got.pop(("Biology", 2007)) == (3, 80.0, pytest.approx(300 ** 0.5))
    assert got == {("French", 2008): (1, 90.0, None), ("French", 2007): (1, 90.0, None), ("french", 2007): (1, 70.0, None)}


def test_top_exam_result_breaks_ties(results):
    _same(exams.top_exam_result(results.where("score <> '101'")), [(3, "French", 2007, 90, "C")])
    _same(exams.top_exam_result(results.where("score = '9O'")), [])


def test_exam_pass_rates(results):
    _same(exams.exam_pass_rates(results), [
        ("Biology", 2007, 3, 2, 2 / 3), ("French", 2007, 1, 1, 1.0), ("French", 2008, 2, 1, 0.5)])


def test_exam_grade_matrix(results):
    _same(exams.exam_grade_matrix(results), [
        ("Biology", 0, 2, 1, 0, 0, 0), ("French", 1, 0, 0, 2, 1, 0), ("french", 0, 0, 0, 0, 0, 0)])


def test_exam_ingest_keeps_bad_rows_as_delivered(results):
    clean, bad = exams.ingest_exam_results(results)
    _same(clean, [(5, "Biology", 2007, 90, "A"), (5, "Biology", 2007, 90, "A"), (4, "Biology", 2007, 60, "B"),
                  (3, "French", 2008, 90, "C"), (3, "French", 2007, 90, "C")])
    _same(bad, [(2, "French", "2008", "9O", "D"), (1, "French", "junk", "40", "A+"),
                (1, None, "2007", "101", "A"), (6, "french", "2007", "70", None)])


def test_loan_reports(spark):
    rows = [(1, "8000", "A", "Dec-2013", "Current"), (1, "8000", "A", "Dec-2013", "Current"),
            (2, "8000.5", "A", "Dec-13", "Default"), (3, "n/a", None, "May-2014", "Charged Off"),
            (4, "25000", "B", None, "Fully Paid"), (5, "25000", "B", "May-2014", None), (6, "15000", "A", "Jun-2014", "Current")]
    records = spark.createDataFrame(rows, "loan_id bigint, loan_amnt string, grade string, issue_d string, loan_status string")
    _same(loans.loan_tier_summary(records), [("Renault Kwid", 2, 8000.0), ("Nissan NV350", 2, 23000.5)])
    _same(loans.loan_status_by_grade(records), [
        ("A", "Current", 2), ("A", "Default", 1), (None, "Charged Off", 1), ("B", "Fully Paid", 1), ("B", None, 1)])
    _same(loans.loan_issue_year_summary(records), [(2013, 2, 1, 0.5), (2014, 3, 1, 1 / 3)])


def test_word_reports(spark):
    lines = spark.createDataFrame([(1, 1, "Running, running THIS"), (1, 2, None), (2, 1, "this  tame\tday"), (2, 2, "the day")],
                                  "doc_id bigint, line_no int, value string")
    _same(text.keyword_counts_by_file(lines), [(1, "running", 2), (1, "this", 1), (2, "this", 1)])
    stop = spark.createDataFrame([("this",), ("THE",), ("the",), ("absent",)], "word string")
    assert [tuple(r)[:2] for r in text.stop_word_counts(lines, stop).collect()] == [("the", 1), ("this", 2)]
