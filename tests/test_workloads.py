"""Small hand-built inputs for the log, exam, loan, text and lookup transforms."""

import contextlib
import datetime as dt
import io
import json
import math

from pyspark.sql import functions as F

from lectern.functions.rules import register_sql_functions
from lectern.functions.parsing import decimal_text, integer_text, parse_log_datetime
from lectern.operators.joins import lookup_with_default
from lectern.plans import exams, loans, logs, text
from lectern.plans.loan_model import train_default_model

# Log rows, exam results, loans and subtitle lines below are made up for the tests,
# with deliberately malformed values among them.
LOGS = [("DEBUG", "2024-3-7 08:10:05"), ("ERROR", "2024-3-7 21:40:00"), ("ERROR", "2024-3-7 9:05:30"),
        ("WARN", "2025-8-2 17:00:01"), ("ERROR", "2025-8-30 23:59:59"), ("level", "datetime"),
        (None, "2025-8-2 17:00:01"), ("WARN", "2024-2-31 10:00:00"), ("WARN", " 2024-3-7 10:00:00"),
        ("WARN", "2024-3-7T10:00:00"), ("WARN", "2024-3-7 7:15:00 PM"), ("WARN", "2024-13-01 10:00:00"), ("WARN", None)]


def _logs(spark):
    return spark.createDataFrame(LOGS, "level string, datetime string")


def test_log_ingest_drops_headers_and_quarantines_bad_rows(spark):
    clean, bad = logs.ingest_app_logs(_logs(spark))
    assert clean.count() == 5
    assert bad.count() == len(LOGS) - 5 - 1


def test_log_monthly_counts_in_calendar_order(spark):
    got = [tuple(r) for r in logs.log_monthly_counts(_logs(spark)).collect()]
    assert got == [("DEBUG", "March", 1), ("ERROR", "March", 2), ("ERROR", "August", 1), ("WARN", "August", 1)]
    sql = [tuple(r) for r in logs.log_monthly_counts_sql(spark, _logs(spark)).collect()]
    number = {"March": 3, "August": 8}
    assert sql == [(level, month, number[month], total) for level, month, total in got]


def test_log_month_matrices(spark):
    matrix = {r.level: r.asDict() for r in logs.log_month_matrix(_logs(spark)).collect()}
    assert (matrix["WARN"]["March"], matrix["ERROR"]["March"], matrix["DEBUG"]["May"]) == (0, 2, 0)
    found = logs.log_month_pivot_discovered(_logs(spark))
    assert found.columns == ["level", "August", "March"]
    assert {r.level: (r.August, r.March) for r in found.collect()}["DEBUG"] == (None, 1)


def test_log_times_are_sorted_lists(spark):
    got = {(r.level, r.log_date): r.times for r in logs.log_times_by_level_day(_logs(spark)).collect()}
    assert got[("ERROR", dt.date(2024, 3, 7))] == [dt.datetime(2024, 3, 7, 9, 5, 30),
                                                   dt.datetime(2024, 3, 7, 21, 40)]


def test_parsers_reject_near_misses(spark):
    df = spark.createDataFrame([(" 72",), ("87.5",), ("9O",), ("",), (None,), ("100 ",), ("\t5\n",)], "t string")
    assert [r[0] for r in df.select(integer_text("t")).collect()] == [72, None, None, None, None, 100, 5]
    amounts = spark.createDataFrame([("8000.5",), ("12,000",), ("n/a",), ("9e3",), ("",)], "t string")
    assert [r[0] for r in amounts.select(decimal_text("t")).collect()] == [8000.5, None, None, 9000.0, None]
    times = spark.createDataFrame([("2024-2-29 23:59:59",), ("2023-2-29 10:00:00",), ("2024-1-1 24:00:00",)], "t string")
    for fast in (False, True):
        assert [r[0] for r in times.select(parse_log_datetime("t", fast)).collect()] == [
            dt.datetime(2024, 2, 29, 23, 59, 59), None, None]


EXAMS = [(1, "Biology", "2007", "80", "A"), (2, "Biology", "2007", "70", "B"),
         (3, "French", "2006", "100", "A+"), (4, "French", "2006", "9", "E"),
         (5, "Modern Art", "2006", "55", "C"), (6, "Modern Art", "2007", "85", "A"),
         (7, "BIOLOGY", " 2008", "abs", "a"), (8, None, "2007", "60", None)]


def _exams(spark):
    return spark.createDataFrame(EXAMS, "student_id bigint, subject string, year string, score string, grade string")


def test_exam_flags(spark):
    got = {r.student_id: (r.passed, r.qualified, r.top_grade) for r in exams.exam_outcomes(_exams(spark)).collect()}
    assert got[1] == (True, True, False) and got[2] == (False, False, False)
    assert got[3] == (True, True, True) and got[4] == (False, False, False)
    assert got[5] == (True, True, False) and got[6] == (True, False, False)
    assert got[7] == (False, False, False) and got[8] == (None, None, None)


def test_pass_rules_by_name_match_expressions(spark):
    register_sql_functions(spark)
    df = _exams(spark)
    by_name = df.select("student_id", F.call_function("has_passed", "grade", "subject").alias("p"),
                        F.call_function("is_qualified", "grade", "subject").alias("q"))
    flags = exams.exam_outcomes(df).select("student_id", F.col("passed").alias("p"),
                                           F.col("qualified").alias("q"))
    assert sorted(by_name.collect()) == sorted(flags.collect())
    assert spark.sql("SELECT month_num('April'), month_num('april')").first() == (4, None)


def test_exam_stats(spark):
    stats = {r.subject: r.asDict() for r in exams.exam_subject_stats(_exams(spark)).collect()}
    assert (stats["French"]["max_score"], stats["French"]["min_score"]) == (100, 9)
    assert stats["French"]["2006_average"] == 54.5 and stats["French"]["2006_std_dev"] == 64.35
    assert stats["Biology"]["2007_std_dev"] == 7.07 and stats["Modern Art"]["2006_std_dev"] is None
    assert exams.french_max_score(spark, _exams(spark)).first().max_score == 100
    recent = exams.modern_art_recent_results(_exams(spark)).collect()
    assert [r.student_id for r in recent] == [6]


def test_exam_json_is_compact_and_round_trips(spark):
    rows = exams.exam_rows_to_json(_exams(spark)).collect()
    assert json.loads(rows[-1].value) == {"student_id": 8, "year": "2007", "score": "60"}
    assert rows[0].value == '{"student_id":1,"subject":"Biology","year":"2007","score":"80","grade":"A"}'
    folder = f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/exam-json-test"
    back = exams.exam_json_round_trip(spark, _exams(spark), folder)
    assert sorted(back.collect()) == sorted(_exams(spark).collect())


def test_exam_quantiles_match_sorted_positions(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/exam_results.parquet")
    got = {r.subject: (r.median_score, r.p90_score) for r in exams.approx_exam_score_quantiles(df).collect()}
    typed = exams.typed_scores(df).where("subject IS NOT NULL AND score IS NOT NULL")
    for subject, scores in typed.groupBy("subject").agg(F.sort_array(F.collect_list("score"))).collect():
        n = len(scores)
        for q, value in zip((0.5, 0.9), got[subject]):
            target = -(-int(q * n * 1000) // 1000)
            window = {scores[i - 1] for i in range(max(1, int(target - 0.01 * n)), min(n, int(target + 0.01 * n)) + 1)}
            assert value in window


LOANS = [(1, "25000", " 60 months", "A", "Dec-2013", "Current", "1"),
         (2, "15001", " 36 months", "C", "Jan-12", "Current", "0"),
         (3, "15000", " 36 months", "D", "Mar-2012", "Charged Off", "2"),
         (4, "8000", " 36 months", None, "Mar-2012", "Current", None),
         (5, None, "n/a", "B", "Mar-2012", "Current", "3"),
         (6, "9000", " 36 months", "A", "Mar-2012", "Fully Paid", "0"),
         (7, "9000", " 36 months", "A", "Mar-2012", None, "0")]


def _loans(spark):
    df = spark.createDataFrame(LOANS, "loan_id bigint, loan_amnt string, term string, grade string, "
                                      "issue_d string, loan_status string, inq_last_6mths string")
    for c in ("int_rate", "sub_grade", "emp_title", "annual_inc", "purpose", "addr_state", "desc"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_loan_enrichment_columns(spark):
    out = loans.loan_enrichment(_loans(spark), dt.date(2019, 3, 5))
    got = {r.loan_id: r for r in out.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert [(got[i].term_years, got[i].end_label, got[i].car_model, got[i].credit_score, got[i].resale_value)
            for i in range(1, 6)] == [(5, "Dec2018", "Nissan Micra", "Good", 833),
                                      (3, "Jan15", "Nissan Sunny", "Good", 500),
                                      (3, "Mar2015", "Nissan NV350", "Bad", 500),
                                      (3, "Mar2015", "Renault Kwid", "Bad", 266),
                                      (None, None, "Renault Kwid", "Good", None)]
    assert got[1].run_date == "2019-3-5" and got[1].horizon_date == dt.date(2042, 11, 9)
    assert all(r.installments_paid - r.installments_defaulted == 5 for r in got.values())
    again = {r.loan_id: (r.age, r.installments_paid) for r in
             loans.loan_enrichment(_loans(spark).repartition(3), dt.date(2019, 3, 5)).collect()}
    assert again == {i: (r.age, r.installments_paid) for i, r in got.items()}


def test_loan_ingest_quarantine_and_model(spark, data_root):
    clean, bad = loans.ingest_loan_records(_loans(spark))
    assert clean.count() + bad.count() == len(LOANS)
    assert {r.loan_id: r.issue_month for r in clean.collect()}[2] == dt.date(2012, 1, 1)
    records = spark.read.parquet(f"{data_root}/sf0.01/loan_records.parquet")
    _, auc = train_default_model(records)
    assert auc >= 0.62


SUBTITLES = [(1, 1, "00:01 --> 00:02"), (1, 2, ""), (1, 3, "This Docker,  this SPRING!"),
             (2, 1, "spring-boot isn't running"), (2, 2, None)]


def _subtitles(spark):
    return spark.createDataFrame(SUBTITLES, "doc_id bigint, line_no int, value string")


def test_keyword_counts(spark):
    got = [tuple(r) for r in text.keyword_counts(_subtitles(spark)).collect()]
    assert got == [("docker", 1), ("running", 1), ("spring", 1), ("this", 2)]
    words = spark.createDataFrame([(w,) for w in text.DEFAULT_KEYWORDS], "word string")
    other = {tuple(r) for r in text.listed_word_counts(_subtitles(spark), words, "drop").collect()}
    assert other == {("isnt", 1), ("springboot", 1)}


def test_top_and_rare_words(spark):
    stop = spark.createDataFrame([("this",), ("THIS",), ("spring ",)], "word string")
    top = [tuple(r) for r in text.top_content_words(_subtitles(spark), stop).collect()]
    assert top[0] == ("docker", 1, 1) and ("this", 2, 1) not in top
    rare = [r.word for r in text.rare_words(_subtitles(spark), stop, k=2).collect()]
    assert rare == ["docker", "isnt"]


def test_lookup_with_default(spark):
    # visitor names made up for the test
    visits = spark.createDataFrame([(21, 5), (22, 7), (40, 2)], "user_id int, visits int")
    users = spark.createDataFrame([(21, "Mira"), (22, "Tove Lund"), (23, "Unseen")], "user_id int, name string")
    got = sorted(tuple(r) for r in lookup_with_default(visits, users, "user_id", "name", "blank").collect())
    assert got == [(21, 5, "MIRA"), (22, 7, "TOVE LUND"), (40, 2, "BLANK")]


def test_log_rows_from_text_lines(spark):
    lines = spark.createDataFrame([("level,datetime",), ("ERROR,2024-3-7 21:40:00,worker 3",),
                                   ("level,datetime",), ("INFO",)], "value string")
    got = [tuple(r) for r in logs.log_rows_from_lines(lines).collect()]
    assert got == [("ERROR", "2024-3-7 21:40:00"), ("INFO", None)]


def test_semi_and_anti_joins_split_their_input(spark):
    from lectern.operators.joins import drop_listed, keep_listed
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4), ("c", 5)], "word string, n int")
    listed = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "word string")
    kept = sorted(r.n for r in keep_listed(rows, listed).collect())
    dropped = sorted(r.n for r in drop_listed(rows, listed).collect())
    assert kept == [1, 3, 5] and dropped == [2, 4]


def test_broadcast_only_within_rows_and_bytes(spark):
    from lectern.operators.joins import broadcast_if_small
    small = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "id int, name string")

    def broadcast_marked(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(True)
        return "strategy=broadcast" in out.getvalue()

    assert broadcast_marked(broadcast_if_small(small))
    assert not broadcast_marked(broadcast_if_small(small, max_rows=99))
    assert not broadcast_marked(broadcast_if_small(small, max_bytes=100 * 18 - 1))
    assert broadcast_marked(broadcast_if_small(small, max_bytes=100 * 18))


def test_level_and_token_counts_of_colon_lines(spark):
    # 'LEVEL: message' lines made up for the test
    lines = spark.createDataFrame([("DEBUG: cache warm after 5 s",), ("ERROR: disk full",), ("ERROR: disk still full",)], "value string")
    levels = {r.level: r.lines for r in logs.log_level_counts(lines, separator=":").collect()}
    assert levels == {"DEBUG": 1, "ERROR": 2}
    tokens = logs.log_word_counts(lines)
    assert tokens.agg(F.sum("occurrences")).first()[0] == 11
    assert lines.select(F.explode(F.split("value", " "))).count() == 13


def test_amount_totals_and_roots_on_small_numbers(spark):
    rows = [(1, "2.25"), (2, " 16"), (3, "0.81"), (4, "10000.5"), (5, "n/a"), (6, None)]
    df = spark.createDataFrame(rows, "loan_id bigint, loan_amnt string")
    totals = loans.loan_amount_totals(df).first()
    assert (totals.rows, totals.valid_amounts) == (6, 4)
    assert abs(totals.amount_total - 10019.56) < 1e-9
    roots = {r.loan_id: r.amount_root for r in loans.loan_amount_roots(df).collect()}
    assert [round(roots[i], 4) for i in (1, 2, 3, 4)] == [1.5, 4.0, 0.9, 100.0025]


def test_empty_inputs_give_empty_reports(spark):
    from lectern.plans import courses
    from lectern.sources.tables import APP_LOGS, CHAPTER_VIEWS, CHAPTERS, COURSE_TITLES, EXAM_RESULTS
    views = spark.createDataFrame([], CHAPTER_VIEWS)
    chapters = spark.createDataFrame([(1, 1)], CHAPTERS)
    titles = spark.createDataFrame([(1, "T")], COURSE_TITLES)
    assert courses.course_ranking(views, chapters, titles).count() == 0
    assert courses.approx_course_viewers(views, chapters).count() == 0
    assert exams.exam_subject_stats(spark.createDataFrame([], EXAM_RESULTS)).count() == 0
    assert logs.log_month_pivot_discovered(spark.createDataFrame([], APP_LOGS)).count() == 0
    assert logs.log_times_by_level_day(spark.createDataFrame([], APP_LOGS)).count() == 0


def test_subject_stats_in_sql_match_the_dataframe_form(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/exam_results.parquet")
    years = list(range(2003, 2013))
    wide = exams.exam_subject_stats(df, years)
    sql = exams.exam_subject_stats_sql(spark, df, years)
    assert sql.columns == wide.columns
    assert sorted(sql.collect()) == sorted(wide.collect())


def test_lookup_join_inner_and_left(spark):
    from lectern.operators.joins import lookup_join
    # visitor names made up for the test
    visits = spark.createDataFrame([(31, 6), (32, 3), (50, 8), (31, 2)], "user_id int, visits int")
    users = spark.createDataFrame([(31, "Noor"), (32, "Ilse"), (33, "Unseen")], "user_id int, name string")
    inner = sorted(tuple(r) for r in lookup_join(visits, users, "user_id").collect())
    assert inner == [(31, 2, "Noor"), (31, 6, "Noor"), (32, 3, "Ilse")]
    left = lookup_join(visits, users, "user_id", "left", max_rows=1)
    assert left.count() == 4 and left.where("name IS NULL").count() == 1


def test_installment_calendar_example(spark):
    # 1200 over 3 months without interest, and 1000 over 2 months at 1 % a month
    rows = [(1, "1200", " 3 months", "0%", "Dec-2013", None), (2, "1000", "2 months", "12%", "Dec-13", "Current"),
            (2, "1000", "2 months", "12%", "Dec-13", "Current"), (3, "500", "2 months", "n/a", "Dec-2013", "Current")]
    table = spark.createDataFrame(rows, "loan_id bigint, loan_amnt string, term string, int_rate string, issue_d string, "
                                        "loan_status string").selectExpr("*", "'A' AS grade", "'0' AS inq_last_6mths")
    got = {(r.due_month.isoformat(), r.loan_status): (r.installments, round(r.amount_due, 4))
           for r in loans.loan_installment_calendar(table).collect()}
    assert got == {("2014-01-01", None): (1, 400.0), ("2014-02-01", None): (1, 400.0), ("2014-03-01", None): (1, 400.0),
                   ("2014-01-01", "Current"): (1, 507.5124), ("2014-02-01", "Current"): (1, 507.5124)}


def test_search_index_weighs_words_by_rarity(spark):
    lines = spark.createDataFrame([(1, "Knots, and knots"), (2, "tides and ropes"), (2, "ropes"), (3, None), (4, "ropes")],
                                  "doc_id bigint, value string")
    stop = spark.createDataFrame([("and",), ("And",)], "word string")
    got = {(r.word, r.doc_id): (r.occurrences, r.files_with_word, round(r.weight, 6))
           for r in text.subtitle_search_index(lines, stop).collect()}
    assert got == {("knots", 1): (2, 1, round(2 * math.log(4), 6)), ("tides", 2): (1, 1, round(math.log(4), 6)),
                   ("ropes", 2): (2, 2, round(2 * math.log(2), 6)), ("ropes", 4): (1, 2, round(math.log(2), 6))}
