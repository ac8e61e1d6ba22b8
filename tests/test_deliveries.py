"""Ingest of delivered files, written here as plain text; all records are made up."""

import datetime as dt
import glob
import tempfile

from lectern import jobs
from lectern.operators.quarantine import stage_valid
from lectern.plans import deliveries, loans
from lectern.sources.files import read_csv_with_header, write_csv


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(folder, name, text):
    with open(f"{folder}/{name}", "w") as file:
        file.write(text)


def _catalogue(spark):
    folder = _folder()
    spark.createDataFrame([(7, 1), (8, 1)], "chapter_id int, course_id int").write.parquet(f"{folder}/chapters.parquet")
    return folder


def test_view_files_with_three_fields(spark):
    folder, quarantine = _folder(), _folder()
    _write(folder, "views-2027-01-05.csv", '5,7,2027-01-05 10:00:00.5\n"5","7",2027-01-05 10:00:00.500\n\nx,7,2027-01-05 10:00:00\n'
           "5,9,2027-01-05 10:00:00\n5,7,2027-02-30 10:00:00\n5, 7,2027-01-05 10:00:00\n6,8,\"2027-01-05 11:00:00\"\n")
    _write(folder, "other.csv", "1,7,2027-01-05 10:00:00\n")
    got = jobs.ingest_view_files(spark, f"{folder}/views-*.csv", _catalogue(spark), quarantine=quarantine)
    name = "views-2027-01-05.csv"
    assert sorted(tuple(r) for r in got.collect()) == [
        (5, 7, dt.datetime(2027, 1, 5, 10, 0, 0, 500000), name), (6, 8, dt.datetime(2027, 1, 5, 11), name)]
    assert sorted(r.value for r in spark.read.parquet(quarantine).collect()) == [
        "5, 7,2027-01-05 10:00:00", "5,7,2027-02-30 10:00:00", "5,9,2027-01-05 10:00:00", "x,7,2027-01-05 10:00:00"]


def test_ranking_from_delivered_lines(spark):
    folder = _folder()
    lines = [("views-2027-01-05.csv", i, v) for i, v in enumerate(
        ["1,10,2027-01-05 10:00:00", '"1","10",x', "2,10,x", "1,20,x", "user,chapter,time", ""], 1)]
    lines += [("chapters.csv", 1, "10,1"), ("chapters.csv", 2, "20,2"), ("chapters.csv", 3, "21,2"), ("chapters.csv", 4, "22,2")]
    lines += [("titles.csv", 1, '1,"Say ""yes"", then "'), ("titles.csv", 2, "2,"), ("titles.csv", 3, "1,Later"), ("titles.csv", 4, "3,a,b")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, value string").write.parquet(f"{folder}/course_files.parquet")
    got = [tuple(r) for r in jobs.course_ranking_files(spark, folder).orderBy("position").collect()]
    assert got == [(1, 'Say "yes", then ', 20, 1), (2, None, 2, 2)]


def test_doubled_quotes_and_line_breaks_in_csv_fields(spark):
    folder = _folder()
    _write(folder, "a.csv", 'id,note\n1,"said ""yes"", then left"\n2,"two\nlines"\n')
    rows = read_csv_with_header(spark, folder, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("1", 'said "yes", then left'), ("2", "two\nlines")]


def test_unreadable_loan_ids_are_set_aside_as_written(spark):
    folder, quarantine = _folder(), _folder()
    columns = "loan_id,loan_amnt,term,int_rate,grade,loan_status,issue_d,inq_last_6mths\n"
    _write(folder, "loans.csv", columns + "".join(f"{i},8000, 36 months,9.5%,B,Current,Dec-2013,0\n" for i in ("12", "12", "L-1", "L-2", "")))
    clean = jobs.ingest_loan_csv(spark, folder, quarantine=quarantine)
    assert [r.loan_id for r in clean.collect()] == [12]
    assert sorted(r.loan_id or "" for r in spark.read.parquet(quarantine).collect()) == ["", "L-1", "L-2"]
    assert loans.ingest_loan_records(spark.createDataFrame(
        [(3, "1", "36 months", "1%", "A", "Current", "Dec-2013\n", "0")],
        "loan_id bigint, loan_amnt string, term string, int_rate string, grade string, loan_status string, issue_d string, "
        "inq_last_6mths string"))[0].count() == 0


def test_enrichment_exports_are_written(spark, data_root):
    csv, json = _folder(), _folder()
    rows = jobs.loan_enrichment(spark, f"{data_root}/sf0.001", csv_folder=csv, json_folder=json).count()
    assert read_csv_with_header(spark, csv).count() == spark.read.json(json).count() == rows > 0
    assert glob.glob(f"{csv}/part-*.csv")


def test_monthly_report_from_text_equals_the_table_report(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = {tuple(r) for r in jobs.log_monthly_counts(spark, folder).collect() if r.level is not None}
    found = {tuple(r) for r in jobs.log_monthly_report_text(spark, folder).collect()}
    assert {r for r in found if r[0]} == table


def test_title_lines(spark):
    lines = spark.createDataFrame([(1, '5,"a ""b"", c "'), (2, "6,plain "), (3, "x,no"), (4, '7,""'), (5, "8"), (6, '9,"a"b"'),
                                   (7, '10,"'), (8, '11,"""'), (9, '12,""""'), (10, "13,a,b"), (11, '14,a"b'), (12, "15,")],
                                  "line_no bigint, value string")
    found = {r.course_id: r.title for r in deliveries.titles_from_lines(lines).collect()}
    assert found == {5: 'a "b", c ', 6: "plain ", 7: None, 12: '"', 14: 'a"b', 15: None}


def test_titles_of_a_megabyte(spark):
    long = 'ab ""c"", ' * 100_000
    lines = spark.createDataFrame([(1, f'1,"{long}"'), (2, "2," + "x" * 1_000_000)], "line_no bigint, value string")
    found = {r.course_id: r.title for r in deliveries.titles_from_lines(lines).collect()}
    assert found == {1: long.replace('""', '"'), 2: "x" * 1_000_000}


def test_log_files_keep_every_value(spark):
    rows = [(None, "2024-3-1 1:02:03"), ("", ""), (" WARN ", "2024-3-1 1:02:03"), ("a,b", 'say "x"'), ("two\nlines", "2024-4-1 1:02:03"),
            ("\r\n", "\\"), ("level", "datetime"), ("level", "2024-4-1 1:02:03"), ("#x", None)]
    folder = _folder()
    write_csv(spark.createDataFrame(rows, "level string, datetime string").repartition(2), f"{folder}/log")
    back = read_csv_with_header(spark, f"{folder}/log", multi_line=True).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    clean = jobs.ingest_app_log_csv(spark, f"{folder}/log", quarantine=f"{folder}/bad", multi_line=True)
    assert sorted(r.level for r in clean.collect()) == [" WARN ", "level", "two\nlines"]
    assert spark.read.parquet(f"{folder}/bad").count() == 5
    assert sorted(map(tuple, jobs.log_monthly_report_csv(spark, f"{folder}/log", multi_line=True).collect())) == [
        (" WARN ", "March", 3, 1), ("level", "April", 4, 1), ("two\nlines", "April", 4, 1)]


def test_an_ingest_computes_its_input_once(spark):
    rows = spark.range(100).selectExpr("id", "id % 3 AS rest")
    good, bad = stage_valid(rows, rows["rest"] == 1)
    assert (good.count(), bad.count(), good.columns) == (33, 67, ["id", "rest"])
    for part in (good, bad):  # both read the staged table, not the range
        assert all("/staged-" in file for file in part.inputFiles())
