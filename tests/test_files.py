"""File-based ingest: CSV and JSON round trips through new folders."""

import tempfile

from pyspark.sql import functions as F

from lectern import jobs
from lectern.sources.files import (read_csv_typed, read_json_records, read_text_lines,
                                   read_word_list, rows_to_json, write_csv, write_json)
from lectern.sources.tables import COURSE_TITLES, EXAM_RESULTS
from tests.oracle import normalized


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_app_log_csv_ingest_matches_table_ingest(spark, data_root):
    d = f"{data_root}/sf0.01"
    folder = _folder()
    # concatenated CSV files: every part file carries its own header line
    logs = spark.read.parquet(f"{d}/app_logs.parquet").repartition(4)
    write_csv(logs, folder)
    from_csv = jobs.ingest_app_log_csv(spark, folder)
    assert normalized(from_csv.collect()) == normalized(jobs.ingest_app_logs(spark, d).collect())


def test_titles_keep_commas_quotes_and_trailing_spaces(spark):
    folder = _folder()
    # course titles made up for the test
    titles = [(1, "Intro, part 1"), (2, 'The "best" course '), (3, "Café ")]
    write_csv(spark.createDataFrame(titles, COURSE_TITLES), folder, header=False, single_file=True)
    back = read_csv_typed(spark, folder, COURSE_TITLES).collect()
    assert sorted(tuple(r) for r in back) == titles


def test_exam_json_files_round_trip(spark, data_root):
    d = f"{data_root}/odd"
    folder = _folder()
    exams = spark.read.schema(EXAM_RESULTS).parquet(f"{d}/exam_results.parquet")
    write_json(exams, folder)
    assert normalized(read_json_records(spark, folder, EXAM_RESULTS).collect()) == normalized(exams.collect())
    assert rows_to_json(exams).count() == exams.count()


def test_csv_export_of_chosen_columns_and_word_list(spark):
    folder = _folder()
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", None)], "id int, name string, other string")
    write_csv(df, folder, ["id", "name"])
    back = spark.read.option("header", True).csv(folder)
    assert back.columns == ["id", "name"] and back.count() == 2
    words = _folder()
    spark.createDataFrame([("the",), ("THE",), ("of ",)], "value string").coalesce(1).write.text(words)
    assert sorted(r.word for r in read_word_list(spark, words).collect()) == ["THE", "of ", "the"]
    assert read_text_lines(spark, words).count() == 3


def test_loan_enrichment_exports(spark, data_root):
    csv_folder, json_folder = _folder(), _folder()
    out = jobs.loan_enrichment(spark, f"{data_root}/sf0.001", csv_folder=csv_folder,
                               json_folder=json_folder)
    assert spark.read.option("header", True).csv(csv_folder).count() == out.count()
    assert spark.read.json(json_folder).count() == out.count()


def test_command_line_writes_a_report(spark, data_root):
    from lectern.__main__ import available_jobs, main
    assert {"course_ranking", "log_level_monitor", "ingest_app_logs"} <= set(available_jobs())
    out = _folder()
    main(["course_sizes", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() == jobs.course_sizes(spark, f"{data_root}/sf0.001").count()


def test_typed_csv_fails_fast_on_a_bad_id(spark):
    import pytest
    folder = _folder()
    spark.createDataFrame([("1", "Intro"), ("x2", "Broken id")], "a string, b string") \
        .coalesce(1).write.csv(folder)
    with pytest.raises(Exception):
        read_csv_typed(spark, folder, COURSE_TITLES).collect()
    lenient = read_csv_typed(spark, folder, COURSE_TITLES, mode="PERMISSIVE").collect()
    assert sorted((r.course_id, r.title) for r in lenient if r.course_id is not None) == [(1, "Intro")]


def test_stop_list_from_a_text_file(spark, data_root):
    d = f"{data_root}/sf0.01"
    words = _folder()
    spark.read.parquet(f"{d}/boring_words.parquet").select(F.col("word").alias("value")) \
        .coalesce(1).write.text(words)
    from_file = jobs.content_word_counts(spark, d, stop_list_path=words)
    assert normalized(from_file.collect()) == normalized(jobs.content_word_counts(spark, d).collect())


def test_default_model_saves_and_reloads(spark, data_root):
    from pyspark.ml import PipelineModel
    from lectern.plans.loan_model import score_open_loans
    d = f"{data_root}/sf0.01"
    model_folder, report = _folder(), _folder()
    scores = jobs.loan_default_model(spark, d, report_folder=report, model_folder=model_folder)
    assert spark.read.json(report).first().area_under_roc >= 0.62
    again = score_open_loans(PipelineModel.load(model_folder), spark.read.parquet(f"{d}/loan_records.parquet"))
    assert normalized(again.collect()) == normalized(scores.collect())
    assert scores.where("default_probability < 0 OR default_probability > 1").count() == 0
