"""Stream jobs: equal to batch over several micro-batches, resumable, late-tolerant."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lectern.sources.tables import LOG_LINES, VIEW_RECORDS
from lectern.streaming import jobs as streams
from lectern.streaming.sources import parquet_files
from lectern.streaming.windows import (line_levels, rank_in_windows, weighted_views, window_counts,
                                       window_sums)
from tests.oracle import normalized


def _split_table(data_root, table, time_col, parts, folder):
    """Write a table's rows, in time order, as ``parts`` files named part-<i>.parquet."""
    rows = pq.read_table(f"{data_root}/sf0.01/{table}.parquet")
    rows = rows.take(pc.sort_indices(rows, sort_keys=[(time_col, "ascending")]))
    size = -(-rows.num_rows // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * size, size), f"{folder}/part-{i}.parquet")


def _made(folder):
    os.mkdir(folder)
    return folder


def _new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_sliding_counts_over_many_batches_equal_batch(spark, data_root):
    src, out = _new_folder(), _new_folder()
    _split_table(data_root, "log_lines", "arrived_at", 4, src)
    stream = parquet_files(spark, src, LOG_LINES, max_files_per_trigger=1)
    streams.start_level_windows(stream, out, trigger_interval=None).awaitTermination()
    got = streams.level_windows_table(spark, out, span=8)
    static = spark.read.schema(LOG_LINES).parquet(src)
    want = window_counts(line_levels(static), "arrived_at", "level", "2 minutes", "15 seconds")
    assert normalized(got.collect()) == normalized(want.collect())
    assert got.agg(F.sum("lines")).first()[0] == 8 * static.count()
    assert spark.read.parquet(f"{out}/output").select("batch_id").distinct().count() >= 4


def test_restart_resumes_without_loss_or_repeats(spark, data_root):
    src_all, src, out = _new_folder(), _new_folder(), _new_folder()
    _split_table(data_root, "log_lines", "arrived_at", 4, src_all)
    for i in range(2):
        os.link(f"{src_all}/part-{i}.parquet", f"{src}/part-{i}.parquet")
    streams.start_level_totals(parquet_files(spark, src, LOG_LINES), out,
                               trigger_interval=None).awaitTermination()
    for i in range(2, 4):
        os.link(f"{src_all}/part-{i}.parquet", f"{src}/part-{i}.parquet")
    streams.start_level_totals(parquet_files(spark, src, LOG_LINES), out,
                               trigger_interval=None).awaitTermination()
    got = streams.latest_rows(spark, f"{out}/output", streams.LEVEL_TOTALS, ["level"])
    want = line_levels(spark.read.parquet(src_all)).groupBy("level").count()
    assert normalized(got.collect()) == normalized(want.collect())


def test_windowed_streams_resume_without_loss_or_repeats(spark, data_root):
    lines, records, logs, views = (_new_folder() for _ in range(4))
    for number in range(2):  # the second start finds the first one's checkpoint and new files
        for table, folder in (("log_lines", lines), ("view_records", records)):
            part = F.pmod(F.xxhash64("*"), F.lit(2)) == number
            spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").where(part).write.mode("append").parquet(folder)
        streams.start_level_windows(parquet_files(spark, lines, LOG_LINES), logs, trigger_interval=None).awaitTermination()
        streams.start_view_totals(parquet_files(spark, records, VIEW_RECORDS), views, trigger_interval=None).awaitTermination()
    want = window_counts(line_levels(spark.read.parquet(lines)), "arrived_at", "level", "2 minutes", "15 seconds")
    assert normalized(streams.level_windows_table(spark, logs, span=8).collect()) == normalized(want.collect())
    want = window_sums(weighted_views(spark.read.parquet(records)), "record_ts", "record_value", "weight",
                       "1 minute", "30 seconds")
    assert normalized(streams.view_totals_table(spark, views).collect()) == normalized(want.collect())


def test_view_ingest_is_exactly_once_across_restarts(spark, data_root):
    src_all, src, out = _new_folder(), _new_folder(), _new_folder()
    _split_table(data_root, "view_records", "record_ts", 3, src_all)
    os.link(f"{src_all}/part-0.parquet", f"{src}/part-0.parquet")
    streams.start_view_ingest(parquet_files(spark, src, VIEW_RECORDS), out,
                              trigger_interval=None).awaitTermination()
    streams.start_view_ingest(parquet_files(spark, src, VIEW_RECORDS), out,
                              trigger_interval=None).awaitTermination()
    for i in (1, 2):
        os.link(f"{src_all}/part-{i}.parquet", f"{src}/part-{i}.parquet")
    streams.start_view_ingest(parquet_files(spark, src, VIEW_RECORDS), out,
                              trigger_interval=None).awaitTermination()
    table = spark.read.parquet(f"{out}/table")
    source = spark.read.schema(VIEW_RECORDS).parquet(src_all)
    assert table.count() == source.count()
    assert table.select("kafka_partition", "kafka_offset").distinct().count() == source.count()


T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_late_event_within_tolerance_is_counted(spark):
    src, out = _new_folder(), _new_folder()
    rows1 = [(_at(600), "WARN,Mon Jan 01 00:10:00 UTC 2024")]
    # a line whose event time is ten minutes behind the newest one, arriving next
    rows2 = [(_at(601), "WARN,Mon Jan 01 00:00:00 UTC 2024"),
             (_at(602), "warn,Mon Jan 01 00:00:00 UTC 2024")]
    spark.createDataFrame(rows1, LOG_LINES).write.parquet(f"{src}/a")
    spark.createDataFrame(rows2, LOG_LINES).write.parquet(f"{src}/b")
    stream = parquet_files(spark, f"{src}/*", LOG_LINES, max_files_per_trigger=1)
    streams.start_event_time_windows(stream, out, trigger_interval=None).awaitTermination()
    got = streams.event_windows_table(spark, out)
    assert got.agg(F.sum("lines")).first()[0] == 16
    assert got.select("level").distinct().collect() == [("WARN",)]


def test_view_windows_and_ranks_on_small_example(spark):
    src, out = _new_folder(), _new_folder()
    base = dt.datetime(2024, 1, 1, 0, 1, 0)
    rows = [("views", 0, i, None, v, base + dt.timedelta(seconds=s))
            for i, (v, s) in enumerate([("a", 0), ("a", 30), ("b", 45)])]
    spark.createDataFrame(rows, VIEW_RECORDS).write.parquet(src + "/v")
    streams.start_view_totals(parquet_files(spark, src + "/v", VIEW_RECORDS), out,
                              trigger_interval=None).awaitTermination()
    ranked = rank_in_windows(streams.view_totals_table(spark, out))
    got = sorted(((r.window_start - base).total_seconds(), r.record_value, r.total, r.rank)
                 for r in ranked.collect())
    assert got == [(-30.0, "a", 15, 1), (0.0, "a", 30, 1), (0.0, "b", 15, 2),
                   (30.0, "a", 15, 1), (30.0, "b", 15, 2)]


@pytest.mark.parametrize("job", ["log_level_monitor", "trending_views", "log_stream_ingest"])
def test_table_jobs_run_on_odd_rows(spark, data_root, job):
    assert getattr(streams, job)(spark, f"{data_root}/odd").count() > 0


def test_topic_records_decode_to_text_columns(spark):
    # rows shaped like the Kafka source's output, made up for the test
    raw = spark.createDataFrame(
        [("viewrecords", 3, 17, bytearray(b"42"), bytearray("Café course ".encode()), _at(5)),
         ("viewrecords", 0, 9, None, None, _at(6))],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    from lectern.streaming.sources import decode_topic_records
    got = [tuple(r) for r in decode_topic_records(raw).collect()]
    assert got == [("viewrecords", 3, 17, "42", "Café course ", _at(5)),
                   ("viewrecords", 0, 9, None, None, _at(6))]
    assert decode_topic_records(raw).schema == VIEW_RECORDS


def test_live_query_with_a_processing_time_trigger(spark, data_root):
    src, out = _new_folder(), _new_folder()
    _split_table(data_root, "log_lines", "arrived_at", 2, src)
    query = streams.start_level_totals(parquet_files(spark, src, LOG_LINES), out,
                                       trigger_interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.latest_rows(spark, f"{out}/output", streams.LEVEL_TOTALS, ["level"])
    want = line_levels(spark.read.parquet(src)).groupBy("level").count()
    assert normalized(got.collect()) == normalized(want.collect())


def test_last_live_leaderboard_of_each_window_is_the_final_one(spark, data_root):
    arrivals, src, out = _new_folder(), _new_folder(), _new_folder()
    _split_table(data_root, "view_records", "kafka_offset", 3, arrivals)
    for part in sorted(glob.glob(f"{arrivals}/*.parquet")):  # a stop and a restart after each file
        os.link(part, f"{src}/{os.path.basename(part)}")
        streams.start_live_leaderboards(parquet_files(spark, src, VIEW_RECORDS), out, trigger_interval=None).awaitTermination()
    boards = streams.read_batches(spark, f"{out}/output", streams.LEADERBOARD)
    assert boards.select("batch_id").distinct().count() == 3
    last = boards.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    got = boards.join(last, ["window_start", "batch_id"]).select(*streams.LEADERBOARD.fieldNames())
    want = streams.trending_views(spark, f"{data_root}/sf0.01")
    assert normalized(got.collect()) == normalized(want.collect())


def test_stream_over_an_empty_folder_gives_an_empty_table(spark):
    src, out = _new_folder(), _new_folder()
    streams.start_level_windows(parquet_files(spark, src, LOG_LINES), out,
                                trigger_interval=None).awaitTermination()
    assert streams.level_windows_table(spark, out).count() == 0
    streams.start_view_ingest(parquet_files(spark, src, VIEW_RECORDS), out + "/v",
                              trigger_interval=None).awaitTermination()
    from lectern.streaming.sinks import read_parquet_or_empty
    assert read_parquet_or_empty(spark, out + "/v/table", VIEW_RECORDS).count() == 0


def test_log_ingest_is_exactly_once_across_restarts(spark, data_root):
    src_all, src, out = _new_folder(), _new_folder(), _new_folder()
    _split_table(data_root, "log_lines", "arrived_at", 3, src_all)
    os.link(f"{src_all}/part-0.parquet", f"{src}/part-0.parquet")
    streams.start_log_ingest(parquet_files(spark, src, LOG_LINES), out,
                             trigger_interval=None).awaitTermination()
    for i in (1, 2):
        os.link(f"{src_all}/part-{i}.parquet", f"{src}/part-{i}.parquet")
    streams.start_log_ingest(parquet_files(spark, src, LOG_LINES), out,
                             trigger_interval=None).awaitTermination()
    typed = streams.read_batches(spark, f"{out}/typed", streams.TYPED_LOG_LINES)
    bad = spark.read.parquet(f"{out}/quarantine")
    source = spark.read.parquet(src_all)
    assert typed.count() + bad.count() == source.count()
    assert typed.select("batch_id").distinct().count() == 2
    from lectern.streaming.windows import parsed_log_lines
    want = parsed_log_lines(source).where("valid").select(*streams.TYPED_LOG_LINES.fieldNames())
    got = typed.drop("batch_id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compacted_updates_read_the_same(spark, data_root):
    from lectern.streaming.sinks import compact_updates
    src_all, src, out = _new_folder(), _new_folder(), _new_folder()
    _split_table(data_root, "log_lines", "arrived_at", 3, src_all)
    for i in range(3):
        os.link(f"{src_all}/part-{i}.parquet", f"{src}/part-{i}.parquet")
        streams.start_level_totals(parquet_files(spark, src, LOG_LINES), out,
                                   trigger_interval=None).awaitTermination()
        if i == 1:
            assert compact_updates(spark, f"{out}/output", streams.LEVEL_TOTALS, ["level"]) == 1
    got = streams.latest_rows(spark, f"{out}/output", streams.LEVEL_TOTALS, ["level"])
    want = line_levels(spark.read.parquet(src_all)).groupBy("level").count()
    assert normalized(got.collect()) == normalized(want.collect())
    assert os.path.isdir(f"{out}/output_snapshots/upto=1")


def test_table_stream_reads_a_file_or_a_folder_of_parts(spark, data_root):
    folder = _new_folder()
    spark.read.parquet(f"{data_root}/sf0.001/log_lines.parquet").repartition(3) \
        .write.parquet(f"{folder}/log_lines.parquet")
    from_parts = streams.log_level_monitor(spark, folder)
    from_file = streams.log_level_monitor(spark, f"{data_root}/sf0.001")
    assert normalized(from_parts.collect()) == normalized(from_file.collect())


def test_hours_late_rows_still_count_after_a_restart(spark, data_root):
    """Files of mixed times arrive in any order, the oldest last, with a restart after each."""
    parts, lines, records, logs, views, boards = (_new_folder() for _ in range(6))
    _split_table(data_root, "log_lines", "arrived_at", 4, parts)
    _split_table(data_root, "view_records", "record_ts", 4, _made(f"{parts}/views"))
    for number in (2, 3, 1, 0):
        os.link(f"{parts}/part-{number}.parquet", f"{lines}/part-{number}.parquet")
        os.link(f"{parts}/views/part-{number}.parquet", f"{records}/part-{number}.parquet")
        streams.start_level_windows(parquet_files(spark, lines, LOG_LINES), logs, trigger_interval=None).awaitTermination()
        streams.start_view_totals(parquet_files(spark, records, VIEW_RECORDS), views, trigger_interval=None).awaitTermination()
        streams.start_live_leaderboards(parquet_files(spark, records, VIEW_RECORDS), boards,
                                        trigger_interval=None).awaitTermination()
    want = window_counts(line_levels(spark.read.parquet(lines)), "arrived_at", "level", "15 seconds")
    assert normalized(streams.level_windows_table(spark, logs).collect()) == normalized(want.collect())
    totals = window_sums(weighted_views(spark.read.parquet(records)), "record_ts", "record_value", "weight",
                         "1 minute", "30 seconds")
    assert normalized(streams.view_totals_table(spark, views).collect()) == normalized(totals.collect())
    published = streams.read_batches(spark, f"{boards}/output", streams.LEADERBOARD)
    last = published.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    got = published.join(last, ["window_start", "batch_id"]).select(*streams.LEADERBOARD.fieldNames())
    want = rank_in_windows(totals).select(*streams.LEADERBOARD.fieldNames())
    assert normalized(got.collect()) == normalized(want.collect())


def test_a_repeated_batch_replaces_itself_and_snapshots_read_the_same(spark):
    from lectern.streaming.sinks import add_batch, added_sums, compact_sums
    out = f"{_new_folder()}/sums"
    rows = [[(_at(0), _at(15), "WARN", 2), (_at(7200), _at(7215), "INFO", 5)], [(_at(0), _at(15), "WARN", 1)]]
    first, second = (spark.createDataFrame(r, streams.LEVEL_WINDOWS) for r in rows)
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        add_batch(batch, out, batch_id)
    want = [(_at(0), _at(15), "WARN", 3), (_at(7200), _at(7215), "INFO", 5)]
    assert sorted(map(tuple, added_sums(spark, out, streams.LEVEL_WINDOWS, "lines").collect())) == want
    assert compact_sums(spark, out, streams.LEVEL_WINDOWS, "lines") == 1
    add_batch(second, out, 2)
    want[0] = (*want[0][:3], 4)
    assert sorted(map(tuple, added_sums(spark, out, streams.LEVEL_WINDOWS, "lines").collect())) == want
    hour = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    assert list(map(tuple, added_sums(spark, out, streams.LEVEL_WINDOWS, "lines", [hour]).collect())) == want[:1]
