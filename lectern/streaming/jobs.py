"""Stream jobs: live log monitors, the course-view leaderboard and exactly-once ingest.

Each job has two forms:

* ``start_<job>(stream, folder, trigger_interval=...)`` starts a live query on any
  stream with the right columns (socket, Kafka or files) and returns it. State and
  results live under ``folder`` (a shared location): ``checkpoint/`` lets a stopped
  query resume without losing or repeating input, ``output/`` holds the results.
* ``<job>(spark, data_dir)`` streams one table's files to completion and returns the
  result table, so a run over a finite table gives the final result.

Windows by arrival and producer time are never final: each micro-batch is counted by itself
and stored as what it adds, so rows may come in any order and however late, also after a
restart, and no state is kept. Event-time windows run in update mode with a watermark: state
for a window is dropped once the watermark passes its end, each micro-batch writes the keys
it changed, and the result table is the newest row per key (see ``streaming.sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..operators.heavy_hitters import frequent_values
from ..session import new_run_folder
from ..sources.tables import SCHEMAS, VIEW_RECORDS, read_table
from .sinks import (add_batch, added_sums, batch_folder_writer, latest_rows, read_batches,
                    read_parquet_or_empty, start_stream, window_hour, write_batch)
from .sources import parquet_files
from .windows import (line_levels, parsed_log_lines, rank_in_windows, running_counts,
                      sliding_sums, weighted_views, window_counts, window_sums)

# Default cadence of the live jobs: log counts every 15 s, view leaderboards every 30 s.
LOG_TRIGGER = "15 seconds"
VIEW_TRIGGER = "30 seconds"
# Lateness tolerated before an event-time window is final; event times trail by up to 15 minutes.
EVENT_WATERMARK = "20 minutes"


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


LEVEL_WINDOWS = _schema(("window_start", TimestampType()), ("window_end", TimestampType()),
                        ("level", StringType()), ("lines", LongType()))
LEVEL_TOTALS = _schema(("level", StringType()), ("lines", LongType()))
VIEW_WINDOWS = _schema(("window_start", TimestampType()), ("window_end", TimestampType()),
                       ("record_value", StringType()), ("total", LongType()))
LEADERBOARD = _schema(("window_start", TimestampType()), ("window_end", TimestampType()),
                      ("rank", IntegerType()), ("record_value", StringType()), ("total", LongType()))
TYPED_LOG_LINES = _schema(("arrived_at", TimestampType()), ("level", StringType()),
                          ("event_at", TimestampType()))


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of a table folder, read as a stream with the declared schema.

    The table path is given as the one-name glob ``{<table>.parquet}``, which the file
    source resolves whether the table is a single Parquet file or a folder of part files.
    """
    return parquet_files(spark, f"{data_dir.rstrip('/')}/{{{table}.parquet}}", SCHEMAS[table],
                         max_files_per_trigger=max_files_per_trigger)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def _folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    return folder or new_run_folder(spark, purpose)


# Log level monitors ----------------------------------------------------------------

def start_level_windows(lines: DataFrame, folder: str, size: str = "15 seconds",
                        time_col: str = "arrived_at",
                        trigger_interval: str | None = LOG_TRIGGER) -> StreamingQuery:
    """Per-level line counts in fixed windows of arrival time, from raw ``(arrived_at, value)`` lines.

    ``level_windows_table`` adds them up to sliding windows, so a line is counted once."""
    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(window_counts(batch, time_col, "level", size), f"{folder}/output", batch_id)

    return start_stream(line_levels(lines, time_col), f"{folder}/checkpoint", "append", add,
                        trigger_interval=trigger_interval)


def level_windows_table(spark: SparkSession, folder: str, span: int = 1) -> DataFrame:
    """Current per-(window, level) counts written by :func:`start_level_windows`.

    With ``span``, the counts of sliding windows over so many of the query's fixed windows."""
    counts = added_sums(spark, f"{folder}/output", LEVEL_WINDOWS, "lines")
    return sliding_sums(counts, span, "level", "lines") if span > 1 else counts


def log_level_monitor(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Two-minute windows sliding every 15 s of per-level line counts by arrival time."""
    folder = _folder(spark, folder, "log-level-monitor")
    _run(start_level_windows(table_stream(spark, data_dir, "log_lines"), folder,
                             trigger_interval=None))
    return level_windows_table(spark, folder, span=8)


def log_tumbling_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fixed 15-second windows of per-level line counts by arrival time."""
    folder = _folder(spark, folder, "log-tumbling-counts")
    _run(start_level_windows(table_stream(spark, data_dir, "log_lines"), folder,
                             trigger_interval=None))
    return level_windows_table(spark, folder)


def start_event_time_windows(lines: DataFrame, folder: str, size: str = "2 minutes",
                             slide: str = "15 seconds", watermark: str = EVENT_WATERMARK,
                             trigger_interval: str | None = LOG_TRIGGER) -> StreamingQuery:
    """Per-level counts keyed by the event time written in each valid line; lines later
    than ``watermark`` behind the newest event time may be dropped."""
    valid = parsed_log_lines(lines).where("valid").select("event_at", "level")
    counts = window_counts(valid, "event_at", "level", size, slide, watermark)
    return start_stream(counts, f"{folder}/checkpoint", "update",
                        batch_folder_writer(f"{folder}/output"), trigger_interval=trigger_interval)


def event_windows_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-(window, level) counts written by :func:`start_event_time_windows`."""
    return latest_rows(spark, f"{folder}/output", LEVEL_WINDOWS, ["window_start", "level"])


def log_event_time_monitor(spark: SparkSession, data_dir: str,
                           folder: str | None = None) -> DataFrame:
    """Sliding two-minute per-level counts by event time, tolerating 20 minutes of lateness."""
    folder = _folder(spark, folder, "log-event-time-monitor")
    _run(start_event_time_windows(table_stream(spark, data_dir, "log_lines"), folder,
                                  trigger_interval=None))
    return event_windows_table(spark, folder)


def start_level_totals(lines: DataFrame, folder: str,
                       trigger_interval: str | None = LOG_TRIGGER) -> StreamingQuery:
    """Running per-level line totals since the query first started."""
    totals = running_counts(line_levels(lines), "level")
    return start_stream(totals, f"{folder}/checkpoint", "update",
                        batch_folder_writer(f"{folder}/output"), trigger_interval=trigger_interval)


def live_level_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-level line totals after streaming the whole table."""
    folder = _folder(spark, folder, "live-level-totals")
    _run(start_level_totals(table_stream(spark, data_dir, "log_lines"), folder,
                            trigger_interval=None))
    return latest_rows(spark, f"{folder}/output", LEVEL_TOTALS, ["level"])


# Course-view leaderboard -----------------------------------------------------------

def _view_sums(batch: DataFrame, size: str, slide: str) -> DataFrame:
    return window_sums(weighted_views(batch), "record_ts", "record_value", "weight", size, slide)


def start_view_totals(records: DataFrame, folder: str, size: str = "1 minute",
                      slide: str = "30 seconds",
                      trigger_interval: str | None = VIEW_TRIGGER) -> StreamingQuery:
    """Weighted view totals per (window, value) of producer time, kept current."""
    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(_view_sums(batch, size, slide), f"{folder}/totals", batch_id)

    return start_stream(records, f"{folder}/checkpoint", "append", add, trigger_interval=trigger_interval)


def view_totals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current weighted totals per (window, value)."""
    return added_sums(spark, f"{folder}/totals", VIEW_WINDOWS, "total")


def view_sliding_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Weighted view totals over one-minute windows sliding every 30 s."""
    folder = _folder(spark, folder, "view-sliding-totals")
    _run(start_view_totals(table_stream(spark, data_dir, "view_records"), folder,
                           trigger_interval=None))
    return view_totals_table(spark, folder)


def trending_views(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The leaderboard of every window: weighted totals ranked within the window."""
    folder = _folder(spark, folder, "trending-views")
    _run(start_view_totals(table_stream(spark, data_dir, "view_records"), folder,
                           trigger_interval=None))
    ranked = rank_in_windows(view_totals_table(spark, folder))
    return ranked.select("window_start", "window_end", "rank", "record_value", "total")


def start_live_leaderboards(records: DataFrame, folder: str, top: int | None = None,
                            size: str = "1 minute", slide: str = "30 seconds",
                            trigger_interval: str | None = VIEW_TRIGGER) -> StreamingQuery:
    """Publish at each trigger the full leaderboard of every window that got records.

    What a batch adds is stored first. Then its windows are ranked from the stored sums of
    their hours, so the last board of a window is its final one, however late a record was,
    and a trigger's cost does not depend on the age of the stream. ``top`` limits the
    published ranks.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        added = _view_sums(batch, size, slide).persist()
        add_batch(added, f"{folder}/totals", batch_id)
        hours = [row.hour for row in added.select(window_hour()).distinct().collect()]
        current = added_sums(batch.sparkSession, f"{folder}/totals", VIEW_WINDOWS, "total", hours)
        changed = added.select("window_start").distinct()
        board = rank_in_windows(current.join(changed, "window_start", "left_semi"), top=top)
        write_batch(board.select(*LEADERBOARD.fieldNames()), f"{folder}/output", batch_id)
        added.unpersist()

    return start_stream(records, f"{folder}/checkpoint", "append", publish, trigger_interval=trigger_interval)


def trending_views_live_updates(spark: SparkSession, data_dir: str,
                                folder: str | None = None) -> DataFrame:
    """The leaderboards published at each trigger while the view table streams by,
    with the trigger's batch id."""
    folder = _folder(spark, folder, "trending-views-live")
    _run(start_live_leaderboards(table_stream(spark, data_dir, "view_records"), folder,
                                 trigger_interval=None))
    return read_batches(spark, f"{folder}/output", LEADERBOARD)


# Exactly-once ingest ---------------------------------------------------------------

def start_view_ingest(records: DataFrame, folder: str,
                      trigger_interval: str | None = VIEW_TRIGGER) -> StreamingQuery:
    """Append every topic record to a Parquet table exactly once (file sink + checkpoint)."""
    return start_stream(records.select(*VIEW_RECORDS.fieldNames()), f"{folder}/checkpoint",
                        "append", path=f"{folder}/table", trigger_interval=trigger_interval)


def view_stream_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The view topic landed as a table, one row per record."""
    folder = _folder(spark, folder, "view-stream-ingest")
    _run(start_view_ingest(table_stream(spark, data_dir, "view_records"), folder,
                           trigger_interval=None))
    return read_parquet_or_empty(spark, f"{folder}/table", VIEW_RECORDS)


def start_log_ingest(lines: DataFrame, folder: str,
                     trigger_interval: str | None = LOG_TRIGGER) -> StreamingQuery:
    """Typed valid lines to ``typed/`` and malformed lines, unchanged, to ``quarantine/``."""
    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        write_batch(parsed.where("valid").select(*TYPED_LOG_LINES.fieldNames()),
                    f"{folder}/typed", batch_id)
        write_batch(parsed.where(~F.col("valid")).select("arrived_at", "value"),
                    f"{folder}/quarantine", batch_id)
        parsed.unpersist()

    return start_stream(parsed_log_lines(lines), f"{folder}/checkpoint", "append", land,
                        trigger_interval=trigger_interval)


def log_stream_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Valid live log lines as typed rows (malformed lines are quarantined beside them)."""
    folder = _folder(spark, folder, "log-stream-ingest")
    _run(start_log_ingest(table_stream(spark, data_dir, "log_lines"), folder,
                          trigger_interval=None))
    return read_batches(spark, f"{folder}/typed", TYPED_LOG_LINES).drop("batch_id")


# Frequent values of the whole view stream -------------------------------------------

def approx_view_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.01,
                              tracked: int = 10_000) -> DataFrame:
    """Course values holding at least ``support`` of all view records with a value,
    from bounded-memory frequent-value summaries over the whole view table."""
    records = read_table(spark, data_dir, "view_records")
    return frequent_values(records, "record_value", support, tracked)
