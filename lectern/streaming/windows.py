"""Windowed and running aggregations shared by batch and streaming inputs.

Windows are ``[start, start + size)`` with starts aligned to multiples of the slide
since the epoch; a row falls in size / slide windows. On a stream, a watermark on the
time column bounds the state: once the watermark passes a window's end, the window is
final and its state is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_line_date, session_is_utc
from ..functions.text import level_prefix

LOG_LEVELS = ("FATAL", "ERROR", "WARN", "INFO", "DEBUG")
VIEW_WEIGHT = 15


def line_levels(lines: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """``(<time_col>, level)`` of raw log lines: the level is the text before the first
    comma, or the whole line."""
    return lines.select(time_col, level_prefix("value").alias("level"))


def parsed_log_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with ``level`` and ``event_at`` parsed, and a ``valid`` flag.

    Valid lines are 'LEVEL,<EEE MMM dd HH:mm:ss UTC yyyy>' with one of the five levels.
    """
    level = F.substring_index("value", ",", 1)
    rest = F.when(F.col("value").contains(","),
                  F.expr("substr(value, instr(value, ',') + 1)"))
    event_at = parse_line_date(rest, session_is_utc(lines.sparkSession))
    valid = F.coalesce(level.isin(*LOG_LEVELS) & event_at.isNotNull(), F.lit(False))
    return lines.select("arrived_at", "value", level.alias("level"),
                        event_at.alias("event_at"), valid.alias("valid"))


def weighted_views(records: DataFrame, weight: int = VIEW_WEIGHT) -> DataFrame:
    """``(record_ts, record_value, weight)`` for records with a value; retries count again."""
    return (records.where(F.col("record_value").isNotNull())
            .select("record_ts", "record_value", F.lit(weight).cast("long").alias("weight")))


def _windowed(df: DataFrame, time_col: str, size: str, slide: str | None,
              watermark: str | None):
    if watermark:
        df = df.withWatermark(time_col, watermark)
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return df, win


def window_counts(df: DataFrame, time_col: str, key_col: str, size: str,
                  slide: str | None = None, watermark: str | None = None,
                  name: str = "lines") -> DataFrame:
    """Rows per (window, key): ``window_start, window_end, key, <name>``."""
    df, win = _windowed(df, time_col, size, slide, watermark)
    return (df.groupBy(win.alias("w"), key_col).agg(F.count(F.lit(1)).alias(name))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    key_col, name))


def window_sums(df: DataFrame, time_col: str, key_col: str, value_col: str, size: str,
                slide: str | None = None, watermark: str | None = None,
                name: str = "total") -> DataFrame:
    """Sum of ``value_col`` per (window, key): ``window_start, window_end, key, <name>``."""
    df, win = _windowed(df, time_col, size, slide, watermark)
    return (df.groupBy(win.alias("w"), key_col).agg(F.sum(value_col).alias(name))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    key_col, name))


def sliding_sums(fixed: DataFrame, span: int, key_col: str, name: str) -> DataFrame:
    """Sums over sliding windows that each cover ``span`` fixed windows in a row."""
    length = F.col("window_end") - F.col("window_start")
    start = F.col("window_start") - length * F.col("back")
    return (fixed.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(span - 1))))
            .groupBy(start.alias("window_start"), (start + length * span).alias("window_end"), key_col)
            .agg(F.sum(name).alias(name)))


def running_counts(df: DataFrame, key_col: str, name: str = "lines") -> DataFrame:
    """Rows per key since the start."""
    return df.groupBy(key_col).agg(F.count(F.lit(1)).alias(name))


def rank_in_windows(totals: DataFrame, total_col: str = "total", key_col: str = "record_value",
                    name: str = "rank", top: int | None = None) -> DataFrame:
    """1-based rank within each window by total descending, then key ascending.

    Runs on a batch (a micro-batch or a final table); windows are ranked independently,
    partitioned by window start.
    """
    order: list[Column] = [F.col(total_col).desc(), F.col(key_col).asc()]
    ranked = totals.withColumn(
        name, F.row_number().over(Window.partitionBy("window_start").orderBy(*order)).cast("int"))
    return ranked.where(F.col(name) <= top) if top else ranked
