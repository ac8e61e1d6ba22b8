"""Application log reports: typing, monthly counts, month matrices and raw-line counts.

``app_logs`` holds rows of concatenated CSV files: header lines may appear anywhere,
times are unpadded 'yyyy-M-d H:mm:ss' text, and some rows are unusable. All reports
share one typing step, :func:`ingest_app_logs`, and group by levels exactly as stored.
Levels are few and skewed, so every report aggregates partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (MONTH_NAMES, month_name, parse_log_datetime, session_is_utc,
                                 utc_date)
from ..functions.rules import register_sql_functions
from ..functions.text import level_prefix, space_tokens
from ..operators.aggregate import count_rows, count_where, pivot_count
from ..operators.quarantine import Split, split_valid
from ..session import checkpoint_root

HEADER = ("level", "datetime")
ERROR_LEVELS = ("ERROR", "FATAL")


def ingest_app_logs(raw: DataFrame, split: Split = split_valid) -> tuple[DataFrame, DataFrame]:
    """(typed logs ``level, logged_at``, quarantine of unusable rows as stored).

    Header rows ('level', 'datetime') are dropped wherever they occur. A row is usable
    when its level is present and its time parses (see ``parse_log_datetime``).
    """
    is_header = F.coalesce((F.col("level") == HEADER[0]) & (F.col("datetime") == HEADER[1]),
                           F.lit(False))
    logged_at = parse_log_datetime("datetime", session_is_utc(raw.sparkSession))
    rows = raw.where(~is_header).withColumn("logged_at", logged_at)
    good, bad = split(rows, F.col("level").isNotNull() & F.col("logged_at").isNotNull())
    return good.select("level", "logged_at"), bad.select("level", "datetime")


def log_rows_from_lines(lines: DataFrame, header: str = ",".join(HEADER)) -> DataFrame:
    """``(level, datetime)`` rows from log CSV text lines (column ``value``).

    Every line starting with the header text is dropped wherever it occurs; the level
    is the text before the first comma and the datetime the text up to the next comma or the
    end (null when the line has no comma).
    """
    body = lines.where(~F.col("value").startswith(header))
    rest = F.when(F.col("value").contains(","), F.get(F.split("value", ","), F.lit(1)))
    return body.select(level_prefix("value").alias("level"), rest.alias("datetime"))


def usable_logs(raw: DataFrame) -> DataFrame:
    """Typed usable log rows with their UTC date, year, month number and month name."""
    logs, _ = ingest_app_logs(raw)
    day = utc_date("logged_at")
    return logs.select("level", "logged_at", day.alias("log_date"),
                       F.year(day).alias("year"), F.month(day).alias("month_no"),
                       month_name(day).alias("month"))


def log_monthly_counts(raw: DataFrame) -> DataFrame:
    """Rows per level and month name, years merged, in calendar-month then level order."""
    counts = (usable_logs(raw).groupBy("level", "month_no", "month")
              .agg(count_rows().alias("total")))
    return counts.orderBy("month_no", "level").select("level", "month", "total")


def log_monthly_counts_sql(spark: SparkSession, raw: DataFrame,
                           view_name: str = "logging_table") -> DataFrame:
    """The monthly report, with month numbers, written in SQL over a named view.

    The view first holds the typed logs; it is then rebound to a query over its own
    old definition that adds the English month name. The report groups that view and
    carries each group's month number (constant within the group, from the SQL function
    ``month_num``) with ``first`` to order the rows.
    """
    register_sql_functions(spark)
    ingest_app_logs(raw)[0].createOrReplaceTempView(view_name)
    spark.table(view_name).selectExpr(
        "level",
        "date_format(date_from_unix_date(CAST(floor(unix_micros(logged_at) / 86400000000) AS INT)),"
        " 'MMMM') AS month").createOrReplaceTempView(view_name)
    return spark.sql(f"""
        SELECT level, month, first(month_num(month)) AS month_number, count(1) AS total
        FROM {view_name} GROUP BY level, month
        ORDER BY month_number, level""")


def log_month_matrix(raw: DataFrame) -> DataFrame:
    """Level by month counts with all twelve months as columns, zero-filled."""
    return pivot_count(usable_logs(raw), ["level"], "month", MONTH_NAMES, fill=0)


def log_month_pivot_discovered(raw: DataFrame) -> DataFrame:
    """Level by month counts with the month columns found from the data, sorted by name,
    empty cells null.

    The logs are read once into per-(level, month) counts, which are checkpointed; the
    month names are then found from that small table rather than from the raw logs.
    """
    counts = usable_logs(raw).groupBy("level", "month").agg(count_rows().alias("total"))
    checkpoint_root(raw.sparkSession)
    counts = counts.checkpoint(eager=True)
    return counts.groupBy("level").pivot("month").agg(F.sum("total"))


def log_times_by_level_day(raw: DataFrame) -> DataFrame:
    """Per level and UTC day, every log time of the group in ascending order.

    No row can hold the list of a day with very many records; see
    :func:`log_times_by_level_hour` for those.
    """
    return _sorted_times(usable_logs(raw), "log_date", "HOUR")


def log_times_by_level_hour(raw: DataFrame) -> DataFrame:
    """Per level and UTC hour, every log time of the group in ascending order.

    The lists of a day, in hour order, are the day's list.
    """
    return _sorted_times(ingest_app_logs(raw)[0].withColumn("log_hour", _utc_start("HOUR")), "log_hour", "MINUTE")


def _utc_start(unit: str) -> Column:
    """Start of the UTC hour or minute of ``logged_at``, whatever the session's time zone."""
    seconds = {"HOUR": 3600, "MINUTE": 60}[unit]
    return F.timestamp_seconds(F.floor(F.unix_seconds("logged_at") / seconds) * seconds)


def _sorted_times(logs: DataFrame, period: str, chunk: str) -> DataFrame:
    """Sorted times per level and ``period``.

    Many equal times travel as one with a count. A busy group is sorted in chunks (hours or
    minutes) in parallel; the chunks are then joined end to end, so no task sorts a whole period.
    """
    times = logs.groupBy("level", period, "logged_at").agg(count_rows().cast("int").alias("n"))
    chunks = times.groupBy("level", period, _utc_start(chunk).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("logged_at", "n"))).alias("times"))
    parts = chunks.groupBy("level", period).agg(F.sort_array(F.collect_list(F.struct("chunk", "times"))).alias("parts"))
    repeated = F.transform(F.flatten(F.transform("parts", lambda p: p["times"])),
                           lambda t: F.array_repeat(t["logged_at"], t["n"]))
    return parts.select("level", period, F.flatten(repeated).alias("times"))


def log_year_month_counts(raw: DataFrame) -> DataFrame:
    """Rows per level, year and month number, years kept apart."""
    return (usable_logs(raw).groupBy("level", "year", F.col("month_no").alias("month"))
            .agg(count_rows().alias("total")))


def log_error_share_by_month(raw: DataFrame) -> DataFrame:
    """Per calendar month: usable rows, ERROR or FATAL rows and their share."""
    return (usable_logs(raw).groupBy("year", F.col("month_no").alias("month"))
            .agg(count_rows().alias("rows"),
                 count_where(F.col("level").isin(*ERROR_LEVELS)).alias("error_rows"))
            .withColumn("error_share", F.col("error_rows") / F.col("rows")))


def log_level_counts(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Raw lines per level prefix: the text before the first ``separator`` (a comma for
    'LEVEL,<date>' lines, a colon for 'LEVEL: message' lines), or the whole line."""
    return (lines.groupBy(level_prefix("value", separator).alias("level"))
            .agg(count_rows().alias("lines")))


def log_word_counts(lines: DataFrame, min_length: int = 2) -> DataFrame:
    """Occurrences of each space-separated token of at least ``min_length`` characters."""
    tokens = lines.select(F.explode(space_tokens("value")).alias("token"))
    return (tokens.where(F.length("token") >= min_length)
            .groupBy("token").agg(count_rows().alias("occurrences")))
