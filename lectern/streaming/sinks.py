"""Exactly-once stream outputs built from idempotent per-batch writes.

A micro-batch that is retried after a failure or restart gets the same batch id and the
same input rows, so writing each batch to its own ``batch_id=<n>`` folder with overwrite
makes retries harmless. There are two kinds of running tables:

* Sums of windows: each batch stores what it adds, filed by the hour of the window, and
  reading adds everything up. This needs no state, and no row is ever too late.
* Aggregations in update mode write only the keys a batch changed; the current table is
  the newest row per key over all batches.

Periodic snapshots keep reading both short.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BatchWriter = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to ``<folder>/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def batch_folder_writer(folder: str) -> BatchWriter:
    """A ``foreachBatch`` function that writes every micro-batch idempotently."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, folder, batch_id)
    return write


def read_parquet_or_empty(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Parquet files of a folder with a declared schema; no rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    return read_parquet_or_empty(spark, folder, full)


def _snapshots(folder: str) -> str:
    return f"{folder.rstrip('/')}_snapshots"


def _current_rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The newest snapshot of a running table and all batches after it, with their ``batch_id``."""
    rows = read_batches(spark, folder, schema).select(*schema.fieldNames(), "batch_id")
    snaps = read_parquet_or_empty(
        spark, _snapshots(folder), StructType([*schema.fields, StructField("upto", LongType())]))
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return rows
    base = snaps.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
    return base.unionByName(rows.where(F.col("batch_id") > upto))


def latest_rows(spark: SparkSession, folder: str, schema: StructType,
                keys: Sequence[str]) -> DataFrame:
    """The newest row per key among all written batches: the current aggregate table.

    When :func:`compact_updates` has written snapshots, only the newest snapshot and the
    batches after it are read.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return _current_rows(spark, folder, schema).groupBy(*keys).agg(newest).select(
        *[f.name if f.name in keys else F.col(f"_row.{f.name}").alias(f.name)
          for f in schema.fields])


# More hours than this are read by way of the whole table.
MAX_HOUR_FOLDERS = 1000


def window_hour() -> Column:
    """The hour since 1970-01-01 UTC in which ``window_start`` lies."""
    return F.floor(F.unix_seconds("window_start") / 3600).alias("hour")


def add_batch(sums: DataFrame, folder: str, batch_id: int) -> None:
    """Store what one micro-batch adds to each window, replacing an earlier attempt.

    ``sums`` has a ``window_start``; the rows go to ``<folder>/hour=<h>/batch_id=<n>``.
    """
    (sums.withColumns({"hour": window_hour(), "batch_id": F.lit(batch_id)}).hint("rebalance", "hour")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", "batch_id").parquet(folder))


def added_sums(spark: SparkSession, folder: str, schema: StructType, value: str,
               hours: Sequence[int] | None = None) -> DataFrame:
    """The sum of ``value`` over all batches for each value of the other columns.

    With ``hours``, only windows of these hours, which must have rows; no other hour's files
    are listed or read then.
    """
    if hours is None or len(hours) > MAX_HOUR_FOLDERS:
        rows = _current_rows(spark, folder, schema)
        if hours is not None:
            rows = rows.where(window_hour().isin(list(hours)))
    elif not hours:
        rows = spark.createDataFrame([], schema)
    else:
        rows = (spark.read.schema(schema).option("basePath", folder)
                .parquet(*[f"{folder}/hour={hour}" for hour in hours]))
    keys = [name for name in schema.fieldNames() if name != value]
    return rows.groupBy(*keys).agg(F.sum(value).alias(value)).select(*schema.fieldNames())


def _compact(spark: SparkSession, folder: str, schema: StructType, current: Callable[[], DataFrame]) -> int | None:
    upto = read_batches(spark, folder, schema).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current().write.mode("overwrite").parquet(f"{_snapshots(folder)}/upto={upto}")
    return upto


def compact_updates(spark: SparkSession, folder: str, schema: StructType,
                    keys: Sequence[str]) -> int | None:
    """Write the current table as a snapshot beside the batch folders; return its batch id.

    The snapshot goes to a new ``<folder>_snapshots/upto=<n>`` folder, where ``n`` is the
    newest batch it covers; nothing is deleted. Run it between triggers (or from another
    job on committed batches) to keep reads of long-running outputs short.
    """
    return _compact(spark, folder, schema, lambda: latest_rows(spark, folder, schema, keys))


def compact_sums(spark: SparkSession, folder: str, schema: StructType, value: str) -> int | None:
    """Like :func:`compact_updates`, for a table of :func:`added_sums`."""
    return _compact(spark, folder, schema, lambda: added_sums(spark, folder, schema, value))


def start_stream(df: DataFrame, checkpoint: str, output_mode: str,
                 writer: BatchWriter | None = None, path: str | None = None,
                 trigger_interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint, writing through ``writer`` (foreachBatch) or as
    Parquet files to ``path``.

    With ``trigger_interval`` the query runs micro-batches at that interval until
    stopped; without, it processes everything available now and stops. Such a finite
    run in update mode skips the extra batch without input that would only drop
    expired state. (Such settings are captured by the query when it starts.)
    """
    out = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        out = out.queryName(name)
    out = (out.trigger(processingTime=trigger_interval) if trigger_interval
           else out.trigger(availableNow=True))
    spark = df.sparkSession
    settings = {}
    if trigger_interval is None and output_mode == "update":
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        if writer is not None:
            return out.foreachBatch(writer).start()
        return out.format("parquet").start(path)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
