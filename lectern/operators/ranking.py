"""Positions in a total order, and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of every row in ``order`` without funnelling rows into one task.

    Rows are range-partitioned on the order and sorted within their range, so a row's
    number inside its range comes from ``monotonically_increasing_id`` (which counts
    rows per partition); it is shifted by the number of rows in all earlier ranges.
    Only the per-range row counts (one row per range) meet in one place.

    Range bounds come from sampling, which may differ between two evaluations, so the
    tagged rows are checkpointed (written once under ``spark.checkpoint.dir``) before
    they are counted and numbered. ``order`` should be total (end with a unique key).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_offset"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col("_id") - F.shiftleft(F.col("_range").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, (local + F.col("_offset") + 1).cast("int"))
            .drop("_range", "_id", "_offset"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position."""
    first = df.orderBy(*order).limit(k)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row under an explicit order (no row when ``df`` is empty)."""
    return df.orderBy(*order).limit(1)
