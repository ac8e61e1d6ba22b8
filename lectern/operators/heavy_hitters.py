"""Frequent values with bounded error and bounded memory, from Spark's frequent-item sketches.

Every task keeps one sketch of its rows. Sketches are merged in two levels, so the last
merge reads at most ``MERGE_GROUPS`` of them however many tasks there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 128


def error_share(tracked: int) -> float:
    """How far an estimate can exceed the true count, as a share of all rows.

    The sketch's table has the next power of two of slots that is at most three quarters full.
    """
    return 3.5 / 2 ** math.ceil(math.log2(tracked / 0.75))


def frequent_values(df: DataFrame, column: str, support: float = 0.01,
                    tracked: int = 10_000) -> DataFrame:
    """Values whose share of non-null rows is at least ``support``, with estimated counts.

    Estimates are never below the true count and exceed it by at most ``error_share(tracked)``
    of all rows, so every value at or above ``support`` is returned and none further below
    it than that share.
    """
    if error_share(tracked) > support / 2:
        raise ValueError(f"{tracked} tracked values are too few for a support of {support}")
    values = df.select(F.col(column).alias("value")).where("value IS NOT NULL")
    sketches = values.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(value, {tracked})").alias("sketch"), F.count("*").alias("rows"))
    most = math.ceil(2 / support)
    merged = sketches.agg(F.sum("rows").alias("rows"), F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {most})").alias("found"))
    return (merged.select("rows", F.inline("found"))
            .where(F.col("count") >= support * F.col("rows"))
            .select(F.col("item").alias(column), F.col("count").cast("double").alias("estimated_records")))
