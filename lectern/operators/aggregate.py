"""Grouping helpers: pivots and conditional counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_count(df: DataFrame, keys: Sequence[str], pivot_col: str,
                values: Sequence[str] | None = None, fill: int | None = None) -> DataFrame:
    """Count rows per key and pivot value, one column per value.

    With ``values`` the columns are exactly those, in that order; without, Spark finds
    them from the data (one extra job) and sorts them. Empty cells are null unless
    ``fill`` is given.
    """
    grouped = df.groupBy(*keys)
    pivoted = (grouped.pivot(pivot_col, list(values)) if values is not None
               else grouped.pivot(pivot_col)).count()
    if fill is not None:
        value_cols = [c for c in pivoted.columns if c not in keys]
        pivoted = pivoted.na.fill(fill, subset=value_cols)
    return pivoted


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true, as a bigint."""
    return F.count_if(condition).cast("long")


def count_rows() -> Column:
    """Number of rows, as a bigint."""
    return F.count(F.lit(1))


# Rows that a task sorts or counts at a time, which bounds its memory.
PART_ROWS = 250_000


def part_count(df: DataFrame) -> int:
    """In how many parts ``df`` is dealt out for about ``PART_ROWS`` rows each, however many it has."""
    return -(-df.count() // PART_ROWS) or 1
