"""Splitting an input into usable rows and a quarantine of rows set aside unchanged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder

# Splits rows by a test into (those that pass, all others).
Split = Callable[[DataFrame, Column], tuple[DataFrame, DataFrame]]


def split_valid(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``valid`` is true, all other rows unchanged). A null test counts as invalid."""
    flag = F.coalesce(valid, F.lit(False))
    return df.where(flag), df.where(~flag)


def stage_valid(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """Like :func:`split_valid`, for jobs that write both parts: ``df`` is computed once.

    It is written to a new table on the shared storage, partitioned by the test's result, and
    each part reads only its own files.
    """
    flagged = df.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    folder = new_run_folder(df.sparkSession, "staged")
    flagged.write.partitionBy("_valid").parquet(folder)
    staged = df.sparkSession.read.schema(flagged.schema).parquet(folder)
    return tuple(part.select(df.columns) for part in (staged.where("_valid"), staged.where("NOT _valid")))
