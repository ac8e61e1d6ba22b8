"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor never repeats the work before them.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
