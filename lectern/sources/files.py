"""Readers and writers for the file formats the platform exchanges: CSV, text and JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stands for an empty field while a line is parsed; no file holds it.
_NO_VALUE = "\x00\x00null"


def read_csv_with_header(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV files with a header line; every column is read as text (no type inference,
    no trimming). A doubled quote in a quoted field means one quote; an empty field is null,
    and an empty one in quotes is empty text.

    ``multi_line`` lets quoted fields hold line breaks; each file is then one task.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("nullValue", _NO_VALUE)
            .option("escape", '"').option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   mode: str = "FAILFAST", multi_line: bool = False) -> DataFrame:
    """Header-less CSV files typed by position with a declared schema.

    Quoted fields may hold commas; a malformed record fails the job in FAILFAST mode
    (use PERMISSIVE to null it out instead). Text is not trimmed.
    """
    return (spark.read.schema(schema).option("header", False).option("mode", mode)
            .option("escape", '"').option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_file_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """The text lines of all files matching a glob, with the name of their file."""
    return spark.read.text(pattern).select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files, in a column named ``value``."""
    return spark.read.text(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON-lines files read with a declared schema."""
    return spark.read.schema(schema).json(path)


def rows_to_json(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One JSON object string per row, keys in column order; null fields are omitted."""
    cols = list(columns) if columns else df.columns
    return df.select(F.to_json(F.struct(*cols)).alias("value"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> None:
    """Write a table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              header: bool = True, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write chosen columns as CSV files, text kept exactly (no trimming);
    ``single_file`` funnels through one task."""
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.coalesce(1)
    (out.write.mode(mode).option("header", header).option("escape", '"')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_json(df: DataFrame, path: str, single_file: bool = False,
               mode: str = "overwrite") -> None:
    """Write all columns as JSON-lines files; ``single_file`` funnels through one task."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(path)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word list stored one word per line, as a one-column ``word`` table (text kept as is)."""
    return spark.read.text(path).withColumnRenamed("value", "word")
