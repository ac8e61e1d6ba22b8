"""Declared schemas of the platform's raw tables and a reader for a folder of them.

Every table is read with its declared schema, never an inferred one, so a job sees the
same types whatever files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CHAPTER_VIEWS = _schema(("user_id", LongType()), ("chapter_id", IntegerType()),
                        ("viewed_at", TimestampType()), ("source_file", StringType()))
CHAPTERS = _schema(("chapter_id", IntegerType()), ("course_id", IntegerType()))
COURSE_TITLES = _schema(("course_id", IntegerType()), ("title", StringType()))
LEARNERS = _schema(("user_id", LongType()), ("name", StringType()), ("joined_at", TimestampType()))
APP_LOGS = _schema(("level", StringType()), ("datetime", StringType()))
LOG_LINES = _schema(("arrived_at", TimestampType()), ("value", StringType()))
VIEW_RECORDS = _schema(("topic", StringType()), ("kafka_partition", IntegerType()),
                       ("kafka_offset", LongType()), ("record_key", StringType()),
                       ("record_value", StringType()), ("record_ts", TimestampType()))
EXAM_RESULTS = _schema(("student_id", LongType()), ("subject", StringType()),
                       ("year", StringType()), ("score", StringType()), ("grade", StringType()))
LOAN_TEXT_COLUMNS = ("loan_amnt", "term", "int_rate", "grade", "sub_grade", "emp_title",
                     "annual_inc", "issue_d", "loan_status", "purpose", "addr_state",
                     "inq_last_6mths", "desc")
LOAN_RECORDS = _schema(("loan_id", LongType()), *[(c, StringType()) for c in LOAN_TEXT_COLUMNS])
SUBTITLE_LINES = _schema(("doc_id", LongType()), ("line_no", IntegerType()), ("value", StringType()))
BORING_WORDS = _schema(("word", StringType()))
COURSE_FILES = _schema(("file_name", StringType()), ("line_no", LongType()), ("value", StringType()))

SCHEMAS: dict[str, StructType] = {
    "chapter_views": CHAPTER_VIEWS,
    "chapters": CHAPTERS,
    "course_titles": COURSE_TITLES,
    "learners": LEARNERS,
    "app_logs": APP_LOGS,
    "log_lines": LOG_LINES,
    "view_records": VIEW_RECORDS,
    "exam_results": EXAM_RESULTS,
    "loan_records": LOAN_RECORDS,
    "subtitle_lines": SUBTITLE_LINES,
    "boring_words": BORING_WORDS,
    "course_files": COURSE_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of one table's Parquet data inside a table folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a folder; platform tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
