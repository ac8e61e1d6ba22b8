"""Records read from the text lines of delivered, header-less CSV files.

Lines are parsed as text with one pattern per record type, so a bad line never stops a
delivery: it is set aside as it was written. Fields may stand in double quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.quarantine import Split, split_valid

VIEW_FILES = r"^views-.*\.csv\z"

_VIEW = (r'^("?)([0-9]+)\1,("?)([0-9]+)\3,'
         r'("?)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)\5\z')
_TWO_IDS = r'^("?)([0-9]+)\1,("?)([0-9]+)\3(,.*)?\z'
_TITLE = r'(?s)^("?)([0-9]+)\1,(.*)\z'


def _group(pattern: str, number: int) -> Column:
    return F.when(F.col("value").rlike(pattern), F.regexp_extract("value", pattern, number))


def views_from_lines(lines: DataFrame, chapters: DataFrame, split: Split = split_valid) -> tuple[DataFrame, DataFrame]:
    """(clean views, quarantine) of view file lines (file_name, value).

    A good line has a viewer id, the id of a catalogued chapter and a UTC time with up to
    six decimals. Clean views are distinct; bad lines keep all their columns, blank lines
    are skipped.
    """
    time = _group(_VIEW, 6)
    padded = F.when(F.length(time) > 19, F.rpad(time, 26, "0")).otherwise(F.concat(time, F.lit(".000000")))
    known = chapters.where("chapter_id IS NOT NULL").select(F.col("chapter_id").alias("_chapter")).distinct()
    typed = (lines.where(F.col("value").rlike(r"\S"))
             .withColumn("_user", _group(_VIEW, 2).try_cast("long"))
             .withColumn("_listed", _group(_VIEW, 4).try_cast("int"))
             .withColumn("_time", F.try_to_timestamp(F.concat(padded, F.lit(" +00:00")),
                                                     F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS xxx")))
             .join(known, F.col("_listed") == F.col("_chapter"), "left"))
    good, bad = split(typed, F.col("_user").isNotNull() & F.col("_chapter").isNotNull() & F.col("_time").isNotNull())
    clean = good.select(F.col("_user").alias("user_id"), F.col("_chapter").alias("chapter_id"),
                        F.col("_time").alias("viewed_at"), F.col("file_name").alias("source_file")).distinct()
    return clean, bad.select(lines.columns)


def id_pairs(lines: DataFrame, first: str, first_type: str, second: str) -> DataFrame:
    """Two leading id fields of each line; lines without them are left out."""
    pairs = lines.select(_group(_TWO_IDS, 2).try_cast(first_type).alias(first),
                         _group(_TWO_IDS, 4).try_cast("int").alias(second))
    return pairs.dropna()


def titles_from_lines(lines: DataFrame) -> DataFrame:
    """(course_id, title) of title file lines (line_no, value); a course's first line counts.

    A doubled quote inside a quoted title means one quote; an empty title is null. Titles may
    be of any length: their quotes are checked by text functions, not by the pattern, which
    would need a call for every character of a quoted field.
    """
    field, inner = F.col("_field"), F.expr("substr(_field, 2, length(_field) - 2)")
    quoted = field.startswith('"')
    whole = F.when(quoted, (F.length(field) > 1) & field.endswith('"') & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"'))
    title = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    rows = (lines.withColumn("_field", _group(_TITLE, 3)).where(F.coalesce(whole, ~field.contains(",")))
            .select(_group(_TITLE, 2).try_cast("int").alias("course_id"), "line_no", F.nullif(title, F.lit("")).alias("title")))
    return (rows.where("course_id IS NOT NULL").groupBy("course_id")
            .agg(F.min_by(F.struct("title"), "line_no").alias("first")).select("course_id", "first.title"))
