"""Exam result statistics, pass rules and typed exports.

``exam_results`` arrives as all-text CSV columns. Scores and years are integers only
when the text is an integer (surrounding white space ignored); subjects and grades are
compared exactly as stored. Subjects are few and large, so every statistic is a
mergeable aggregate computed partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.parsing import integer_text
from ..functions.rules import has_passed, is_qualified, is_top_grade
from ..operators.aggregate import count_rows, count_where
from ..operators.quarantine import Split, split_valid
from ..operators.ranking import first_row
from ..session import checkpoint_root
from ..sources.files import read_json_records, write_json

# Grades a valid result may carry, best first.
GRADES = ("A+", "A", "B", "C", "D", "E")
EXAM_JSON_SCHEMA = StructType([
    StructField("student_id", LongType()), StructField("subject", StringType()),
    StructField("year", StringType()), StructField("score", StringType()),
    StructField("grade", StringType())])


def typed_scores(results: DataFrame) -> DataFrame:
    """Results with ``year`` and ``score`` as integers (null when not an integer)."""
    return results.select("student_id", "subject", integer_text("year").alias("year"),
                          integer_text("score").alias("score"), "grade")


def exam_subject_stats(results: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Per subject: score range, and mean and sample stddev per year as columns, rounded
    half up to 2 places.

    The results are read once: statistics per (subject, year) form a small table, which
    is checkpointed; the valid years (unless given) and the wide rows come from it.
    """
    typed = typed_scores(results).where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    per_year = typed.groupBy("subject", "year").agg(
        F.max("score").alias("max_score"), F.min("score").alias("min_score"),
        F.round(F.avg("score"), 2).alias("average"),
        F.round(F.stddev_samp("score"), 2).alias("std_dev"))
    checkpoint_root(results.sparkSession)
    per_year = per_year.checkpoint(eager=True)
    if years is None:
        years = sorted(r.year for r in per_year.where(F.col("year").isNotNull())
                       .select("year").distinct().collect())
    cells = []
    for y in years:
        for stat in ("average", "std_dev"):
            cells.append(F.first(F.when(F.col("year") == y, F.col(stat)), ignorenulls=True)
                         .alias(f"{y}_{stat}"))
    return per_year.groupBy("subject").agg(F.max("max_score").alias("max_score"),
                                           F.min("min_score").alias("min_score"), *cells)


def exam_subject_stats_sql(spark: SparkSession, results: DataFrame, years: Sequence[int],
                           view_name: str = "exam_scores") -> DataFrame:
    """The subject statistics written in SQL: a PIVOT over a named view of typed scores.

    Gives the same rows and columns as :func:`exam_subject_stats` for the given years.
    """
    typed_scores(results).createOrReplaceTempView(view_name)
    year_list = ", ".join(str(int(y)) for y in years)
    return spark.sql(f"""
        WITH valid AS (SELECT subject, year, score FROM {view_name}
                       WHERE subject IS NOT NULL AND score IS NOT NULL),
             ranges AS (SELECT subject, max(score) AS max_score, min(score) AS min_score
                        FROM valid GROUP BY subject),
             cells AS (SELECT * FROM (SELECT subject, year, score FROM valid WHERE year IS NOT NULL)
                       PIVOT (round(avg(score), 2) AS average, round(stddev_samp(score), 2) AS std_dev
                              FOR year IN ({year_list})))
        SELECT * FROM ranges LEFT JOIN cells USING (subject)""")


def exam_subject_year_stats(results: DataFrame) -> DataFrame:
    """Per subject and valid year: result count, mean and sample stddev of valid scores."""
    typed = typed_scores(results).where(F.col("subject").isNotNull() & F.col("year").isNotNull()
                                        & F.col("score").isNotNull())
    return typed.groupBy("subject", "year").agg(
        count_rows().alias("results"), F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("std_dev"))


def exam_outcomes(results: DataFrame) -> DataFrame:
    """Every result with integer year and score and the top-grade, qualified and passed flags."""
    return typed_scores(results).select(
        "student_id", "subject", "year", "score", "grade",
        is_top_grade("grade").alias("top_grade"),
        is_qualified("grade", "subject").alias("qualified"),
        has_passed("grade", "subject").alias("passed"))


def french_max_score(spark: SparkSession, results: DataFrame,
                     view_name: str = "exam_scores") -> DataFrame:
    """Highest French score compared as a number, in SQL over a named view of typed scores."""
    typed_scores(results).createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT max(score) AS max_score FROM {view_name} WHERE subject = 'French'")


def modern_art_recent_results(results: DataFrame, subject: str = "Modern Art",
                              from_year: int = 2007) -> DataFrame:
    """Results of one subject (exact text) from a year onward, score and grade as stored."""
    year = integer_text("year")
    return (results.where((F.col("subject") == subject) & (year >= from_year))
            .select("student_id", "subject", year.alias("year"), "score", "grade"))


def top_exam_result(results: DataFrame) -> DataFrame:
    """The best valid-score result: score desc, then student, year, subject, grade ascending."""
    typed = typed_scores(results).where(F.col("score").isNotNull())
    return first_row(typed, [F.col("score").desc(), F.col("student_id").asc(),
                             F.col("year").asc_nulls_last(), F.col("subject").asc_nulls_last(),
                             F.col("grade").asc_nulls_last()])


def exam_pass_rates(results: DataFrame) -> DataFrame:
    """Per subject and year: results with a grade, how many pass, and the pass rate."""
    typed = typed_scores(results).where(F.col("subject").isNotNull() & F.col("year").isNotNull()
                                        & F.col("grade").isNotNull())
    return (typed.groupBy("subject", "year")
            .agg(count_rows().alias("results"),
                 count_where(has_passed("grade", "subject")).alias("passed"))
            .withColumn("pass_rate", F.col("passed") / F.col("results")))


def exam_grade_matrix(results: DataFrame) -> DataFrame:
    """Subject by grade counts for the exact grades A+ to E; other grades are not counted."""
    names = {"A+": "grade_a_plus"}
    return (results.where(F.col("subject").isNotNull()).groupBy("subject")
            .agg(*[count_where(F.col("grade") == g).alias(names.get(g, f"grade_{g.lower()}"))
                   for g in GRADES]))


def ingest_exam_results(results: DataFrame, split: Split = split_valid) -> tuple[DataFrame, DataFrame]:
    """(typed valid results, quarantine of the other rows unchanged).

    Valid: student id and subject present, integer year, integer score in 0-100, grade one of A+ to E.
    """
    typed = results.withColumn("_year", integer_text("year")).withColumn("_score", integer_text("score"))
    valid = (F.col("student_id").isNotNull() & F.col("subject").isNotNull() & F.col("_year").isNotNull()
             & F.col("_score").between(0, 100) & F.col("grade").isin(*GRADES))
    good, bad = split(typed, valid)
    return (good.select("student_id", "subject", F.col("_year").alias("year"),
                        F.col("_score").alias("score"), "grade"),
            bad.drop("_year", "_score"))


def exam_rows_to_json(results: DataFrame) -> DataFrame:
    """One compact JSON object per result; null fields are omitted."""
    cols = ["student_id", "subject", "year", "score", "grade"]
    return results.select(F.to_json(F.struct(*cols)).alias("value"))


def exam_json_round_trip(spark: SparkSession, results: DataFrame, folder: str) -> DataFrame:
    """Write results as JSON-lines files to a new ``folder`` and read them back typed."""
    write_json(results.select(*EXAM_JSON_SCHEMA.fieldNames()), folder, mode="errorifexists")
    return read_json_records(spark, folder, EXAM_JSON_SCHEMA)


def approx_exam_score_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of valid scores per subject from mergeable quantile
    sketches; the rank error is at most 1/``accuracy`` of the subject's count."""
    typed = typed_scores(results).where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (typed.groupBy("subject").agg(q.alias("_q"))
            .select("subject", F.col("_q")[0].cast("int").alias("median_score"),
                    F.col("_q")[1].cast("int").alias("p90_score")))
