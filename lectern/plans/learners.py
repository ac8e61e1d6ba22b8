"""Learners and their viewing: visit counts with names, and sign-up cohorts.

View counts are aggregated per user before any join, so the learner join sees one row
per viewer and the heavy scripted accounts do not skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import utc_date
from ..operators.aggregate import count_rows
from ..operators.joins import lookup_with_default


def visits_per_user(views: DataFrame) -> DataFrame:
    """View rows per non-null user id."""
    return (views.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(count_rows().alias("visits")))


def learner_visit_names(views: DataFrame, learners: DataFrame,
                        default: str = "BLANK") -> DataFrame:
    """Every viewer's visits with the learner name upper-cased, or ``default`` if unknown."""
    return lookup_with_default(visits_per_user(views), learners, "user_id", "name",
                               default).select("user_id", "visits", "name")


def known_learner_visits(views: DataFrame, learners: DataFrame) -> DataFrame:
    """Visits of viewers who have a learner row, with the name as stored."""
    return (visits_per_user(views).join(learners.select("user_id", "name"), "user_id")
            .select("user_id", "visits", "name"))


def learner_cohorts(learners: DataFrame, views: DataFrame) -> DataFrame:
    """Per sign-up month (UTC): learners who joined and how many ever viewed a chapter."""
    viewers = (views.select("user_id").where(F.col("user_id").isNotNull()).distinct()
               .withColumn("_active", F.lit(1)))
    month = F.trunc(utc_date("joined_at"), "month")
    return (learners.select("user_id", month.alias("cohort_month"))
            .join(viewers, "user_id", "left")
            .groupBy("cohort_month")
            .agg(count_rows().alias("learners"),
                 F.count("_active").alias("active_learners")))
