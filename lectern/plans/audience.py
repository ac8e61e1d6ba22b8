"""Who watched when: exact viewers of any span of days, and viewing around failures.

Both reports turn a viewer's views into intervals of dates or seconds in which the viewer
counts. Intervals of all viewers are added up as changes at their two ends, so the work grows
with the views alone and not with the number of spans or failures they fall into.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import utc_date
from ..operators.aggregate import count_rows, part_count
from ..operators.joins import keep_listed
from ..session import checkpoint_root

SPANS = (1, 7, 30)


def returning_viewers(views: DataFrame) -> DataFrame:
    """(view_date, previous_date, viewers): viewers of a date by the date they watched before.

    ``previous_date`` is null for those who had never watched. The table has a row for a pair
    of dates at most, however many viewers there are, and answers :func:`viewers_between`.
    """
    days = (views.where("user_id IS NOT NULL").select("user_id", utc_date("viewed_at").alias("view_date")).distinct())
    before = F.lag("view_date").over(Window.partitionBy("user_id").orderBy("view_date"))
    return days.withColumn("previous_date", before).groupBy("view_date", "previous_date").agg(count_rows().alias("viewers"))


def viewers_between(returning: DataFrame, first: date, last: date) -> int:
    """How many different people watched from ``first`` to ``last``, from :func:`returning_viewers`.

    Each counts on their first day in the span, when their day before lies outside it.
    """
    new = F.col("previous_date").isNull() | (F.col("previous_date") < F.lit(first))
    return returning.where(F.col("view_date").between(F.lit(first), F.lit(last)) & new).agg(F.sum("viewers")).first()[0] or 0


def active_viewers(returning: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per date from the first to the last one with views: exact viewers of the spans that end with it.

    Viewers who return after ``p`` on date ``d`` are new to a span of ``n`` days that ends on a
    date from the later of ``d`` and ``p + n`` up to ``d + n - 1``.
    """
    changes = []
    for days in spans:
        start = F.greatest("view_date", F.date_add("previous_date", days))
        changes += [F.struct(at.alias("view_date"), F.lit(days).alias("days"), (F.col("viewers") * sign).alias("change"))
                    for at, sign in ((start, 1), (F.date_add("view_date", days), -1))]
    by_date = (returning.select(F.explode(F.array(*changes)).alias("c")).select("c.*")
               .groupBy("view_date").pivot("days", list(spans)).agg(F.sum("change")))
    calendar = returning.agg(F.min("view_date").alias("a"), F.max("view_date").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("view_date"))
    so_far = Window.orderBy("view_date").rowsBetween(Window.unboundedPreceding, 0)  # a row for each date
    return calendar.join(by_date, "view_date", "left").select(
        "view_date", *[F.coalesce(F.sum(str(days)).over(so_far), F.lit(0)).alias(f"viewers_{days}d") for days in spans])


def failure_impact(logs: DataFrame, views: DataFrame, level: str = "FATAL", seconds: int = 3600) -> DataFrame:
    """Per time of a ``level`` log record (level, logged_at): views and viewers before and after it.

    Before means the ``seconds`` up to the failure, after those from it on; repeated view rows
    count once. Log times are whole seconds, so views can be placed by their second. Views are
    added up from the first on, and read off at both ends of these spans. A viewer is one before
    every failure from a view up to their next one, and stays if that one comes soon enough.
    """
    checkpoint_root(views.sparkSession)
    failures = (logs.where(F.col("level") == level).groupBy(F.unix_seconds("logged_at").alias("failed"))
                .agg(count_rows().alias("fatal_records")).checkpoint())
    read_at = failures.select("failed", "fatal_records", F.explode(F.array(*[F.col("failed") + n for n in (-seconds, 0, seconds)])).alias("at"))

    # Only views near a failure matter. A viewer's are put in order hour by hour, so one with very many is spread over tasks.
    def span(at: Column) -> Column:
        return F.floor(at / seconds)

    tasks, at = part_count(views), F.col("at")
    hour = F.floor(at / 3600).alias("hour")
    by_second = (keep_listed(views.select("user_id", "chapter_id", "viewed_at", "source_file", F.unix_seconds("viewed_at").alias("at"))
                             .withColumn("span", span(at)), read_at.select(span(at).alias("span")), "span")
                 .select("user_id", "chapter_id", "viewed_at", "source_file", "at", hour).repartition(tasks, "user_id", "hour")
                 .distinct().groupBy("user_id", "hour", "at").agg(count_rows().alias("views")))
    hours = by_second.groupBy("user_id", "hour").agg(F.sort_array(F.collect_list(F.struct("at", "views"))).alias("seen"))
    known = F.col("user_id").isNotNull()
    # Views without a viewer have no next one, and need not meet in one task.
    later = F.lead(F.col("seen")[0]["at"]).over(Window.partitionBy("user_id", "alone").orderBy("hour"))
    alone = F.when(~known, F.col("hour"))
    following = F.concat(F.transform(F.slice("seen", F.lit(2), F.size("seen")), lambda s: s["at"]), F.array("later"))
    pairs = (hours.withColumn("alone", alone).repartition(tasks, "user_id", "alone").withColumn("later", later)
             .select("user_id", F.explode(F.arrays_zip("seen", following.alias("next"))).alias("p"))
             .select("user_id", "p.seen.at", "p.seen.views", "p.next"))

    until = F.least(at + seconds, F.col("next"))
    kept_from = F.greatest(at, F.col("next") - seconds)
    kept = F.when(known & F.col("next").isNotNull() & (kept_from < until), 1).otherwise(0)
    at_once = F.when(kept_from == at, kept).otherwise(0)
    names = ["views", "viewers", "kept"]

    def change(second: Column, *values: Column | int) -> Column:
        """What is added to the three numbers of all later seconds."""
        return F.struct(second.alias("at"), *[(F.lit(v) if isinstance(v, int) else v).cast("long").alias(n) for n, v in zip(names, values)])

    changes = F.array_compact(F.array(
        change(at, F.col("views"), known.cast("int"), at_once), F.when(known, change(until, 0, -1, -kept)),
        F.when(kept > at_once, change(kept_from, 0, 0, 1))))
    line = pairs.select(F.explode(changes).alias("c")).select("c.*").unionByName(
        read_at.select("at", F.lit(True).alias("wanted")).distinct(), True)
    sums = (line.groupBy(hour, "at").agg(F.max("wanted").alias("wanted"), *[F.sum(n).alias(n) for n in names]).checkpoint())
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # a row for each hour
    offsets = sums.groupBy("hour").agg(*[F.sum(n).alias(n) for n in names]).select(
        "hour", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_offset") for n in names])
    in_hour = Window.partitionBy("hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    so_far = (sums.withColumns({n: F.coalesce(F.sum(n).over(in_hour), F.lit(0)) for n in names}).where("wanted").join(offsets, "hour")
              .select("at", *[(F.col(n) + F.col(f"{n}_offset")).alias(n) for n in names]))

    def read(name: str, second: Column) -> Column:
        return F.max(F.when(at == second, F.col(name)))

    failed = F.col("failed")
    return read_at.join(so_far, "at").groupBy("failed", "fatal_records").agg(
        (read("views", failed) - read("views", failed - seconds)).alias("views_before"),
        (read("views", failed + seconds) - read("views", failed)).alias("views_after"),
        read("viewers", failed).alias("viewers_before"), read("kept", failed).alias("viewers_kept"),
    ).select(F.timestamp_seconds("failed").alias("failed_at"), "fatal_records", "views_before", "views_after", "viewers_before", "viewers_kept")
