"""Course engagement: completion ratios, completion points, course scores and rankings.

A viewer's completion of a course is the share of the course's chapter rows whose
chapter the viewer has seen at least once. Each (viewer, course) pair earns points by
strict thresholds on that ratio, and a course's score is the sum over its viewers.

Scale notes: the only large input is ``chapter_views``. It is projected to two columns
and de-duplicated first (partial aggregation removes repeats before the shuffle), then
joined to the chapter catalogue, which is broadcast when its size check passes;
otherwise adaptive execution splits the hot chapter's partition. Every later step works
on (viewer, course) pairs or per-course rows.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import utc_date
from ..operators.aggregate import count_rows, count_where, part_count
from ..operators.joins import broadcast_if_small
from ..operators.quarantine import Split, split_valid
from ..operators.ranking import top_k, with_position
from ..session import checkpoint_root

# Completion points: a ratio strictly above each bound earns its points; else 0.
POINT_TIERS = ((0.9, 10), (0.5, 4), (0.25, 2))


def completion_points(ratio: Column | str, tiers=POINT_TIERS) -> Column:
    """Points of one (viewer, course) pair from its completion ratio."""
    ratio = F.col(ratio) if isinstance(ratio, str) else ratio
    expr = None
    for bound, points in tiers:
        expr = (F.when(ratio > bound, points) if expr is None
                else expr.when(ratio > bound, points))
    return expr.otherwise(0)


def distinct_chapter_views(views: DataFrame) -> DataFrame:
    """One row per distinct (user_id, chapter_id); view times are dropped first and nulls
    form pairs of their own."""
    return views.select("user_id", "chapter_id").distinct()


def viewed_pairs(views: DataFrame) -> DataFrame:
    """Distinct (user_id, chapter_id) pairs with both ids present."""
    return (views.select("user_id", "chapter_id")
            .where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .distinct())


def course_sizes(chapters: DataFrame) -> DataFrame:
    """Chapters per course: the number of catalogue rows, repeated rows counted."""
    return chapters.groupBy("course_id").agg(count_rows().alias("chapters"))


def _seen_per_pair(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(user_id, course_id, seen) for every pair with at least one seen chapter row."""
    catalogue = broadcast_if_small(chapters.select("chapter_id", "course_id"))
    return (viewed_pairs(views).join(catalogue, "chapter_id")
            .groupBy("user_id", "course_id").agg(count_rows().alias("seen")))


def _course_totals(chapters: DataFrame) -> DataFrame:
    return broadcast_if_small(course_sizes(chapters).withColumnRenamed("chapters", "total"))


def course_completion(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per (user_id, course_id) with at least one seen chapter: seen, total and ratio."""
    return (_seen_per_pair(views, chapters).join(_course_totals(chapters), "course_id")
            .select("user_id", "course_id", "seen", "total",
                    (F.col("seen") / F.col("total")).alias("ratio")))


def _seen_histogram(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course and seen count: how many viewers saw that many of its chapter rows,
    with the course total and the points those viewers earn.

    Counting pairs per (course, seen) first (combined map-side) leaves at most one row
    per distinct seen count of a course, so the join with course totals and a course
    holding most viewers stay small.
    """
    histogram = (_seen_per_pair(views, chapters).groupBy("course_id", "seen")
                 .agg(count_rows().alias("viewers")))
    return (histogram.join(_course_totals(chapters), "course_id")
            .withColumn("points", completion_points(F.col("seen") / F.col("total"))))


def course_scores(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Score per viewed course: the sum of its viewers' completion points."""
    return (_seen_histogram(views, chapters).groupBy("course_id")
            .agg(F.sum(F.col("points") * F.col("viewers")).cast("long").alias("score")))


# A course table is small however many views there are.
RANKING_RANGES = 16


def course_ranking(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Titled course scores with their 1-based position by score, then course id.

    Courses without a title row drop out; a null title is kept.
    """
    titled = course_scores(views, chapters).join(
        broadcast_if_small(titles.select("course_id", "title")), "course_id")
    ranked = with_position(titled, [F.col("score").desc(), F.col("course_id").asc()], num_partitions=RANKING_RANGES)
    return ranked.select("course_id", "title", "score", "position")


def courses_without_titles(views: DataFrame, chapters: DataFrame,
                           titles: DataFrame) -> DataFrame:
    """Scored courses that have no title row and so drop out of the ranking."""
    return course_scores(views, chapters).join(
        broadcast_if_small(titles.select("course_id")), "course_id", "left_anti")


def course_points_distribution(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per viewed course, how many (viewer, course) pairs fall in each points tier."""
    tiers = _seen_histogram(views, chapters)
    return tiers.groupBy("course_id").agg(
        *[F.sum(F.when(F.col("points") == p, F.col("viewers")).otherwise(0)).cast("long")
          .alias(f"users_{p}") for p in (10, 4, 2, 0)])


def learner_progress(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per viewer: courses started, courses nearly finished (ratio > 0.9) and points."""
    pairs = course_completion(views, chapters)
    return pairs.groupBy("user_id").agg(
        count_rows().alias("courses_started"),
        count_where(F.col("ratio") > POINT_TIERS[0][0]).alias("courses_completed"),
        F.sum(completion_points("ratio")).cast("long").alias("points"))


def chapter_reach(views: DataFrame) -> DataFrame:
    """Per chapter id seen in the views: view rows and distinct viewers."""
    return (views.where(F.col("chapter_id").isNotNull())
            .groupBy("chapter_id")
            .agg(count_rows().alias("views"), F.countDistinct("user_id").alias("viewers")))


def daily_course_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course and UTC view date: view rows and distinct viewers.

    A view counts once for every distinct course its chapter is listed under.
    """
    links = broadcast_if_small(chapters.select("chapter_id", "course_id").distinct())
    dated = views.select("user_id", "chapter_id", utc_date("viewed_at").alias("view_date"))
    return (dated.join(links, "chapter_id")
            .groupBy("course_id", "view_date")
            .agg(count_rows().alias("views"), F.countDistinct("user_id").alias("viewers")))


def top_viewers(views: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` viewers with the most view rows (ties by user id), with distinct chapters."""
    counts = (views.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(count_rows().alias("views"),
                   F.countDistinct("chapter_id").alias("distinct_chapters")))
    return top_k(counts, [F.col("views").desc(), F.col("user_id").asc()], k)


_VIEW_FILE_DATE = r"^views-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def view_file_audit(views: DataFrame) -> DataFrame:
    """Per delivery file: rows, exact repeated rows, rows missing an id and late rows.

    A row is late when its UTC view date is before the date in the file name
    ``views-YYYY-MM-DD.csv``; other file names give a null late count. Rows are dealt out
    before they are counted, as few of them repeat.
    """
    row = ["user_id", "chapter_id", "viewed_at", "source_file"]
    copies = views.repartition(part_count(views), *row).groupBy(*row).agg(count_rows().alias("copies"))
    file_date = F.when(F.col("source_file").rlike(_VIEW_FILE_DATE),
                       F.try_to_date(F.regexp_extract("source_file", _VIEW_FILE_DATE, 1),
                                     "yyyy-MM-dd"))
    late = F.when(file_date.isNotNull(),
                  F.when(utc_date("viewed_at") < file_date, F.col("copies")).otherwise(0))
    missing = F.col("user_id").isNull() | F.col("chapter_id").isNull()
    return copies.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - count_rows()).alias("repeated_rows"),
        F.sum(F.when(missing, F.col("copies")).otherwise(0)).alias("null_id_rows"),
        F.sum(late).cast("long").alias("late_rows"))


def approx_course_viewers(views: DataFrame, chapters: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct viewers per course from mergeable HyperLogLog sketches.

    One sketch of viewer ids is built per chapter (combined map-side, so a hot chapter
    costs one sketch), joined to the chapter's courses, and the sketches of a course are
    unioned. Raw views never reach a join. ``lg_k`` = 12 keeps the relative error near
    1.6%; small chapters stay in the sketch's exact list mode.
    """
    per_chapter = (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
                   .groupBy("chapter_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    links = broadcast_if_small(chapters.select("chapter_id", "course_id").distinct())
    return (per_chapter.join(links, "chapter_id").groupBy("course_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                 .alias("estimated_viewers")))


# A viewer of more courses than this has the pairs made in slices, by several tasks.
PAIR_SLICE = 1000


def related_courses(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course, every other course with a common viewer, ranked by similarity.

    ``similarity`` is the number of common viewers over that of viewers of either course.
    Viewers with the same courses are counted together first, so pairs are made once per
    distinct set of courses and summed before they are shuffled. A course also makes a pair
    with itself, which counts its viewers. The pairs, which grow with the catalogue and not
    with the views, are checkpointed, so that views are read and grouped once.
    """
    checkpoint_root(views.sparkSession)
    links = broadcast_if_small(chapters.select("chapter_id", "course_id").distinct())
    watched = viewed_pairs(views).join(links, "chapter_id")
    sets = (watched.groupBy("user_id").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
            .groupBy("courses").agg(count_rows().alias("users")))
    slices = (sets.select("courses", "users", F.explode(
        F.sequence(F.lit(1), F.size("courses"), F.lit(PAIR_SLICE))).alias("first"))
        .repartition("courses", "first"))
    firsts = slices.select("courses", "users", "first", F.posexplode(
        F.slice("courses", F.col("first"), F.lit(PAIR_SLICE))).alias("at", "a"))
    pairs = (firsts.select("a", "users", F.explode(F.slice(
        "courses", F.col("first") + F.col("at"), F.size("courses"))).alias("b"))
        .groupBy("a", "b").agg(F.sum("users").alias("common_viewers")).checkpoint())
    viewers = broadcast_if_small(pairs.where("a = b").select("a", "common_viewers"))
    both = F.explode(F.array(F.struct(F.col("a").alias("course_id"), F.col("b").alias("related_course_id")),
                             F.struct(F.col("b").alias("course_id"), F.col("a").alias("related_course_id"))))
    # Dealt out before the joins, while a pair has no more than its ids and a count.
    related = (pairs.where("a <> b").select(both.alias("pair"), "common_viewers")
               .select("pair.*", "common_viewers").repartition("course_id"))
    either = F.col("viewers") + F.col("related_viewers") - F.col("common_viewers")
    closest = Window.partitionBy("course_id").orderBy(F.col("similarity").desc(), "related_course_id")
    return (related.join(viewers.toDF("course_id", "viewers"), "course_id")
            .join(viewers.toDF("related_course_id", "related_viewers"), "related_course_id")
            .select("course_id", "related_course_id", "common_viewers", (F.col("common_viewers") / either).alias("similarity"))
            .withColumn("position", F.row_number().over(closest)))


def course_drop_off(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per chapter of a course: its viewers, and how many watched nothing of the course after it.

    Of chapters seen last at the same time the highest id counts. A chapter's repeated views
    leave one row, that of the latest, before courses are looked at.
    """
    links = broadcast_if_small(chapters.select("chapter_id", "course_id").distinct())
    latest = (views.where("user_id IS NOT NULL AND chapter_id IS NOT NULL").groupBy("user_id", "chapter_id")
              .agg(F.max("viewed_at").alias("viewed_at")))
    viewers = latest.groupBy("chapter_id").agg(count_rows().alias("viewers"))
    stops = (latest.join(links, "chapter_id").groupBy("user_id", "course_id")
             .agg(F.max(F.struct("viewed_at", "chapter_id")).alias("last"))
             .groupBy("course_id", F.col("last.chapter_id").alias("chapter_id")).agg(count_rows().alias("stopped")))
    return (links.join(viewers, "chapter_id", "left").join(stops, ["course_id", "chapter_id"], "left")
            .fillna(0, ["viewers", "stopped"])
            .select("course_id", "chapter_id", "viewers", "stopped",
                    F.try_divide("stopped", "viewers").alias("stop_share")))


def common_paths(views: DataFrame, chapters: DataFrame, one_in: int = 20) -> DataFrame:
    """Orders of two or more courses that at least one in ``one_in`` viewers started them in.

    A viewer's courses are put in order of their first views, then ids, and searched for common
    subsequences with PrefixSpan. Returns path (ids joined by '>'), users and share. A task's
    views of a course leave one row per viewer, that of the earliest, before they are shuffled.
    """
    links = broadcast_if_small(chapters.select("chapter_id", "course_id").distinct())
    started = (views.where("user_id IS NOT NULL AND chapter_id IS NOT NULL").join(links, "chapter_id")
               .groupBy("user_id", "course_id").agg(F.min("viewed_at").alias("at")))
    ordered = F.sort_array(F.collect_list(F.struct("at", "course_id")))
    checkpoint_root(views.sparkSession)
    histories = started.groupBy("user_id").agg(ordered.alias("courses")).select(
        F.transform("courses", lambda c: F.array(c["course_id"])).alias("sequence")).checkpoint()
    users, longest = histories.agg(count_rows(), F.max(F.size("sequence"))).first()
    if not users:
        return views.sparkSession.createDataFrame([], "path string, users long, share double")
    # The exact bound follows; this one only must not lie above it.
    search = PrefixSpan(minSupport=max(0.0, 1 / one_in - 1e-9), maxPatternLength=longest, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(histories).where((F.size("sequence") > 1) & (F.col("freq") * one_in >= users))
    return found.select(F.array_join(F.flatten("sequence").cast("array<string>"), ">").alias("path"),
                        F.col("freq").alias("users"), (F.col("freq") / users).alias("share"))


def viewing_sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per sitting of a viewer: first and last view, views and distinct chapters.

    A view more than ``gap_minutes`` after the viewer's previous one starts a new session.
    Sessions are first found within each day, so a viewer with very many views is spread
    over tasks; then one row per daily part, with the chapters seen in it, is put in order
    per viewer, and parts that a day's end has cut are joined.
    """
    tasks = part_count(views)
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def with_start(df: DataFrame, name: str, keys: list[str], first: str, last: str) -> DataFrame:
        """Add the start of the run of rows, with no pause above the gap, that a row is in."""
        in_order = Window.partitionBy(*keys).orderBy(first)
        before = F.lag(last).over(in_order)
        starts = df.withColumn("start", F.when(before.isNull() | (F.col(first) > before + gap), F.col(first)))
        return starts.withColumn(name, F.max("start").over(in_order))

    day = F.floor(F.unix_seconds("viewed_at") / 86400)
    rows = (views.where("user_id IS NOT NULL AND viewed_at IS NOT NULL")
            .select("user_id", "chapter_id", "viewed_at", "source_file", day.alias("day"))
            .repartition(tasks, "user_id", "day").distinct())
    parts = (with_start(rows, "part_start", ["user_id", "day"], "viewed_at", "viewed_at")
             .groupBy("user_id", "day", "part_start")
             .agg(F.max("viewed_at").alias("last"), count_rows().alias("views"), F.collect_set("chapter_id").alias("seen")))
    return (with_start(parts.repartition(tasks, "user_id"), "session_start", ["user_id"], "part_start", "last")
            .groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("views").alias("views"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).cast("long").alias("chapters")))


def ingest_chapter_views(views: DataFrame, chapters: DataFrame, split: Split = split_valid) -> tuple[DataFrame, DataFrame]:
    """(clean views, quarantine).

    Clean: rows with both ids whose chapter is in the catalogue, exact repeats kept once.
    Quarantine: every other row, unchanged and with repeats.
    """
    known = broadcast_if_small(
        chapters.select("chapter_id").distinct().withColumn("_known", F.lit(True)))
    flagged = views.join(known, "chapter_id", "left")
    valid = F.col("user_id").isNotNull() & F.col("_known").isNotNull()
    good, bad = split(flagged, valid)
    cols = ["user_id", "chapter_id", "viewed_at", "source_file"]
    return good.select(*cols).distinct(), bad.select(*cols)
