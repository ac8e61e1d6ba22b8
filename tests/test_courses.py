"""Course reports on small hand-built inputs, plus the laws they obey."""

import datetime as dt
import re

from pyspark.sql import functions as F

from lectern import jobs
from lectern.operators import aggregate
from lectern.operators.joins import broadcast_if_small
from lectern.plans import courses
from tests.oracle import duckdb_rows


def _tables(spark, views, chapters, titles):
    v = spark.createDataFrame(views, "user_id bigint, chapter_id int")
    c = spark.createDataFrame(chapters, "chapter_id int, course_id int")
    t = spark.createDataFrame(titles, "course_id int, title string")
    return v, c, t


def test_small_ranking_example(spark):
    # viewer 1 saw 3 of 4 chapters of course 5 and viewer 2 one; course 6 has one chapter
    views = [(1, 501), (1, 502), (1, 503), (1, 501), (2, 504), (2, 601), (3, 701), (3, 702)]
    chapters = [(i, 5) for i in range(501, 505)] + [(601, 6)] + [(i, 7) for i in range(701, 706)]
    titles = [(5, "Knots"), (6, "Baking "), (7, "Tides"), (8, "Never viewed")]
    v, c, t = _tables(spark, views, chapters, titles)
    got = [tuple(r) for r in courses.course_ranking(v, c, t).orderBy("position").collect()]
    assert got == [(6, "Baking ", 10, 1), (5, "Knots", 4, 2), (7, "Tides", 2, 3)]


def test_thresholds_are_strict(spark):
    # ratios 9/10, 1/2 and 1/4 sit exactly on the bounds and earn the lower tier
    chapters = [(i, 1) for i in range(10)] + [(10 + i, 2) for i in range(2)] + [(20 + i, 3) for i in range(4)]
    views = [(1, i) for i in range(9)] + [(1, 10), (1, 20)]
    v, c, t = _tables(spark, views, chapters, [])
    got = {r.course_id: r.score for r in courses.course_scores(v, c).collect()}
    assert got == {1: 4, 2: 2, 3: 0}


def test_repeated_views_change_nothing(spark, data_root):
    views = spark.read.parquet(f"{data_root}/sf0.001/chapter_views.parquet")
    chapters = spark.read.parquet(f"{data_root}/sf0.001/chapters.parquet")
    once = courses.course_scores(views, chapters).collect()
    twice = courses.course_scores(views.unionAll(views), chapters).collect()
    assert sorted(once) == sorted(twice)


def test_points_distribution_matches_scores(spark, data_root):
    d = f"{data_root}/sf0.01"
    dist = jobs.course_points_distribution(spark, d)
    scores = jobs.course_scores(spark, d)
    joined = dist.join(scores, "course_id", "full")
    bad = joined.where((10 * F.col("users_10") + 4 * F.col("users_4") + 2 * F.col("users_2"))
                       != F.col("score"))
    assert bad.count() == 0 and joined.count() == scores.count()


def test_ranking_and_untitled_cover_scores(spark, data_root):
    d = f"{data_root}/odd"
    ranked = jobs.course_ranking(spark, d).select("course_id")
    untitled = jobs.courses_without_titles(spark, d).select("course_id")
    scored = jobs.course_scores(spark, d).select("course_id")
    assert sorted(ranked.unionAll(untitled).collect()) == sorted(scored.collect())


def test_ingest_accounts_for_every_row(spark, data_root):
    d = f"{data_root}/odd"
    views = spark.read.parquet(f"{d}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{d}/chapters.parquet")
    clean, bad = courses.ingest_chapter_views(views, chapters)
    assert clean.count() + bad.distinct().count() == views.distinct().count()
    assert bad.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())\
        .join(chapters, "chapter_id", "left_semi").count() == 0


def test_approx_viewers_within_bound(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = jobs.approx_course_viewers(spark, d)
    exact = duckdb_rows("""
        SELECT c.course_id, count(DISTINCT v.user_id) FROM chapter_views v
        JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c USING (chapter_id)
        WHERE v.user_id IS NOT NULL GROUP BY 1""", d)
    got = {r.course_id: r.estimated_viewers for r in est.collect()}
    assert set(got) == {k for k, _ in exact}
    for course, n in exact:
        assert abs(got[course] - n) <= 0.1 * n + 2


def test_position_is_distributed_and_total(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("score"), F.col("id").alias("k"))
    from lectern.operators.ranking import with_position
    ranked = with_position(df, [F.col("score").desc(), F.col("k").asc()], num_partitions=7)
    rows = ranked.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    expected = sorted(((r.score, r.k) for r in rows), key=lambda t: (-t[0], t[1]))
    assert [(r.score, r.k) for r in rows] == expected


def test_related_courses_example(spark, monkeypatch):
    # course 10 has viewers 1, 2 and 4, course 20 has 1 and 2, course 30 has 2 and 3
    views = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (4, 4), (None, 1), (4, None), (3, 99)]
    chapters = [(1, 10), (4, 10), (2, 20), (3, 30), (3, 30)]
    v, c, _ = _tables(spark, views, chapters, [])
    expected = [(10, 20, 2, 2 / 3, 1), (10, 30, 1, 1 / 4, 2), (20, 10, 2, 2 / 3, 1), (20, 30, 1, 1 / 3, 2),
                (30, 10, 1, 1 / 4, 2), (30, 20, 1, 1 / 3, 1)]
    assert sorted(map(tuple, courses.related_courses(v, c).collect())) == expected
    for size in (1, 2):  # the same pairs when a viewer's courses are taken in slices
        monkeypatch.setattr(courses, "PAIR_SLICE", size)
        assert sorted(map(tuple, courses.related_courses(v, c).collect())) == expected


def test_related_courses_read_views_once(spark, monkeypatch):
    views = [(user, chapter) for user, chapters in enumerate([(1, 2, 3), (1, 2), (2, 3), (1,), (4,)]) for chapter in chapters] * 2
    v, c, _ = _tables(spark, views + [(None, 1), (1, None), (9, 99)], [(n, 10 * n) for n in (1, 2, 3, 4)], [])
    sized = []
    monkeypatch.setattr(courses, "broadcast_if_small", lambda df: sized.append(df) or broadcast_if_small(df))
    found = courses.related_courses(v, c)
    # Neither the viewers of each course nor the report group views again.
    assert [_dealt_by(df) for df in (sized[-1], found)] == [[], [["course_id"]]]
    assert {r.course_id for r in found.collect()} == {10, 20, 30}  # course 40 shares no viewer
    assert courses.related_courses(v.limit(0), c).count() == 0


def test_sessions_end_after_a_pause_of_more_than_the_gap(spark):
    def at(day, hour, minute, second=0):
        return dt.datetime(2024, 5, day, hour, minute, second)

    rows = [(1, 7, at(1, 9, 50), "a"), (1, 8, at(1, 10, 20), "a"), (1, 8, at(1, 10, 20), "a"), (1, 8, at(1, 10, 20), "b"),
            (1, None, at(1, 10, 50, 1), "a"),                         # a pause of 30 minutes and a second
            (2, 7, at(1, 23, 45), "a"), (2, 7, at(2, 0, 10), "b"),    # past midnight
            (None, 7, at(1, 9, 0), "a")]
    views = spark.createDataFrame(rows, "user_id bigint, chapter_id int, viewed_at timestamp, source_file string")
    got = sorted(map(tuple, courses.viewing_sessions(views).collect()))
    assert got == [(1, at(1, 9, 50), at(1, 10, 20), 3, 2), (1, at(1, 10, 50, 1), at(1, 10, 50, 1), 1, 0),
                   (2, at(1, 23, 45), at(2, 0, 10), 2, 1)]


def _parts(df):
    """Into how many parts the plan deals rows by their values."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", plan)}


def _dealt_by(df):
    """The columns of each shuffle by value in the plan, the last shuffle first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_sessions_of_more_rows_are_found_in_more_parts(spark, monkeypatch):
    start = dt.datetime(2024, 5, 1)
    rows = [(i % 4, i % 3, start + dt.timedelta(minutes=20 * (i // 4) + 15 * (i // 40)), "a") for i in range(120)]
    views = spark.createDataFrame(rows, "user_id bigint, chapter_id int, viewed_at timestamp, source_file string")
    whole = courses.viewing_sessions(views)
    assert 12 not in _parts(whole) and whole.count() == 12
    monkeypatch.setattr(aggregate, "PART_ROWS", 10)
    split = courses.viewing_sessions(views)
    assert _parts(split) == {12} and sorted(split.collect()) == sorted(whole.collect())


def test_sessions_past_midnight_count_each_chapter_once(spark):
    start = dt.datetime(2024, 5, 1, 22, 10)
    rows = [(user, (None, 1, 2, 3)[i % (user + 1)], start + dt.timedelta(minutes=i * pause), source)
            for user, pause in ((1, 29), (2, 30), (3, 31), (3, 700)) for i in range(120) for source in "aab"]
    views = spark.createDataFrame(rows + [(1, 9, None, "a"), (4, 9, None, "a"), (None, 1, start, "a")],
                                  "user_id bigint, chapter_id int, viewed_at timestamp, source_file string")
    sessions = []
    for user, chapter, at, _ in sorted(set(rows), key=lambda row: (row[0], row[2])):
        if not sessions or sessions[-1][0] != user or at - sessions[-1][2] > dt.timedelta(minutes=30):
            sessions.append([user, at, at, 0, set()])
        sessions[-1][2] = at
        sessions[-1][3] += 1
        sessions[-1][4] |= {chapter} - {None}
    found = courses.viewing_sessions(views)
    assert sorted(map(tuple, found.collect())) == [(*row, len(seen)) for *row, seen in sessions]


def test_sessions_deal_out_views_and_then_only_parts_of_days(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "PART_ROWS", 1)
    rows = [(1, 7, dt.datetime(2024, 5, day), "a") for day in (1, 2)]
    views = spark.createDataFrame(rows, "user_id bigint, chapter_id int, viewed_at timestamp, source_file string")
    assert _dealt_by(courses.viewing_sessions(views)) == [["user_id"], ["user_id", "day"]]


def test_course_paths_shuffle_first_views_of_courses_only(spark, monkeypatch):
    at = dt.datetime(2024, 5, 1)
    # Chapter 2 belongs to two courses, which viewer 1 starts at once; viewer 2 came back to course 10.
    rows = [(1, 3, at + dt.timedelta(hours=5), "a"), (1, 2, at, "a"), (1, 2, at, "a"), (None, 1, at, "a"), (3, None, at, "a"), (4, 99, at, "a"),
            (2, 1, at + dt.timedelta(hours=1), "a"), (2, 3, at + dt.timedelta(hours=2), "a"), (2, 2, at + dt.timedelta(hours=3), "b")]
    views = spark.createDataFrame(rows, "user_id bigint, chapter_id int, viewed_at timestamp, source_file string")
    chapters = spark.createDataFrame([(1, 10), (2, 10), (2, 20), (3, 30), (3, 30)], "chapter_id int, course_id int")
    kept, checkpoint = [], type(views).checkpoint
    monkeypatch.setattr(type(views), "checkpoint", lambda df: kept.append(_dealt_by(df)) or checkpoint(df))
    found = courses.common_paths(views, chapters, one_in=1)
    assert kept == [[["user_id"], ["user_id", "course_id"], ["chapter_id", "course_id"]]]  # the last is of the catalogue
    assert sorted(map(tuple, found.collect())) == [("10>20", 2, 1.0), ("10>30", 2, 1.0)]


def test_view_files_of_more_rows_are_audited_in_more_parts(spark, monkeypatch):
    at = dt.datetime(2024, 5, 2)
    rows = [(i % 5, None if i % 7 == 0 else 1, at - dt.timedelta(days=i % 2), "views-2024-05-02.csv") for i in range(60)]
    views = spark.createDataFrame(rows, "user_id bigint, chapter_id int, viewed_at timestamp, source_file string")
    monkeypatch.setattr(aggregate, "PART_ROWS", 10)
    audit = courses.view_file_audit(views)
    assert _parts(audit) == {6}
    assert [tuple(r) for r in audit.collect()] == [("views-2024-05-02.csv", 60, 60 - len(set(rows)), 9, 30)]
