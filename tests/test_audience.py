"""Viewer spans, failure impact, phrases and course paths against direct counts; rows are made up."""

import datetime as dt
import random
import tempfile
from collections import Counter
from itertools import combinations

import pytest

from lectern import jobs
from lectern.operators import aggregate
from lectern.operators.joins import keep_listed
from lectern.plans import audience, courses, phrases

T0 = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def views(spark):
    """Views of few people close together, with repeats, unknown chapters and null ids."""
    rng = random.Random(11)
    rows = [(rng.choice([1, 2, 3, 4, 5, 42, 42, None]), rng.choice([10, 11, 20, 21, 30, 40, 99, None]),
             T0 + dt.timedelta(days=rng.choice([0, 1, 2, 9, 40]), seconds=rng.randrange(0, 9000, 10), microseconds=rng.choice([0, 5])),
             "views-2024-03-01.csv") for _ in range(300)]
    return spark.createDataFrame(rows + rows[:40], "user_id long, chapter_id int, viewed_at timestamp, source_file string").repartition(3)


def test_viewers_of_any_span_of_days(views):
    days = {(r.user_id, r.viewed_at.date()) for r in views.collect() if r.user_id is not None}
    table = audience.returning_viewers(views)
    first = T0.date()
    for a, b in ((0, 0), (0, 41), (1, 2), (2, 9), (3, 8), (10, 39), (40, 90), (50, 60)):
        a, b = first + dt.timedelta(days=a), first + dt.timedelta(days=b)
        assert audience.viewers_between(table, a, b) == len({u for u, d in days if a <= d <= b})
    found = audience.active_viewers(table, (1, 2, 35)).orderBy("view_date").collect()
    assert [r.view_date for r in found] == [first + dt.timedelta(days=i) for i in range(41)]
    for row in found:
        assert tuple(row)[1:] == tuple(len({u for u, d in days if 0 <= (row.view_date - d).days < n}) for n in (1, 2, 35))
    assert audience.active_viewers(audience.returning_viewers(views.limit(0))).count() == 0


@pytest.mark.parametrize("seconds", [60, 3600])
def test_views_around_failures(spark, views, seconds):
    times = [T0 + dt.timedelta(seconds=s) for s in (0, 10, 600, 600, 3600, 7000, 86400 + 5000, 20 * 86400)]
    logs = spark.createDataFrame([("FATAL", t) for t in times] + [("INFO", T0), ("fatal", T0)], "level string, logged_at timestamp")
    rows = {tuple(r) for r in views.collect()}
    length = dt.timedelta(seconds=seconds)
    expected = []
    for t, n in Counter(times).items():
        before, after = ([r for r in rows if a <= r[2] < b] for a, b in ((t - length, t), (t, t + length)))
        people = {r[0] for r in before} - {None}
        expected.append((t, n, len(before), len(after), len(people), len(people & {r[0] for r in after})))
    found = audience.failure_impact(logs, views, seconds=seconds)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_failures_take_only_the_views_near_them(spark, views, monkeypatch):
    dealt = []
    monkeypatch.setattr(audience, "keep_listed", lambda *args: dealt.append(keep_listed(*args)) or dealt[-1])
    monkeypatch.setattr(aggregate, "PART_ROWS", 20)
    logs = spark.createDataFrame([("FATAL", T0 + dt.timedelta(days=9, seconds=4000))], "level string, logged_at timestamp")
    found = audience.failure_impact(logs, views).first()
    days = Counter(r.viewed_at.date() for r in dealt[0].collect())
    assert list(days) == [(T0 + dt.timedelta(days=9)).date()] and found.views_before + found.views_after <= days.total()


def test_viewers_whose_last_view_precedes_a_failure_did_not_stay(spark):
    rows = [(1, 10, T0, "a"), (2, 10, T0, "a"), (2, 10, T0 + dt.timedelta(seconds=90), "a")]
    views = spark.createDataFrame(rows, "user_id long, chapter_id int, viewed_at timestamp, source_file string")
    failed = T0 + dt.timedelta(seconds=60)
    logs = spark.createDataFrame([("FATAL", failed)], "level string, logged_at timestamp")
    assert [tuple(r) for r in audience.failure_impact(logs, views).collect()] == [(failed, 1, 2, 1, 2, 1)]


def test_phrases_run_over_lines(spark):
    lines = [(1, 1, "1"), (1, 2, "00:00:01,000 --> 00:00:02,000"), (1, 3, "It's THE"), (1, 4, None), (1, 5, "data, the"),
             (1, 1500, "00:00:03,000 --> 00:00:04,000"), (1, 1501, "data the data the"), (1, 3000, "data"), (2, 1, "the"), (2, 2, "data  the\tdatas"),
             (3, 7, "no no no no"), (3, 8, "")]
    index = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/index"
    phrases.write_phrase_index(spark.createDataFrame(lines, "doc_id long, line_no int, value string").repartition(4), index)
    found = phrases.find_phrases(spark.read.parquet(index), ["the data", "No, no!", "its the data the data the data", "...", "absent", "datas"])
    first, second = "00:00:01,000", "00:00:03,000"
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("the data", 1, 3, 1, first), ("the data", 1, 5, 1, first), ("the data", 1, 1501, 2, second), ("the data", 2, 1, 1, None),
        ("No, no!", 3, 7, 3, None), ("its the data the data the data", 1, 3, 1, first), ("datas", 2, 2, 1, None)], key=str)


@pytest.mark.parametrize("one_in", [1, 2, 6])
def test_common_paths_equal_all_subsequences(spark, views, one_in):
    listed = {(10, 1), (11, 1), (20, 2), (21, 2), (30, 3), (40, 4), (40, 2)}
    chapters = spark.createDataFrame(sorted(listed) + [(10, 1)], "chapter_id int, course_id int")
    starts = {}
    for user, chapter, at, _ in views.collect():
        for course in (c for ch, c in listed if ch == chapter and user is not None):
            starts.setdefault(user, {})[course] = min(at, starts.get(user, {}).get(course, at))
    histories = [[c for _, c in sorted((at, c) for c, at in s.items())] for s in starts.values()]
    counts = Counter(">".join(map(str, path)) for h in histories for n in range(2, len(h) + 1) for path in combinations(h, n))
    found = courses.common_paths(views, chapters, one_in)
    assert sorted(map(tuple, found.collect())) == sorted(
        (path, n, n / len(histories)) for path, n in counts.items() if n * one_in >= len(histories))


def test_any_order_of_views_gives_the_same_paths(spark, data_root):
    found = jobs.common_course_paths(spark, f"{data_root}/sf0.001", one_in=10).collect()
    users = {r.path: r.users for r in found}
    for path, n in users.items():
        parts = path.split(">")
        if len(parts) > 2:
            assert all(users[">".join(parts[:i] + parts[i + 1:])] >= n for i in range(len(parts)))
