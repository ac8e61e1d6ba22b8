"""Periodic runs against a search of every period. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from lectern.llm.runs import collapse_runs, periodic_runs, summarize_runs


def _all_runs(words):
    """Runs of at least six words and four periods, by trying every period at every place."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_search_of_every_period(seed):
    rng = random.Random(seed)
    for _ in range(300):
        words = rng.choices(range(rng.choice([1, 2, 3, 5])), k=rng.randrange(60))
        if words and rng.random() < 0.7:
            part = words[:rng.randrange(1, 12)]
            words[rng.randrange(len(words)):] = part * rng.randrange(8)
        found = periodic_runs(np.array(words, np.int64))
        assert [tuple(map(int, run)) for run in zip(*found)] == _all_runs(words)


def test_texts_are_cut_to_one_period(spark):
    texts = ["a b c " * 4 + "d", "a a a a a", "a a\n a\ta  a a", "A a " * 3, None, "", " \n", "one", "x y z w " * 30 + "end", "é ü " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])] + [(None, "b " * 7, "x")],
                                 "doc_id long, text string, runs string").repartition(2)
    found = {(r.doc_id, r.collapsed): (r.n_words, [tuple(run) for run in r.runs]) for r in collapse_runs(docs).collect()}
    for i, text in enumerate([*texts, texts[0]]):
        words = (text or "").split()
        runs = _all_runs(words)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert found[i, " ".join(w for k, w in enumerate(words) if k not in gone)] == (len(words), runs)
    assert found[None, "b"] == (7, [(0, 7, 1)])
    assert collapse_runs(docs.limit(0)).count() == 0


def test_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a " * 7 + "b c " * 4 + "d " * 8), (2, "no run")], "doc_id long, text string")
    first, second = sorted(summarize_runs(docs).collect())
    assert tuple(first)[:6] == (1, 3, 7, 8, 2, 4000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)


def test_long_texts_of_one_word_and_of_long_periods():
    for words, period in ((np.zeros(1_000_000, np.int64), 1), (np.arange(1_000_000) % 249_000, 249_000)):
        assert [tuple(run) for run in zip(*periodic_runs(words))] == [(0, 1_000_000, period)]
