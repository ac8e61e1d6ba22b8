"""Long strings that repeat in near copies of one text, over one shard and over several."""

import random

import pandas as pd

from lectern.llm import repeats


def _near_copies(n):
    """Copies of a made-up text, each with some bytes of its own, so that their windows mostly recur."""
    rng = random.Random(5)
    text = bytes(rng.choices(b"abcdefgh ", k=1200))
    return [text[:300 + 7 * i] + b"<%d>" % i + text[300 + 7 * i:] for i in range(n)]


def _windows(texts):
    return [[t[i:i + repeats.WINDOW] for i in range(len(t) - repeats.WINDOW + 1)] for t in texts]


def test_shards_of_a_gram_share_their_windows_in_few_rows():
    texts, parts = _near_copies(24), 3
    rows = pd.DataFrame({"gram": 1, "piece": [k + (1 << 60) for k in range(24)], "text": texts, "parts": parts, "part": [i % parts for i in range(24)]})
    shards = pd.concat([repeats._compare_shard(own) for _, own in rows.groupby("part")])
    assert len(shards) < 10 * len(texts)  # not a row for each of their windows
    buckets = shards[shards["bucket"].notna()]
    assert len(buckets) == parts ** 2
    merged = pd.concat([repeats._merge_shards(own) for _, own in buckets.groupby(["gram", "bucket"])])
    found = pd.concat([shards[shards["bucket"].isna()], merged])
    marked = {(r.piece, i) for r in found.itertuples() for i in range(r.low, r.high)}
    windows = _windows(texts)
    times = pd.Series([w for own in windows for w in own]).value_counts()
    assert marked == {(k + (1 << 60), i) for k, own in enumerate(windows) for i, w in enumerate(own) if times[w] > 1}
