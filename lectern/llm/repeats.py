"""Removal of long byte strings that occur more than once in a corpus.

Every 200-byte window is filed under the lowest-hashed 96-byte gram inside it. Equal
windows have equal grams, so only pieces of text whose gram occurs again need comparing,
and all equal windows meet. Consecutive windows with one gram form a piece, and equal
pieces are compared once. Pieces are dealt into shards by gram. Each shard sorts its
suffixes by Larsson-Sadakane refinement, takes common prefixes with Kasai's algorithm and
marks windows that a neighbour repeats. A gram with more text than a shard holds is split
over several shards, whose different windows are compared in buckets of their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .words import mix, text_groups

WINDOW, GRAM = 200, 96
SHARD_BYTES = 2_000_000
PIECE_WINDOWS = 5000
_BLOCK = 1 << 20
_END = 0xFF  # never occurs in UTF-8

_CODES = np.random.default_rng(40).integers(0, 1 << 64, 256, np.uint64)
_STEPS = np.random.default_rng(41).integers(0, 1 << 64, 8, np.uint64) | np.uint64(1)

PIECE = "text_a long, text_b long, start long, windows long, gram long, piece long, places long"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 96 bytes from each position on."""
    sums, size = [_CODES[data]], 1
    while size < 64:
        sums.append(sums[-1][:-size] * _STEPS[len(sums)] + sums[-1][size:])
        size *= 2
    return mix(sums[6][:-32] * _STEPS[7] + sums[5][64:])


def pieces(text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """Start, number of windows, gram hash and content hash of each piece of a text.

    The last number says at how many places the gram stands in the piece as the lowest of a
    window; only if there are several can the piece repeat a window by itself.
    """
    data = np.frombuffer(text, np.uint8)
    for lo in range(0, len(data) - WINDOW + 1, _BLOCK):
        grams = _gram_hashes(data[lo:lo + _BLOCK + WINDOW - 1])
        at = np.uint64((1 << 21) - 1)
        low = (grams & ~at) | np.arange(len(grams), dtype=np.uint64)
        span, size = WINDOW - GRAM + 1, 1
        while 2 * size <= span:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        anchors = (np.minimum(low[:len(low) - span + size], low[span - size:]) & at).astype(np.int64)
        chosen = grams[anchors]
        starts = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1, [len(chosen)]])
        place = np.cumsum(np.diff(anchors, prepend=0) != 0)
        for first, end, gram in zip(starts.tolist(), starts[1:].tolist(), chosen[starts[:-1]].tolist()):
            for a in range(first, end, PIECE_WINDOWS):  # only text that repeats itself has long pieces
                b = min(end, a + PIECE_WINDOWS)
                content = hashlib.blake2b(text[lo + a:lo + b - 1 + WINDOW], digest_size=8).digest()
                yield lo + a, b - a, gram, int.from_bytes(content, "little"), int(place[b - 1] - place[a]) + 1


def _find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [batch.column(c).to_numpy() for c in ("text_a", "text_b")]
        for first, texts in text_groups(batch.column("text")):
            found = [list(pieces(t)) for t in texts]
            rows = np.repeat(np.arange(first, first + len(texts)), [len(f) for f in found])
            table = np.array([p for f in found for p in f], np.uint64).reshape(-1, 5).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(c)) for c in (ids[0][rows], ids[1][rows], *table.T)],
                ["text_a", "text_b", "start", "windows", "gram", "piece", "places"])


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of ``data`` sorted by their next ``depth`` bytes at least.

    Also returns, for each position, its group of equal prefixes and its first 8 bytes.

    Larsson-Sadakane: groups of equal prefixes are split by the group of the suffix that
    starts after the prefix; each round doubles the prefix and takes only unsplit groups.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    heads = np.zeros(n, np.uint64)
    for i in range(8):
        heads = (heads << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(heads, kind="stable")
    new = np.diff(heads[order], prepend=~heads[order[:1]]) != 0
    group = np.empty(n + 1, np.int64)
    group[n] = -1
    group[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    size = 8
    while size < depth:
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_):
            break
        at = order[open_]
        own, after = group[at], group[np.minimum(at + size, n)]
        sort = np.lexsort((after, own))
        order[open_], own, after = at[sort], own[sort], after[sort]
        new[open_] = (np.diff(own, prepend=-2) != 0) | (np.diff(after, prepend=-2) != 0)
        group[order[open_]] = np.maximum.accumulate(np.where(new[open_], open_, 0))
        size *= 2
    return order, group, heads


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its 200-byte windows occur again in these texts."""
    data = np.frombuffer(b"".join(t + bytes([_END]) for t in texts) + bytes(WINDOW), np.uint8)
    order, group, heads = suffix_order(data, WINDOW)
    before = np.empty(len(data), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    windows = np.array([len(t) - WINDOW + 1 for t in texts])
    marked = np.zeros(len(data), bool)
    # Kasai's algorithm in step over all texts: moving on by a byte loses at most one byte
    # of the common prefix with the suffix before it in the order. That holds for suffixes
    # in strict order; those in one group are equal over a window anyway.
    by_length = np.argsort(-windows)
    common = np.zeros(len(texts), np.int64)
    for i in range(max(windows)):
        live = by_length[:np.searchsorted(-windows[by_length], -i)]
        here = starts[live] + i
        other = before[here]
        tied = (other >= 0) & (group[here] == group[other])
        length = np.where(tied, WINDOW, np.maximum(common[live] - 1, 0))
        grow = np.flatnonzero((other >= 0) & ~tied)
        while len(grow):
            at = np.minimum(length[grow], WINDOW - 8)
            reach = np.minimum(other[grow] + at, len(data) - 1)
            grow, at = (x[heads[here[grow] + at] == heads[reach]] for x in (grow, at))
            length[grow] = at + 8
            grow = grow[length[grow] < WINDOW]
        common[live] = np.where(tied | (other < 0), 0, length)
        same = (other >= 0) & (length >= WINDOW)
        marked[here[same]] = marked[other[same]] = True
    return [marked[s:s + w] for s, w in zip(starts, windows)]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _compare_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated windows of one shard.

    Of a gram in several shards also each different window, once, in a row for each bucket of
    hashes. Only those not repeated here have their places, as the others are known to be.
    """
    rows = rows.reset_index(drop=True)
    marks = repeated_windows(rows["text"].tolist())
    out = [(gram, piece, a, b, None, None, None) for gram, piece, marked in zip(rows["gram"], rows["piece"], marks)
           for a, b in zip(*_runs(marked))]
    for (gram, parts), some in rows[rows["parts"] > 1].groupby(["gram", "parts"]):
        hashes = np.array([hashlib.blake2b(text[i:i + WINDOW], digest_size=16).digest()
                           for k, text in some["text"].items() for i in range(len(marks[k]))], "S16")
        marked = np.concatenate([marks[k] for k in some.index])
        places = np.array([(piece, i) for k, piece in some["piece"].items() for i in np.flatnonzero(~marks[k])], np.int64).reshape(-1, 2)
        single, known = hashes[~marked], np.unique(hashes[marked])
        bucket, known_bucket = (h.view(np.uint64)[::2] % np.uint64(parts) for h in (single, known))
        for number in np.union1d(bucket, known_bucket):
            own = bucket == number
            out.append((gram, None, None, None, int(number), single[own].tobytes() + known[known_bucket == number].tobytes(),
                        places[own].tobytes()))
    return pd.DataFrame(out, columns=["gram", "piece", "low", "high", "bucket", "windows", "places"], dtype=object).astype(
        {c: "Int64" for c in ("gram", "piece", "low", "high", "bucket")})


def _merge_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of a bucket that another shard has too; each shard lists a window once."""
    windows = [np.frombuffer(w, "S16") for w in rows["windows"]]
    _, kind, times = np.unique(np.concatenate(windows), return_inverse=True, return_counts=True)
    found, start = [], 0
    for own, places in zip(windows, rows["places"]):
        places = np.frombuffer(places, np.int64).reshape(-1, 2)
        found.append(places[times[kind[start:start + len(places)]] > 1])
        start += len(own)
    piece, low = np.concatenate(found).T
    return pd.DataFrame({"gram": rows["gram"].iloc[0], "piece": piece, "low": low, "high": low + 1})


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, wanted in zip(batch.column("text").cast(pa.binary()), batch.column("wanted")):
            text, wanted = text.as_py(), wanted.as_py()
            yield pa.RecordBatch.from_arrays([
                pa.array([w["gram"] for w in wanted], pa.int64()), pa.array([w["piece"] for w in wanted], pa.int64()),
                pa.array([text[w["start"]:w["start"] + w["windows"] - 1 + WINDOW] for w in wanted], pa.binary()),
            ], ["gram", "piece", "text"])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("ranges")):
            text, kept, end, spans, removed = text.as_py() or b"", [], 0, 0, 0
            for low, high in sorted((r["low"], r["high"]) for r in ranges.as_py() or ()):
                if low > end or not spans:
                    spans += 1
                    kept.append(text[end:low])
                removed += max(0, high - max(low, end))
                end = max(end, high)
            kept.append(text[end:])
            kept = b"".join(kept)
            rows.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove each byte covered by a 200-byte string that also starts anywhere else in ``docs``.

    Takes (doc_id, text) and returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256,
    kept) for each row; ``kept`` holds the remaining bytes, which may split a character.
    Strings never span two texts and are judged on the input. Null texts count as empty.
    Rows are told apart by their text, so null or repeated doc_ids and repeated rows are
    handled alike: copies of a text of 200 bytes or more lose all of it. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_a"),
                       F.xxhash64(F.lit(1), "text").alias("text_b"))
    found = saved(docs.drop("doc_id").where(F.octet_length("text") >= WINDOW).mapInArrow(_find_pieces, PIECE), "pieces")
    shared = found.groupBy("gram").agg(F.sum("places").alias("times")).where("times > 1")
    found = saved(found.join(shared.select("gram"), "gram").groupBy(*found.columns)
                  .agg(F.count("*").alias("times")), "shared-pieces")
    kinds = found.groupBy("gram", "piece").agg(
        F.sum("times").alias("times"), F.min(F.struct("text_a", "text_b", "start")).alias("at"),
        F.first("windows").alias("windows"), F.first("places").alias("places"))
    split = (kinds.groupBy("gram").agg(F.sum("places").alias("kinds"), F.sum(F.col("windows") + WINDOW).alias("size"))
             .where("kinds > 1").select("gram", F.ceil(F.col("size") / shard_bytes).alias("parts")))
    kinds = saved(kinds.join(split, "gram", "left"), "kinds")
    compared = kinds.where("parts IS NOT NULL")
    size = compared.agg(F.sum(F.col("windows") + WINDOW)).first()[0] or 0
    shards = 1 + 2 * size // shard_bytes
    wanted = compared.groupBy("at.text_a", "at.text_b").agg(
        F.collect_list(F.struct("gram", "piece", "at.start", "windows")).alias("wanted"))
    texts = (docs.join(wanted, ["text_a", "text_b"]).select("text", "wanted")
             .mapInArrow(_cut_pieces, "gram long, piece long, text binary")
             .groupBy("gram", "piece").agg(F.first("text").alias("text"))
             .join(split, "gram")
             .withColumn("part", F.pmod("piece", "parts"))
             .withColumn("shard", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("gram"), F.lit(shards)))
                         .otherwise(F.xxhash64("gram", "part"))))
    runs = saved(texts.groupBy("shard").applyInPandas(
        _compare_shard, "gram long, piece long, low long, high long, bucket long, windows binary, places binary"), "repeated-windows")
    merged = runs.where("bucket IS NOT NULL").groupBy("gram", "bucket").applyInPandas(
        _merge_shards, "gram long, piece long, low long, high long")
    repeated = (kinds.where("times > 1").select("gram", "piece", F.lit(0).cast("long").alias("low"),
                                                F.col("windows").alias("high"))
                .unionByName(runs.where("bucket IS NULL").select("gram", "piece", "low", "high"))
                .unionByName(merged))
    ranges = (found.join(repeated, ["gram", "piece"]).groupBy("text_a", "text_b").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("low")).alias("low"),
        (F.col("start") + F.col("high") - 1 + WINDOW).alias("high"))).alias("ranges")))
    return docs.join(ranges, ["text_a", "text_b"], "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
