"""Similarity join of documents by the Jaccard coefficient of their word shingles.

Documents with equal sets are joined first and go on as one set. Each set gets min-hash
bands; sets that share a band meet, through a chain of such meetings, in one group. With
60 bands of 4 values, a pair at the threshold of 0.8 meets in no band with a probability
below 2e-14, about that of a hash collision. Within a group the exact links are found
with inverted index lists in two ways that save work:

* the lists are in order of set size, and binary search skips their parts whose sizes
  rule out the threshold;
* the overlap counts of a set are derived from those of the set handled before it, which
  is mostly very similar: only the lists of the shingles that differ are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .components import components
from .storage import saved
from .words import mix, shingle_sets, text_groups

PERCENT = 80
BANDS, BAND_SIZE = 60, 4
# Shingles of one group that a task holds; larger groups are compared block by block.
BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(30).integers(0, 1 << 32, BANDS * BAND_SIZE, np.uint32) | np.uint32(1)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of minima of the set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    step = max(1, (1 << 20) // len(short))
    lows = np.concatenate([(short * _FACTORS[i:i + step, None]).min(axis=1)
                           for i in range(0, len(_FACTORS), step)]).astype(np.uint64)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in lows.reshape(BANDS, BAND_SIZE).T:
        total = mix(total ^ column)
    return total


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_groups(batch.column("text")):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(texts)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.binary()),
                pa.array([_bands(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "digest", "bands"])


def _hashed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, for rows whose set is the expected one."""
    for batch in batches:
        for first, texts in text_groups(batch.column("text")):
            rows = batch.slice(first, len(texts)).drop_columns(["text", "digest"])
            sets = shingle_sets(texts)
            right = pa.array([_digest(s) == d.as_py() for s, d in
                              zip(sets, batch.column("digest").slice(first, len(texts)))])
            yield rows.append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary())).filter(right)


def links(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Edges that connect just those ids whose sets are linked, directly or through others."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = np.asarray(ids)[order], [sets[i] for i in order]
    sizes, n = np.array([len(s) for s in sets]), len(sets)
    # Large groups fill most of a task's memory here, so few copies are made.
    codes = np.concatenate(sets)
    codes = np.searchsorted(np.unique(codes), codes)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    index = codes * n
    index += np.repeat(np.arange(n), sizes)
    index.sort()  # lists by shingle, then by set size

    def overlaps(shingles: np.ndarray, lo: int, hi: int) -> np.ndarray:
        """How many of the shingles each set has; list parts outside lo:hi are skipped."""
        starts, ends = np.searchsorted(index, shingles * n + lo), np.searchsorted(index, shingles * n + hi)
        lengths = ends - starts
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(index[at] % n, minlength=n)

    edges, open_ = [], np.ones(n, bool)
    last, counts, window = None, None, (0, 0)
    for root in range(n):
        if not open_[root]:
            continue
        open_[root] = False
        queue = [root]
        while queue:
            x = queue.pop()
            lo = np.searchsorted(sizes, -(-sizes[x] * percent // 100))
            hi = np.searchsorted(sizes, sizes[x] * 100 // percent, "right")
            if not open_[lo:hi].any():
                continue
            gone = new = None
            if last is not None and window[0] <= lo and hi <= window[1]:
                gone = np.setdiff1d(sets[last], sets[x], assume_unique=True)
                new = np.setdiff1d(sets[x], sets[last], assume_unique=True)
            if gone is not None and len(gone) + len(new) < sizes[x]:
                counts = counts + overlaps(new, *window) - overlaps(gone, *window)
            else:  # wide enough for the sets linked to this one
                window = (np.searchsorted(sizes, sizes[x] * percent * percent // 10_000),
                          np.searchsorted(sizes, sizes[x] * 10_000 // percent ** 2 + 1, "right"))
                counts = overlaps(sets[x], *window)
            last = x
            both = counts[lo:hi]
            near = lo + np.flatnonzero(open_[lo:hi] & (100 * both >= percent * (sizes[x] + sizes[lo:hi] - both)))
            open_[near] = False
            queue.extend(near.tolist())
            edges += [(int(ids[root]), int(ids[y])) for y in near]
    return edges


def _group_links(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("doc_id")
    found = links(rows["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in rows["shingles"]])
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def linked_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Documents are linked when the Jaccard coefficient of their sets of distinct five-word
    shingles is at least 0.8; a text of fewer words is one shingle. ``component_id`` is the
    smallest doc_id reachable over links, the document's own if it has none. Texts that are
    null, empty or without words link with nothing. Repeated rows keep their own result
    rows. Rows without doc_id take part only through equal sets. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    described = saved(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, digest binary, bands array<long>"), "shingle-sets")
    sets = (described.where("n_shingles > 0").groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                 F.first("bands").alias("bands")))
    bands = sets.where("doc_id IS NOT NULL").select("doc_id", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    meetings = bands.join(leaders, "band").where("doc_id <> leader").select(
        F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    groups = components(meetings)
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())
    members = (described.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
               .join(groups, F.col("doc_id") == F.col("id")).drop("id"))
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = saved(members.join(blocks, "component").select("doc_id", "digest", "component", "blocks"), "groups")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    edges = (docs.join(broadcast_if_small(members), "doc_id")
             .mapInArrow(_hashed_sets, "doc_id long, component long, blocks int, shingles binary")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .applyInPandas(_group_links, "a long, b long"))
    found = components(saved(edges, "links"))
    result = (described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"))
              .join(found, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "digest").join(result, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def row_key() -> Column:
    """A number that tells documents (doc_id, text) apart even where ids are missing or repeated."""
    return F.xxhash64("doc_id", "text")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of linked ones: that with the smallest doc_id.

    Documents are told apart by doc_id and text, so one that shares its id with another is judged
    by its own text, and rows without an id, which stay only if all of their group have none, are
    judged as well. Of rows that are equal in doc_id and text one stays.
    """
    keyed = docs.withColumn("_key", row_key())
    linked = saved(linked_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
                   .select(F.col("doc_id").alias("_key"), "component_id"), "linked")
    grouped = linked.where("_key <> component_id")
    members = saved(grouped.unionByName(grouped.select(F.col("component_id").alias("_key"), "component_id")).distinct(), "linked")
    ids = keyed.select("_key", "doc_id").join(broadcast_if_small(members), "_key")
    best = ids.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_key"))["_key"].alias("best"))
    others = saved(members.join(best, "component_id").where("_key <> best").select("_key"), "linked")
    kept = keyed.join(broadcast_if_small(others), "_key", "left_anti")
    repeated = linked.groupBy("_key").count().where("count > 1").select("_key")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.join(repeated, "_key", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))
