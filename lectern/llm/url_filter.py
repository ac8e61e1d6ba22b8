"""URL rules and host lists looked up in a cascade of Bloom filters.

The keys that decide a URL are its host and parent domains, each with the beginnings of
its path that a rule can have. All keys that occur in the table are known, so the filter
can be exact: the first level holds the listed keys, the second those other keys that the
first lets through, the third the listed keys that the second lets through, and so on
until none is left. Its size follows the list, not the table, and URLs need no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

# A cascade takes about 2 bytes for each listed key, so this bounds it to some 100 MB. Longer
# lists are split by host over several cascades.
MAX_LISTED = 50_000_000

ALLOW, BLOCK, LISTED = "+", "-", "="


class BloomLevel:
    """One Bloom filter; ``level`` makes its hashes differ from those of the other levels."""

    def __init__(self, level: int, keys: int, false_share: float):
        self.level = level.to_bytes(2, "little")
        self.hashes = max(1, round(-math.log2(false_share)))
        self.size = 64 * math.ceil(keys * self.hashes / math.log(2) / 64 + 1)
        self.words = np.zeros(self.size // 64, np.uint64)

    def places(self, key: str) -> list[int]:
        digest = blake2b(key.encode("utf-8", "surrogatepass"), digest_size=16, salt=self.level).digest()
        first, step = int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little") | 1
        return [(first + i * step) % self.size for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(int(self.words[p >> 6]) >> (p & 63) & 1 for p in self.places(key))


class Cascade(list):
    """Bloom levels that together tell exactly which of the known keys are listed."""

    def __contains__(self, key: str) -> bool:
        for number, level in enumerate(self):
            if key not in level:
                return number % 2 == 1
        return len(self) % 2 == 1


def _passing(keys: DataFrame, level: BloomLevel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([k.as_py() in level for k in batch.column("key")], pa.bool_()))

    return keys.mapInArrow(run, "key string")


def _fill(level: BloomLevel, keys: DataFrame) -> None:
    """Set the bits of all keys; tasks send each changed word of the filter once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[int, int] = {}
        for batch in batches:
            for key in batch.column("key"):
                for place in level.places(key.as_py()):
                    words[place >> 6] = words.get(place >> 6, 0) | 1 << (place & 63)
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.int64()), pa.array(
            np.array(list(words.values()), np.uint64).view(np.int64))], ["word", "bits"])

    for row in keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).collect():
        level.words[row.word] = row.bits & 0xFFFFFFFFFFFFFFFF


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the distinct keys ``listed`` among the distinct keys ``universe`` (key)."""
    inside, outside = listed.join(universe, "key", "left_semi"), universe.join(listed, "key", "left_anti")
    cascade, encoded, others = Cascade(), inside, outside
    n, rest = inside.count(), outside.count()
    while n:
        share = min(0.5, n * math.sqrt(0.5) / max(1, rest)) if not cascade else 0.5
        level = BloomLevel(len(cascade), n, share)
        _fill(level, encoded)
        cascade.append(level)
        encoded, others = saved(_passing(others, level), "passing-keys"), encoded
        n = encoded.count()
    return cascade


def url_parts(url: str = "url") -> list:
    """Columns host and path; both are empty without a ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = "://([^/?#]*)([^?#]*)"
    return [F.coalesce(F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.lit("")).alias("host"),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")).alias("path")]


def keys_of(host: str, path: str, lengths: Sequence[int]) -> list[str]:
    """The rules that could fit a URL, longest first."""
    labels = host.split(".")
    keys = [".".join(labels[i:]) + path[:n] for i in range(len(labels)) for n in lengths if n <= len(path)]
    return sorted(set(keys), key=len, reverse=True) if host else []


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], listed: DataFrame) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``rules`` holds ("allow" or "block", host and beginning of a path). A rule fits its host
    and all subdomains, and the longest that fits decides. Other URLs are blocked if their
    host is in ``listed`` (host), else allowed. Null URLs and those without ``://`` have an
    empty host and path and are allowed. Each row is judged alone, repeated or not; null
    hosts in the list and other columns are ignored.
    """
    lengths = sorted({len(r) - len(r.split("/", 1)[0]) for _, r in rules})
    parts = pages.select("page_id", *url_parts())
    tags = {"allow": ALLOW, "block": BLOCK}
    spark = pages.sparkSession

    def all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {tag + k for h, p in zip(*(batch.column(c).to_pylist() for c in ("host", "path")))
                    for k in keys_of(h, p, lengths) for tag in (ALLOW, BLOCK)}
            keys |= {LISTED + h for h in batch.column("host").to_pylist()}
            yield pa.RecordBatch.from_arrays([pa.array(list(keys), pa.string())], ["key"])

    heads = F.substring("path", 1, max(lengths, default=0))
    universe = saved(parts.select("host", heads.alias("path")).distinct().mapInArrow(all_keys, "key string").distinct(),
                     "url-keys")
    chosen = spark.createDataFrame([(tags[action] + rule,) for action, rule in rules], "key string")
    hosts = (listed.where("host IS NOT NULL").select(F.concat(F.lit(LISTED), "host").alias("key")).distinct()
             .join(universe, "key", "left_semi"))
    n_parts = max(1, math.ceil(hosts.count() / MAX_LISTED))

    def judged(part: int) -> DataFrame:
        """The pages of one part of the hosts, by a cascade of the rules and that part of the list."""
        def is_here(key: Column) -> Column:
            return F.pmod(F.xxhash64(key), F.lit(n_parts)) == part

        here = universe.where(~F.startswith("key", F.lit(LISTED)) | is_here(F.col("key"))) if n_parts > 1 else universe
        inside = hosts.where(is_here(F.col("key"))) if n_parts > 1 else hosts
        shared = spark.sparkContext.broadcast(build_cascade(chosen.unionByName(inside).distinct(), here))
        pages_here = parts.where(is_here(F.concat(F.lit(LISTED), "host"))) if n_parts > 1 else parts
        return pages_here.mapInArrow(
            lambda batches: judge(batches, shared.value), "page_id long, host string, path string, rule string, verdict string")

    def judge(batches: Iterator[pa.RecordBatch], cascade: Cascade) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, str], tuple[str | None, str]] = {}
        for batch in batches:
            found = []
            for host, path in zip(*(batch.column(c).to_pylist() for c in ("host", "path"))):
                head = (host, path[:lengths[-1]] if lengths else "")
                if head not in known:
                    if len(known) > 100_000:
                        known.clear()
                    known[head] = next(((k, verdict) for k in keys_of(*head, lengths)
                                        for verdict, tag in tags.items() if tag + k in cascade),
                                       (None, "block" if LISTED + host in cascade else "allow"))
                found.append(known[head])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([f[i] for f in found], pa.string()) for i in (0, 1))],
                [*batch.schema.names, "rule", "verdict"])

    return reduce(DataFrame.unionByName, map(judged, range(n_parts)))


def hosts_with_words(pages: DataFrame, words: Sequence[str]) -> DataFrame:
    """The distinct hosts of ``pages`` with one of the words between dots or hyphens."""
    return (pages.select(url_parts()[0]).distinct()
            .where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))))
