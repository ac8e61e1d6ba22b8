"""Periodic runs of words: stretches that repeat one sequence of words again and again.

Every sequence of 1, 2, 4, 8 ... words that occurs again in its text gets a name, made from
the names of its two halves. Where the next two occurrences of a sequence, within twice its
length, lie at equal distances, that distance is proposed as a period. Neighbouring positions
with one proposal belong to one run, which ends where they do. Each period is looked for at
one length only, the first that is not below it, so no run is found twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_groups

MIN_WORDS, MIN_PERIODS = 6, 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least four periods and six words.

    ``words`` holds a number for each word. No run can be longer without losing its period.
    Runs are in order of their starts, then of their periods.
    """
    names, at, size = words, np.arange(len(words)), 1
    found = [np.empty((3, 0), np.int64)]
    while len(at) and 2 * size <= len(words):
        names = np.unique(names, return_inverse=True)[1]
        order = np.argsort(names, kind="stable")
        places, again = at[order], np.diff(names[order]) == 0
        steps = np.where(again, np.diff(places), 0)  # to the next occurrence
        period = steps[:-1]
        even = np.flatnonzero((period == steps[1:]) & (period <= size) & (2 * period > size))
        starts, period = places[even], period[even]
        if len(starts):
            by_place = np.argsort(starts)
            starts, period = starts[by_place], period[by_place]
            first = np.append(True, (np.diff(starts) != 1) | (np.diff(period) != 0))
            last = np.append(first[1:], True)
            length = starts[last] - starts[first] + 2 * period[last] + size
            run = np.stack([starts[first], length, period[last]])
            found.append(run[:, length >= np.maximum(MIN_WORDS, MIN_PERIODS * run[2])])
        # A longer sequence occurs again only if both halves do.
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        at, names = at[repeated], names[repeated]
        right = np.searchsorted(at, at + size)
        right[right == len(at)] = 0
        both = at[right] == at + size
        names = names[both] * len(words) + names[right[both]] if both.any() else names[both]
        at, size = at[both], 2 * size
    runs = np.concatenate(found, axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_groups(batch.column("text")):
            split = [text.split() for text in texts]
            counts = np.array([len(words) for words in split])
            bounds = np.append(0, np.cumsum(counts))
            codes = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices
            codes = codes.to_numpy().astype(np.int64)
            # Words of different texts never count as equal.
            codes += np.repeat(np.arange(len(texts)), counts) * (codes.max(initial=0) + 1)
            starts, lengths, periods = periodic_runs(codes)
            cover = np.zeros(bounds[-1] + 1, np.int64)
            np.add.at(cover, starts + periods, 1)
            np.add.at(cover, starts + lengths, -1)
            kept = np.cumsum(cover)[:-1] == 0
            runs_at = np.searchsorted(starts, bounds)
            collapsed = []
            for words, lo, hi, a, b in zip(split, bounds, bounds[1:], runs_at, runs_at[1:]):
                collapsed.append(b" ".join(words if a == b else [words[i] for i in np.flatnonzero(kept[lo:hi])]))
            offset = np.repeat(bounds[:-1], np.diff(runs_at))
            runs = pa.StructArray.from_arrays([pa.array(starts - offset), pa.array(lengths), pa.array(periods)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays([
                *batch.slice(first, len(texts)).drop_columns(["text"]).columns, pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(runs_at, pa.int32()), runs),
                pa.array(collapsed, pa.binary()).view(pa.string()),
            ], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text of ``docs`` (doc_id, text) and cut them to one period.

    Returns a row for each row: doc_id, n_words, runs (an array of start, length and period in
    words, by start, then period) and collapsed: the words that no run repeats, joined by one
    space. A run is a stretch of at least six words and four times its smallest period that
    can't be extended. Words are separated by ASCII white space and compared as they are.

    Null texts and texts without words have no runs and an empty ``collapsed``. Repeated rows and
    rows without doc_id keep their own result rows. Other columns are ignored. A text is handled
    as a whole, in about 100 bytes of memory a word.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def longest_run(runs: Column) -> Column:
    """The run of greatest length; of equal ones that with the smallest start, then period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(best.isNotNull(), F.struct(
        (-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One line about the periodic runs of each text of ``docs`` (doc_id, text).

    Returns doc_id, n_runs, start, length and period of the longest run, exponent_milli (its
    number of periods in thousandths, rounded down), runs_sha256 (of a line ``start,length,period``
    for each run) and collapsed_sha256 (of the text left by ``collapse_runs``). Without a run the
    four columns on it are null.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = collapse_runs(docs).withColumn("longest", longest_run(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
