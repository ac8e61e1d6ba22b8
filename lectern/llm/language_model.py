"""Scores of documents under a probabilistic suffix tree of words learned from the corpus.

The tree's symbols are the lower-cased words and one end for each text. A context of up to
DEPTH words is a state if it occurs at least twice, whatever the size of the corpus, and the
words after it diverge from those expected after the longest shorter state. The root holds
the words' shares. Each state's distribution is smoothed towards that of the shorter one, and
a word is scored by the longest state before it.

The tree is never in one place. Text by text, tasks deal their tokens by the last word of
their contexts, so that all occurrences of a state meet in one group. There its branch is
built and the tokens are scored. A second shuffle brings the sums back to their texts.

The occurrences of very frequent contexts are spread over several groups, and so are those of
each word as the next one. These are counted before, over all texts, and each group gets the
counts that its tokens need. So scores don't depend on how the tokens are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .words import mix, text_groups, word_hashes

DEPTH = 2
MIN_DIVERGENCE = 10.0  # in nats, over all occurrences of the context
# Tokens of a group, and of a branch in it; branches with more are split by the word before.
GROUP_TOKENS, BRANCH_TOKENS = 1_000_000, 250_000
# Words with at least this share of all tokens are in a table that all tasks share, which can
# have no more than 1 / COMMON_SHARE of them.
COMMON_SHARE = 5e-7
# The same for contexts of several words; they are looked for in stretches of text.
FREQUENT_SHARE = 1e-4
STRETCH_BYTES = 8 << 20

_END = np.uint64(0x454E44)
_CODEC = pa.Codec("zstd", 1)


@dataclass
class Shares:
    """Counts of common words and of frequent contexts, both in ascending order of their hashes.

    Branches of more than ``branch_tokens`` tokens are split.
    """

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    times: np.ndarray
    branch_tokens: int = BRANCH_TOKENS

    def share(self, counts: np.ndarray) -> np.ndarray:
        """The root's distribution; a count of 0 stands for all unknown words together."""
        return (counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))

    @cached_property
    def by_code(self) -> tuple[np.ndarray, np.ndarray]:
        """The common words, most common first, and their counts, both after a 0 for others."""
        order = np.argsort(-self.counts, kind="stable")
        return np.append(np.uint64(0), self.words[order]), np.append(0, self.counts[order])

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Short numbers for common words, small ones for the most common; 0 for others."""
        numbers = np.empty(len(self.words), np.int64)
        numbers[np.searchsorted(self.words, self.by_code[0][1:])] = np.arange(1, len(numbers) + 1)
        known, place = np.unique(words, return_inverse=True)
        return _look_up(self.words, numbers, known)[place].astype(np.uint32)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for others."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word)


def token_contexts(words: np.ndarray, bounds: np.ndarray, end: np.uint64 = _END) -> np.ndarray:
    """Rows of each token and the DEPTH words before it, nearest first; ends stand before a text."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    rows = [words]
    for back in range(1, DEPTH + 1):
        rows.append(np.where(place >= back, np.roll(words, back), end))
    return np.stack(rows)


@dataclass
class Spread:
    """Counts over all training texts of what is spread over several groups.

    ``keys`` are rare words, and spread contexts with the word after them, as far as one group
    has some of their occurrences, but not all. ``states`` are all spread contexts: how often they occur, how many different words
    follow, and whether they are states of the tree. Both are in ascending order.
    """

    keys: np.ndarray
    counts: np.ndarray
    states: np.ndarray
    times: np.ndarray
    different: np.ndarray
    kept: np.ndarray


_NOTHING = Spread(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 5)


def spread_depth(grams: np.ndarray, shares: Shares, counts: np.ndarray) -> np.ndarray:
    """How many contexts of each token, from the shortest on, are spread over several branches.

    ``counts`` tell how often the word before each token occurs.
    """
    context = grams[1]
    depth = (counts > shares.branch_tokens).astype(np.int8)
    for back in range(2, DEPTH + 1):
        at = np.flatnonzero(depth == back - 1)
        context = _longer(context, grams[back])
        depth[at] += _look_up(shares.contexts, shares.times, context[at]) > shares.branch_tokens
    return depth


def _followed(grams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The context of ``depth`` words before each token, and its key with the token."""
    if not depth:
        return grams[0], grams[0]
    context = grams[1]
    for back in range(2, depth + 1):
        context = _longer(context, grams[back])
    return context, _longer(context, grams[0])


def branches(grams: np.ndarray, shares: Shares, salt: np.ndarray | int = 0,
             counts: np.ndarray | None = None) -> np.ndarray:
    """The branch of each token: the last word of its context, which occurs ``counts`` times.

    A branch of many tokens is split by the word before, one whose two last words are frequent by
    the word before those, and so on; passages that are frequent at full depth by ``salt``.
    """
    context = grams[1]
    branch = context.copy()
    if counts is None:
        counts = _look_up(shares.words, shares.counts, context)
    at = np.flatnonzero(counts > shares.branch_tokens)
    counts = counts[at]
    for back in range(2, DEPTH + 2):
        word = grams[back] if back <= DEPTH else np.broadcast_to(np.uint64(salt), branch.shape)
        parts = (-(-counts // shares.branch_tokens)).astype(np.uint64)
        branch[at] = _longer(branch[at], mix(word[at]) % parts)
        if back <= DEPTH:
            context = _longer(context, word)
            counts = _look_up(shares.contexts, shares.times, context[at])
            at, counts = at[counts > shares.branch_tokens], counts[counts > shares.branch_tokens]
    return branch


def _without_itself(same: np.ndarray, times: np.ndarray, different: np.ndarray, extra: np.ndarray,
                    factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of a training token's probability in a context that has not seen the token itself."""
    others = different - (same == 1)
    scale = np.maximum(times - 1 + others, 1)
    return (same - 1 + others * extra) / scale, others * factor / scale


def answer_tokens(grams: np.ndarray, branch: np.ndarray, training: np.ndarray, shares: Shares,
                  spread: Spread = _NOTHING) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token, the parts of its probability ``extra + factor * root's share``, and how often
    its word occurs. ``branch`` is the word before it. The rows hold all tokens of their contexts,
    but for those in ``spread``.

    A state gives a word c / (n + d) and d / (n + d) of the shorter state's probability, where the
    word came c times in n, and d different words came. Whether a context is a state is judged by
    the same formula without the token itself, so that chance repeats of rare words don't count.
    """
    n = grams.shape[1]
    extra, factor = np.zeros(n), np.ones(n)
    other_extra, other_factor = extra, factor  # without the token itself
    counts = _look_up(shares.words, shares.counts, grams[0])
    rare = np.flatnonzero(counts == 0)
    words, place = np.unique(grams[0][rare], return_inverse=True)
    same = np.bincount(place[training[rare]], minlength=len(words))
    counts[rare] = np.maximum(same, _look_up(spread.keys, spread.counts, words))[place]
    root = shares.share(counts)
    context = branch
    for depth in range(1, DEPTH + 1):
        if depth > 1:
            context = _longer(context, grams[depth])
        keys, state = np.unique(context, return_inverse=True)
        total = np.bincount(state[training], minlength=len(keys))
        pairs, first, pair = np.unique(_longer(context, grams[0]), return_index=True, return_inverse=True)
        same = np.bincount(pair[training], minlength=len(pairs))
        different = np.bincount(state[first[same > 0]], minlength=len(keys))
        times = _look_up(spread.states, spread.times, keys)
        known = times > 0
        if known.any():
            total = np.where(known, times, total)
            different = np.where(known, _look_up(spread.states, spread.different, keys), different)
            at = np.flatnonzero(known[state[first]])
            same[at] = np.maximum(same[at], _look_up(spread.keys, spread.counts, pairs[at]))
        same, times, different = same[pair], total[state], different[state]

        more, less = _without_itself(same, times, different, other_extra, other_factor)
        judged = training & (times > 1)
        gain = np.log((more + less * root)[judged] / (other_extra + other_factor * root)[judged])
        kept = np.bincount(state[judged], gain, len(keys)) >= MIN_DIVERGENCE
        kept = np.where(known, _look_up(spread.states, spread.kept, keys) > 0, kept)[state]
        other_extra, other_factor = np.where(kept, more, other_extra), np.where(kept, less, other_factor)
        scale = np.maximum(times + different, 1)
        extra = np.where(kept, (same + different * extra) / scale, extra)
        factor = np.where(kept, different * factor / scale, factor)
    return extra, factor, counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in training texts (length 1), the number of all tokens (0),
    and frequent contexts of 2 words or more."""
    tables: list[tuple[np.ndarray, np.ndarray]] = []

    def rows(length: int, values: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(values), 100_000):
            part = values[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), length)), pa.array(part.view(np.int64)),
                                              pa.array(times[i:i + 100_000])], ["length", "value", "times"])

    def merge() -> None:
        values, place = np.unique(np.concatenate([v for v, _ in tables]), return_inverse=True)
        times = np.bincount(place, np.concatenate([t for _, t in tables])).astype(np.int64)
        tables[:] = [(values, times)]

    for batch in batches:
        for first, texts in text_groups(batch.column("text"), STRETCH_BYTES):
            words, bounds = _tokens(texts)
            yield from rows(0, np.zeros(1, np.uint64), np.array([len(words)]))
            grams = token_contexts(words, bounds)
            context = grams[1]
            for back in range(2, DEPTH + 1):
                context = _longer(context, grams[back])
                values, times = np.unique(context, return_counts=True)
                often = times >= max(100, FREQUENT_SHARE * len(words) / 2)
                yield from rows(back, values[often], times[often])
            training = np.array(batch.column("training").slice(first, len(texts)).to_pylist(), bool)
            tables.append(np.unique(words[np.repeat(training, np.diff(bounds))], return_counts=True))
            if len(tables) > 1 and len(tables[-1][0]) * 2 > len(tables[0][0]) or len(tables) > 8:
                merge()
            if len(tables[0][0]) > 2_000_000:
                merge()
                yield from rows(1, *tables.pop())
    if tables:
        merge()
        yield from rows(1, *tables.pop())


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the end of each text, and the texts' bounds."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def _salts(ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """A number for each token by its text and place, to deal out tokens that are alike."""
    ids = ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
    return np.repeat(ids - bounds[:-1].astype(np.uint64), np.diff(bounds)) + np.arange(bounds[-1], dtype=np.uint64)


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes, those of equal weight side by side."""
    data = np.ascontiguousarray(values).ravel()
    if not len(data):
        return b""
    return _CODEC.compress(np.ascontiguousarray(data.view(np.uint8).reshape(len(data), -1).T), asbytes=True)


def _unpack(data: bytes, kind: type, n: int) -> np.ndarray:
    if not n:
        return np.empty(0, kind)
    size = np.dtype(kind).itemsize
    flat = np.frombuffer(_CODEC.decompress(data, n * size, asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(kind).ravel()


# What is known of the texts of a stretch: one row of it has these lists.
_TEXTS = "ids array<long>, learned array<boolean>, lengths array<long>, known array<long>, bases array<double>"
_QUESTIONS = f"bucket int, stretch long, n int, text binary, codes binary, others binary, n_others int, training binary, {_TEXTS}"
_ANSWERS = f"stretch long, n_texts int, text binary, score binary, rare binary, base binary, {_TEXTS}"
# Tokens of spread contexts and rare words, and what is known of them: counts for a bucket, or
# for ``depth`` the contexts up to it, their counts with a word after them, and that word's share.
_SPREAD = "shard int, depth int, n int, codes binary, others binary, n_others int, buckets binary, times binary"
_COUNTS = "bucket int, depth int, n int, keys binary, counts binary, shares binary"
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
           "score double")


_KINDS = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
_KINDS |= {f"array<{name}>": pa.list_(kind) for name, kind in _KINDS.items()}


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table([pa.array(column, _KINDS[kind]) for column, (_, kind) in zip(columns, fields)],
                    [name for name, _ in fields])


def _judge(spread: DataFrame) -> Spread:
    """Tell which spread contexts are states, the shortest first."""
    judged = _NOTHING

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            contexts = _unpack(row["keys"], np.uint64, row["n"] * row["depth"]).reshape(row["depth"], -1)
            same = _unpack(row["counts"], np.int64, row["n"] * row["depth"]).reshape(row["depth"], -1)
            root = _unpack(row["shares"], np.float64, row["n"])
            extra, factor, gain = np.zeros(row["n"]), np.ones(row["n"]), np.zeros(row["n"])
            if len(judged.states):
                for context, count in zip(contexts, same):
                    times, different, kept = (_look_up(judged.states, values, context)
                                              for values in (judged.times, judged.different, judged.kept))
                    more, less = _without_itself(count, times, different, extra, factor)
                    gain = np.where(times > 1, np.log((more + less * root) / (extra + factor * root)), 0)
                    extra, factor = np.where(kept > 0, more, extra), np.where(kept > 0, less, factor)
            states, place = np.unique(contexts[-1], return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(states.view(np.int64)), pa.array(np.bincount(place, same[-1]).astype(np.int64)),
                pa.array(np.bincount(place)), pa.array(np.bincount(place, same[-1] * gain))],
                ["state", "times", "different", "gain"])

    def added(depths: str) -> tuple[np.ndarray, ...]:
        found = (spread.where(depths).mapInArrow(sums, "state long, times long, different long, gain double").groupBy("state")
                 .agg(*(F.sum(name).alias(name) for name in ("times", "different", "gain"))).toPandas())
        keys = found["state"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], *(found[name].to_numpy()[order] for name in ("times", "different", "gain"))

    states, times, different, _ = added("depth > 0")
    judged = Spread(*[np.empty(0, np.uint64)] * 2, states, times, different, np.zeros(len(states), np.int64))
    for depth in range(1, DEPTH + 1) if len(states) else ():
        found, _, _, gain = added(f"depth = {depth}")
        kept = judged.kept.copy()
        kept[np.searchsorted(states, found)] = gain >= MIN_DIVERGENCE
        judged = replace(judged, kept=kept)
    return judged


def score_documents(docs: DataFrame, training: str = "crc32(cast(doc_id AS string)) % 10 <> 0") -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from the rows that ``training`` selects.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score. Tokens
    are the words and one end for each text. ``base_score`` adds up
    log10((c + 0.1) / (N + 0.1 * (V + 1))) with the token's count c among the N training
    tokens, V of them distinct; ``score`` is the tree's log10 probability of the text, where
    all unknown words count as one. Null texts are empty: they have the end only. Rows with a
    null doc_id are training rows by default. Each row is scored on its own, repeated or not.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(True)).alias("training"))
    counted = saved(docs.select("text", "training").mapInArrow(_count_words, "length long, value long, times long")
                    .groupBy("length", "value").agg(F.sum("times").alias("times")), "word-counts")
    sums = {r.length: r for r in counted.where("length < 2").groupBy("length").agg(
        F.sum("times").alias("times"), F.count("*").alias("distinct")).collect()}
    everything = sums[0].times if 0 in sums else 0
    tokens, distinct = (sums[1].times, sums[1].distinct) if 1 in sums else (0, 0)

    def table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = rows.select("value", "times").toPandas()
        keys = found["value"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], found["times"].to_numpy(np.int64)[order]

    shared = docs.sparkSession.sparkContext.broadcast(Shares(
        tokens, distinct, *table(counted.where((F.col("length") == 1) & (F.col("times") >= COMMON_SHARE * tokens))),
        *table(counted.where((F.col("length") > 1) & (F.col("times") >= max(BRANCH_TOKENS, FREQUENT_SHARE * everything)))),
        BRANCH_TOKENS))
    buckets = -(-everything // GROUP_TOKENS) or 1
    small = np.min_scalar_type(buckets)  # sorted faster

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Stretches of texts: ids, training flags, bounds, and the tokens with their contexts, as
        words and as codes, how often the word before each occurs, and each one's bucket."""
        shares = shared.value
        for batch in batches:
            for first, texts in text_groups(batch.column("text"), STRETCH_BYTES):
                words, bounds = _tokens(texts)
                codes = shares.codes(words)
                grams, codes = token_contexts(words, bounds), token_contexts(codes, bounds, codes[bounds[1] - 1])
                ids, learned = (batch.column(name).slice(first, len(texts)) for name in ("doc_id", "training"))
                counts = shares.by_code[1][codes[1]]
                bucket = mix(branches(grams, shares, _salts(ids, bounds), counts)) % np.uint64(buckets)
                yield ids.to_pylist(), learned.to_pylist(), bounds, grams, codes, counts, bucket.astype(small)

    def spread_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learned, bounds, grams, codes, counts, bucket in stretches(batches):
            learned = np.repeat(np.array(learned, bool), np.diff(bounds))
            depths, rows = spread_depth(grams, shared.value, counts), []
            for depth in range(DEPTH + 1):
                at = np.flatnonzero(depths >= depth if depth else codes[0] == 0)
                _, key = _followed(grams[:, at], depth)
                _, one, place = np.unique(_longer(key, bucket[at].astype(np.uint64)), return_index=True, return_inverse=True)
                times = np.bincount(place, learned[at], len(one)).astype(np.uint32)
                at = at[one]
                # Counts of a rare word meet those of the contexts before it.
                shard = np.where(codes[0, at] == 0, grams[0, at], _longer(grams[1, at], grams[0, at]))
                shard = (mix(shard) % np.uint64(buckets)).astype(small)
                order = np.lexsort((bucket[at], shard))
                ends = np.searchsorted(shard[order], np.arange(buckets + 1))
                for number in np.flatnonzero(np.diff(ends)):
                    part = order[ends[number]:ends[number + 1]]
                    short = codes[:depth + 1, at[part]]
                    others = grams[:depth + 1, at[part]][short == 0]
                    rows.append((int(number), depth, len(part), _pack(short), _pack(others), len(others),
                                 _pack(bucket[at[part]].astype(np.uint32)), _pack(times[part])))
            if rows:
                yield from _table(_SPREAD, rows).to_batches()

    def add_spread(group: pa.Table) -> pa.Table:
        shares, rows, out, totals, asked = shared.value, group.to_pylist(), [], [], []
        for depth in range(DEPTH + 1):
            grams, bucket, times = [np.empty((depth + 1, 0), np.uint64)], [np.empty(0, np.uint32)], [np.empty(0, np.uint32)]
            for row in rows:
                if row["depth"] == depth:
                    codes = _unpack(row["codes"], np.uint32, row["n"] * (depth + 1))
                    words = shares.by_code[0][codes]
                    words[codes == 0] = _unpack(row["others"], np.uint64, row["n_others"])
                    grams.append(words.reshape(depth + 1, -1))
                    bucket.append(_unpack(row["buckets"], np.uint32, row["n"]))
                    times.append(_unpack(row["times"], np.uint32, row["n"]))
            grams, bucket = np.concatenate(grams, axis=1), np.concatenate(bucket)
            keys, first, place = np.unique(_followed(grams, depth)[1], return_index=True, return_inverse=True)
            times = np.concatenate(times)
            counts = np.bincount(place, times, len(keys)).astype(np.int64)
            totals.append((keys, counts))
            both, one = np.unique(bucket.astype(np.int64) * len(keys) + place, return_inverse=True)
            bucket, place = np.divmod(both, max(len(keys), 1))
            # A bucket that has all occurrences counts them itself.
            more = np.bincount(one, times, len(both)) < counts[place]
            asked.append((bucket[more], keys[place[more]], counts[place[more]]))
            if depth and counts.any():
                grams = grams[:, first[counts > 0]]
                known = _look_up(shares.words, shares.counts, grams[0])
                known = np.where(known > 0, known, _look_up(*totals[0], grams[0]))
                paths = [_followed(grams, d) for d in range(1, depth + 1)]
                out.append((None, depth, grams.shape[1], _pack(np.concatenate([context for context, _ in paths])),
                            _pack(np.concatenate([_look_up(*totals[d], key) for d, (_, key) in enumerate(paths, 1)])),
                            _pack(shares.share(known))))
        bucket, keys, counts = (np.concatenate(column) for column in zip(*asked))
        order = np.lexsort((keys, bucket))
        numbers, starts = np.unique(bucket[order], return_index=True)
        for number, part in zip(numbers.tolist(), np.split(order, starts[1:])):
            out.append((number, None, len(part), _pack(keys[part]), _pack(counts[part]), None))
        return _table(_COUNTS, out)

    spread = saved(docs.mapInArrow(spread_tokens, _SPREAD).groupBy("shard").applyInArrow(add_spread, _COUNTS), "spread-counts")
    states = docs.sparkSession.sparkContext.broadcast(_judge(spread))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, shares = TaskContext.get().partitionId() << 32, shared.value
        for ids, learned, bounds, grams, codes, _, bucket in stretches(batches):
            # What the shared table tells is added up here, the rest when the answers are back.
            common = codes[0] > 0
            base = np.where(common, np.log10(shares.share(shares.by_code[1]))[codes[0]], 0)
            about = (ids, learned, np.diff(bounds), *(np.add.reduceat(v, bounds[:-1]) for v in (common.astype(np.int64), base)))
            text = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(bounds))
            flags = np.array(learned, bool)[text]
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(stretch % buckets, stretch, 0, b"", b"", b"", 0, b"", *about)]
            for number in np.flatnonzero(np.diff(ends)):
                at = order[ends[number]:ends[number + 1]]
                short = codes[:, at]
                others = grams[:, at][short == 0]
                rows.append((int(number), stretch, len(at), _pack(np.diff(text[at], prepend=np.int32(0))), _pack(short),
                             _pack(others), len(others), _pack(flags[at]), *[None] * 5))
            yield from _table(_QUESTIONS, rows).to_batches()
            stretch += 1

    def answer(group: pa.Table, counts: pa.Table) -> pa.Table:
        shares, known = shared.value, counts.to_pylist()
        keys = np.concatenate([np.empty(0, np.uint64), *(_unpack(r["keys"], np.uint64, r["n"]) for r in known)])
        counts = np.concatenate([np.empty(0, np.int64), *(_unpack(r["counts"], np.int64, r["n"]) for r in known)])
        order = np.argsort(keys)
        spread = replace(states.value, keys=keys[order], counts=counts[order])
        rows, grams, flags, rare = group.to_pylist(), [], [], []
        for row in rows:
            codes = _unpack(row["codes"], np.uint32, row["n"] * (DEPTH + 1))
            words = shares.by_code[0][codes]
            words[codes == 0] = _unpack(row["others"], np.uint64, row["n_others"])
            grams.append(words.reshape(DEPTH + 1, -1))
            rare.append(codes[:row["n"]] == 0)
            flags.append(_unpack(row["training"], bool, row["n"]))
        grams = np.concatenate(grams, axis=1)
        extra, factor, counts = answer_tokens(grams, grams[1], np.concatenate(flags), shares, spread)
        share = shares.share(counts)
        score, base = np.log10(extra + factor * share), np.log10(share)
        out, start = [], 0
        for row, unknown in zip(rows, rare):
            part = slice(start, start + row["n"])
            start = part.stop
            text = np.cumsum(_unpack(row["text"], np.int32, row["n"]), dtype=np.int32)
            found, place = np.unique(text, return_inverse=True)
            out.append((
                row["stretch"], len(found), _pack(np.diff(found, prepend=np.int32(0))),
                _pack(np.bincount(place, score[part], len(found)).astype(np.float32)),
                _pack(np.bincount(place, unknown & (counts[part] > 0), len(found)).astype(np.int32)),
                _pack(np.bincount(place, unknown * base[part], len(found))),
                *(row[name] for name in ("ids", "learned", "lengths", "known", "bases"))))
        return _table(_ANSWERS, out)

    def add_up(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        about = next(r for r in rows if r["ids"] is not None)
        score, known, base = np.zeros(len(about["ids"])), np.array(about["known"]), np.array(about["bases"])
        for row in rows:
            text = np.cumsum(_unpack(row["text"], np.int32, row["n_texts"]))
            for sums, name, kind in (score, "score", np.float32), (known, "rare", np.int32), (base, "base", np.float64):
                sums[text] += _unpack(row[name], kind, row["n_texts"])
        return _table(_SCORES, list(zip(about["ids"], [not t for t in about["learned"]], about["lengths"], known.tolist(),
                                        [tokens] * len(score), base.tolist(), score.tolist())))

    counts = spread.where("bucket IS NOT NULL").select("bucket", "n", "keys", "counts")
    return (docs.mapInArrow(ask, _QUESTIONS).groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(answer, _ANSWERS)
            .groupBy("stretch").applyInArrow(add_up, _SCORES))
