"""Search of documents for passages that hold items of a benchmark.

The items are indexed by word with BM25 weights, scaled so that a passage with all words
of an item scores 1 for it. Every passage of every document is a query: block-max WAND
returns all items above the threshold without scoring the rest, and a check of the word
shingles and of the question and the answer confirms them. Items of a few words, such as
questions in scripts without spaces, have no shingles: an automaton finds them as they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import shingle_hashes, text_groups, word_hashes

THRESHOLD = 0.6
SHINGLE_OVERLAP = 0.8
PART_OVERLAP = 0.6
MIN_ITEM_WORDS = 5
# Items of fewer words must have so many bytes; shorter ones may stand in any text.
MIN_ITEM_BYTES = 20
# Items in one index; more items are searched for in further passes over the documents.
ITEMS_PER_INDEX = 20_000
K1, B = 1.2, 0.75
POSTING_BLOCK, GROUPS = 16, 64


def question_and_answer(text: str) -> tuple[str, str]:
    """The text up to its last sentences of five words or more, and these; one sentence is both."""
    ends = [m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text) if len(text[m.end():].split()) >= MIN_ITEM_WORDS]
    return (text[:ends[-1]], text[ends[-1]:]) if ends else (text, text)


def plain(text: bytes) -> str:
    """Text with A-Z lower-cased and one space for all white space."""
    return b" ".join(text.lower().split()).decode("utf-8", "replace")


class ShortItems:
    """Items of fewer than five words, found by their exact text between word boundaries."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: dict[str, list[int]] = {}
        for item, text in items:
            found = plain(text.encode())
            if found.count(" ") < MIN_ITEM_WORDS - 1 and len(found.encode()) >= MIN_ITEM_BYTES:
                self.items.setdefault(found, []).append(item)
        self.automaton = ahocorasick.Automaton()
        for text in self.items:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()

    def inside(self, text: bytes) -> list[int]:
        """The ids of the items that a text holds, each once for every row of the benchmark."""
        if not self.items:
            return []

        def joined(at: int) -> bool:
            """Whether a word of ASCII letters or digits goes on over a position."""
            return 0 < at < len(own) and all(c.isascii() and c.isalnum() for c in own[at - 1:at + 1])

        own = plain(text)
        hits = {item for end, item in self.automaton.iter(own) if not joined(end + 1) and not joined(end + 1 - len(item))}
        return [i for item in sorted(hits) for i in self.items[item]]


class BenchmarkIndex:
    """Inverted lists of the items' words, with the highest weight of each block of a list."""

    def __init__(self, items: list[tuple[int, str]]):
        words, bounds = word_hashes([t.encode() for _, t in items])
        texts = [(i, t, words[a:b]) for (i, t), a, b in zip(items, bounds, bounds[1:]) if b - a >= MIN_ITEM_WORDS]
        self.short = ShortItems(items)
        self.ids = [i for i, _, _ in texts]
        self.lengths = np.array([len(w) for _, _, w in texts] or [MIN_ITEM_WORDS])
        self.shingles = [np.unique(shingle_hashes(w)) for _, _, w in texts]
        self.parts = [[np.unique(word_hashes([p.encode()])[0]) for p in question_and_answer(t)] for _, t, _ in texts]
        sets = [np.unique(w, return_counts=True) for _, _, w in texts]
        self.terms, spread = np.unique(np.concatenate([np.empty(0, np.uint64), *(s[0] for s in sets)]), return_counts=True)
        rarity = np.log(1 + (len(texts) - spread + 0.5) / (spread + 0.5))
        lists: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        # For each term, the highest weight in each of a few groups of items.
        self.group_size = max(1, -(-len(texts) // GROUPS))
        self.bounds = np.zeros((len(self.terms), GROUPS), np.float32)
        for item, (found, counts) in enumerate(sets):
            at = np.searchsorted(self.terms, found)
            length = self.lengths[item] / self.lengths.mean()
            weights = rarity[at] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length))
            weights /= weights.sum()
            group = item // self.group_size
            self.bounds[at, group] = np.maximum(self.bounds[at, group], weights)
            for term, weight in zip(at.tolist(), weights.tolist()):
                lists[term].append((item, weight))
        # The commonest terms add up to at most half the threshold for any item. Only the
        # others can lift an item over it, so passages are first judged by those alone.
        common = np.zeros(len(texts))
        self.essential = np.ones(len(self.terms), bool)
        for term in np.argsort(-spread, kind="stable").tolist():
            items_, weights_ = zip(*lists[term])
            if (common[list(items_)] + weights_).max() <= THRESHOLD / 2:
                common[list(items_)] += weights_
                self.essential[term] = False
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.terms[self.essential] >> np.uint64(44)] = True
        self.lists = [([i for i, _ in x], [w for _, w in x],
                       [max(w for _, w in x[k:k + POSTING_BLOCK]) for k in range(0, len(x), POSTING_BLOCK)])
                      for x in lists]

    def search(self, terms: list[int], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """All items whose weights of the given terms add up to the threshold (block-max WAND)."""
        # Each cursor: current item, place in the list, items, weights, block maxima, list maximum.
        cursors = [[x[0][0], 0, *x, max(x[2])] for x in (self.lists[t] for t in terms)]
        found = []

        def advance(cursor: list, item: int) -> None:
            cursor[1] = bisect_left(cursor[2], item, cursor[1])
            cursor[0] = cursor[2][cursor[1]] if cursor[1] < len(cursor[2]) else len(self.ids)

        while True:
            cursors = sorted((c for c in cursors if c[0] < len(self.ids)), key=lambda c: c[0])
            total, pivot = 0.0, None
            for c in cursors:
                total += c[5]
                if total >= threshold - 1e-6:
                    pivot = c[0]
                    break
            if pivot is None:
                return found
            below = [c for c in cursors if c[0] <= pivot]
            places = [bisect_left(c[2], pivot, c[1]) for c in below]
            blocks = [(c, p // POSTING_BLOCK) for c, p in zip(below, places) if p < len(c[2])]
            if sum(c[4][b] for c, b in blocks) < threshold - 1e-6:
                # No item up to the nearest end of these blocks, or the next list, can reach it.
                ends = [c[2][min((b + 1) * POSTING_BLOCK, len(c[2])) - 1] + 1 for c, b in blocks]
                after = min([*ends, *(c[0] for c in cursors if c[0] > pivot)])
                for c in below:
                    advance(c, max(after, pivot + 1))
                continue
            score = sum(c[3][p] for c, p in zip(below, places) if p < len(c[2]) and c[2][p] == pivot)
            if score >= threshold - 1e-6:
                found.append((pivot, score))
            for c in below:
                advance(c, pivot + 1)

    def find_terms(self, words: np.ndarray) -> np.ndarray:
        """The term number of each word hash, or -1."""
        at = np.minimum(np.searchsorted(self.terms, words), max(0, len(self.terms) - 1))
        return np.where(self.terms[at] == words, at, -1) if len(self.terms) else np.full(len(words), -1)

    def essential_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the essential terms are among the words, and their numbers."""
        maybe = np.flatnonzero(self.filter[words >> np.uint64(44)])
        terms = self.find_terms(words[maybe])
        right = (terms >= 0) & self.essential[terms] if len(maybe) else []
        return maybe[right], terms[right]

    def leaks(self, words: np.ndarray, places: np.ndarray, terms: np.ndarray) -> dict[int, tuple[float, float]]:
        """Confirmed items of one text with their score and shingle overlap.

        ``places`` and ``terms`` are the text's essential words. Passages are twice as long
        as the longest item and overlap by half, so every item lies in one as a whole.
        """
        half = int(self.lengths.max())
        chunks, terms = np.divmod(np.unique(places // half * len(self.terms) + terms), len(self.terms))
        starts = np.flatnonzero(np.diff(chunks, prepend=-1))
        bound = np.zeros((len(words) // half + 3, GROUPS), np.float32)
        bound[chunks[starts] + 1] = np.add.reduceat(self.bounds[terms], starts)
        found: dict[int, tuple[float, float]] = {}
        for i in np.flatnonzero(((bound[:-1] + bound[1:]) >= THRESHOLD / 2 - 1e-3).any(axis=1)).tolist():
            span = slice(max(0, i - 1) * half, (i + 1) * half)
            own = np.unique(self.find_terms(words[span]))
            hits = self.search(own[own >= 0].tolist())
            if not hits:
                continue
            shingles, present = shingle_hashes(words[span]), np.unique(words[span])
            for item, score in hits:
                overlap = float(np.isin(self.shingles[item], shingles).mean())
                if overlap >= SHINGLE_OVERLAP and all(
                        np.isin(p, present).mean() >= PART_OVERLAP for p in self.parts[item]):
                    found[item] = max(found.get(item, (0.0, 0.0)), (score, overlap))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, score, overlap) for each benchmark item inside a document.

    Takes ``docs`` (doc_id, text) and ``benchmark`` (item_id, text). ``score`` is the share
    of the item's BM25 weight in the best passage, ``overlap`` that of its five-word
    shingles, at least 0.8. Items of fewer than five words and at least 20 bytes must occur as
    they are, but for case and white space, and score 1; shorter ones, which ordinary text may
    hold by chance, match nothing, nor do null or empty texts. Repeated documents and items
    each give their own rows. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    passes = -(-max(1, items.count()) // ITEMS_PER_INDEX)
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    result = None
    for number in range(passes):
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(
            [(i, t) for i, t in items.where(place == number).toLocalIterator()]))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in batches:
                rows = []
                for first, texts in text_groups(batch.column("text")):
                    words, bounds = word_hashes(texts)
                    places, terms = known.essential_words(words)
                    ends = np.searchsorted(places, bounds)
                    rows += [(batch.column("doc_id")[first + i].as_py(), item, 1.0, 1.0)
                             for i, text in enumerate(texts) for item in known.short.inside(text)]
                    for i in np.flatnonzero(np.diff(ends)).tolist():
                        a, b, own = bounds[i], bounds[i + 1], slice(ends[i], ends[i + 1])
                        doc_id = batch.column("doc_id")[first + i].as_py()
                        rows += [(doc_id, known.ids[item], *values)
                                 for item, values in known.leaks(words[a:b], places[own] - a, terms[own]).items()]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    ["doc_id", "item_id", "score", "overlap"])

        found = docs.mapInArrow(run, "doc_id long, item_id long, score double, overlap double")
        result = found if result is None else result.unionByName(found)
    return result
