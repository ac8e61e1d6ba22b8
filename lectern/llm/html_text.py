"""Main text of web pages, found by a recurrent labeller of text blocks.

A bidirectional LSTM in numpy reads the blocks of a whole page in order, each as a vector
of its hashed tag path, hashed words and a few measures, and gives every block the
probability of being main text. It learns from a bounded sample of pages: blocks marked up
as article or main, outside side matter, are main text. As not every page has such markup,
most training sequences are made anew from the sample's texts under other tag paths, with
menus, notices, forms, comments and the like around them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .html_blocks import Block, blocks

SAMPLE_PAGES = 200
SAMPLE_CHARS = 100_000
ROUNDS, BATCH, LEARNING_RATE = 240, 16, 0.01

MAIN = frozenset("article main".split())
SIDE = frozenset("""
nav header footer aside form menu sidebar ad ads advert banner cookie notice comment comments
reply share social related newsletter subscribe login breadcrumb copyright promo sponsored
""".split())
# Path words that decide labels have places of their own, which no other word can fill.
_OWN_PLACES = {word: place for place, word in enumerate(sorted(MAIN | SIDE))}

HASHED_SIZE, WORD_SIZE, HIDDEN_SIZE = 96, 32, 16
PATH_SIZE = len(_OWN_PLACES) + HASHED_SIZE
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 5

# Tag paths of training sequences: those of main text, and of what stands before and after it.
_MAIN_PATHS = ("article p", "main p", "main article p", "div content p", "div post body p", "div entry content p",
               "div article text p", "section story p", "div content div", "div page main p", "td p", "article section p")
_BEFORE = ("nav ul li", "header div", "header nav li", "div menu ul li", "div cookie notice p", "div ad", "div banner",
           "div breadcrumb li", "form input", "div notice p", "aside p", "div sidebar li", "div login form")
_AFTER = ("footer p", "footer div", "div comments div comment p", "section comments li", "div related li", "aside ul li",
          "div share li", "form newsletter p", "div ad", "div sidebar p", "div footer p", "div copyright",
          "div sponsored p", "ol comment list li p")


@lru_cache(maxsize=100_000)
def _bucket(word: str, size: int) -> int:
    return crc32(word.encode("utf-8", "replace")) % size


def path_places(words: Collection[str]) -> frozenset[int]:
    """The inputs that the words of a tag path set, of which there are few however long it is."""
    return frozenset(_OWN_PLACES[w] if w in _OWN_PLACES else len(_OWN_PLACES) + _bucket(w, HASHED_SIZE)
                     for w in words if w not in ("html", "body"))


_MAIN_PLACES, _SIDE_PLACES = path_places(MAIN), path_places(SIDE)


def vector(block: Block, number: int, total: int) -> np.ndarray:
    """The network's input for one block of a page."""
    out = np.zeros(INPUT_SIZE, np.float32)
    out[list(block.path)] = 1
    words = block.text.lower().split()
    for word in words:
        out[PATH_SIZE + _bucket(word, WORD_SIZE)] += 1
    out[PATH_SIZE:PATH_SIZE + WORD_SIZE] /= len(words) or 1
    out[-5:] = (np.log1p(len(words)) / 5, block.links, number / total,
                sum(block.text.count(c) for c in ".,!?") / (len(words) or 1), 1)
    return out


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for each step."""

    def __init__(self, seed: int = 50):
        rng = np.random.default_rng(seed)
        shape = (INPUT_SIZE + HIDDEN_SIZE, 4 * HIDDEN_SIZE)
        self.weights = [rng.normal(0, 0.15, shape).astype(np.float32), rng.normal(0, 0.15, shape).astype(np.float32),
                        rng.normal(0, 0.15, 2 * HIDDEN_SIZE + 1).astype(np.float32)]

    @staticmethod
    def _read(x: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states for inputs (step, page, feature); padded steps keep the state before."""
        steps, pages, _ = x.shape
        hidden = cell = np.zeros((pages, HIDDEN_SIZE), np.float32)
        states, trace = np.empty((steps, pages, HIDDEN_SIZE), np.float32), []
        inputs = x @ weights[:INPUT_SIZE]
        for t in range(steps):
            z = inputs[t] + hidden @ weights[INPUT_SIZE:]
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN_SIZE], -30, 30)))
            write, keep, show = np.split(gates, 3, axis=1)
            new = np.tanh(z[:, 3 * HIDDEN_SIZE:])
            on = mask[t, :, None]
            before = (hidden, cell)
            cell = np.where(on, keep * cell + write * new, cell)
            hidden = np.where(on, show * np.tanh(cell), hidden)
            states[t] = hidden
            trace.append((before, write, keep, show, new, cell))
        return states, trace

    def _forward(self, x: np.ndarray, mask: np.ndarray) -> tuple:
        ahead, first = self._read(x, mask, self.weights[0])
        back, second = self._read(x[::-1], mask[::-1], self.weights[1])
        both = np.concatenate([ahead, back[::-1], np.ones((*mask.shape, 1), np.float32)], axis=2)
        return 1 / (1 + np.exp(-np.clip(both @ self.weights[2], -30, 30))), both, first, second

    @staticmethod
    def _gradient(x: np.ndarray, mask: np.ndarray, weights: np.ndarray, trace: list, errors: np.ndarray) -> np.ndarray:
        """Back-propagation through time of the errors of the hidden states."""
        total = np.zeros_like(weights)
        hidden_error = cell_error = np.zeros_like(errors[0])
        for t in reversed(range(len(x))):
            (hidden, before), write, keep, show, new, cell = trace[t]
            on = mask[t, :, None]
            error = hidden_error + errors[t]
            shown = np.tanh(cell)
            own = np.where(on, cell_error + error * show * (1 - shown ** 2), 0)
            z = np.concatenate([own * new * write * (1 - write), own * before * keep * (1 - keep),
                                np.where(on, error * shown * show * (1 - show), 0), own * write * (1 - new ** 2)], axis=1)
            total[:INPUT_SIZE] += x[t].T @ z
            total[INPUT_SIZE:] += hidden.T @ z
            hidden_error = np.where(on, z @ weights[INPUT_SIZE:].T, error)
            cell_error = np.where(on, own * keep, cell_error)
        return total

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = ROUNDS, seed: int = 51) -> None:
        """Train with Adam on (inputs, labels) of pages."""
        rng = np.random.default_rng(seed)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, rounds + 1):
            chosen = [sequences[i] for i in rng.integers(0, len(sequences), BATCH)]
            x, mask = padded([s for s, _ in chosen])
            labels, _ = padded([y[:, None] for _, y in chosen])
            guess, both, first, second = self._forward(x, mask)
            error = np.where(mask, guess - labels[..., 0], 0)[..., None] / mask.sum()
            errors = error * self.weights[2][:-1]
            gradients = [self._gradient(x, mask, self.weights[0], first, errors[..., :HIDDEN_SIZE]),
                         self._gradient(x[::-1], mask[::-1], self.weights[1], second, errors[::-1, :, HIDDEN_SIZE:]),
                         (error * both).sum(axis=(0, 1))]
            for i, (gradient, (mean, square)) in enumerate(zip(gradients, moments)):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                self.weights[i] = self.weights[i] - (LEARNING_RATE * mean / (1 - 0.9 ** step) / (
                    np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            # Pages of like length go together, up to so many blocks with the padding.
            size = max(1, min(128, 8192 // len(pages[order[-1]])))
            chosen, order = order[-size:], order[:-size]
            x, mask = padded([np.stack([vector(b, n, len(pages[i])) for n, b in enumerate(pages[i])]) for i in chosen])
            guess = self._forward(x, mask)[0]
            for column, i in enumerate(chosen):
                out[i] = guess[:len(pages[i]), column] > 0.5
        return out


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array (step, sequence, feature), and where it is filled."""
    steps = max(map(len, sequences))
    x = np.zeros((steps, len(sequences), sequences[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(sequences)), bool)
    for i, s in enumerate(sequences):
        x[:len(s), i], mask[:len(s), i] = s, True
    return x, mask


def marked_up(block: Block) -> bool:
    """Whether the page's markup says that a block is main text."""
    return bool(_MAIN_PLACES & block.path) and not _SIDE_PLACES & block.path


def training_sequences(pages: list[list[Block]], seed: int = 52) -> list[tuple[np.ndarray, np.ndarray]]:
    """The pages with markup labels, and three made-up arrangements of the texts of each."""
    rng = np.random.default_rng(seed)
    texts = [b.text for p in pages for b in p]
    out = []

    def add(sequence: list[tuple[Block, bool]]) -> None:
        sequence = sequence[:200]
        out.append((np.stack([vector(b, i, len(sequence)) for i, (b, _) in enumerate(sequence)]),
                    np.array([y for _, y in sequence], np.float32)))

    def side(paths: tuple[str, ...]) -> list[tuple[Block, bool]]:
        found = []
        for path in rng.choice(paths, rng.integers(1, 5)):
            words = path.split()
            for _ in range(rng.integers(1, 7)):
                text = texts[rng.integers(len(texts))].split()
                short = len(text) if "comment" in words else rng.integers(1, 15)
                found.append((Block(" ".join(text[:short]), path_places(words), float("li" in words and rng.random() < 0.7)), False))
        return found

    for page in pages:
        if any(map(marked_up, page)):
            add([(b, marked_up(b)) for b in page])
        main = [b.text for b in page if marked_up(b)] or [b.text for b in page]
        for _ in range(3):
            path = tuple(str(rng.choice(_MAIN_PATHS)).split())
            body = [(Block(main[0], path_places([*path[:-1], "h1"]), 0.0), True)] * int(rng.random() < 0.7)
            body += [(Block(t, path_places(path), 0.0), True) for t in main]
            if len(body) > 3 and rng.random() < 0.4:  # side matter inside the text
                at = rng.integers(1, len(body))
                body[at:at] = [(Block(b.text, path_places(path[:-1]) | b.path, b.links), y) for b, y in side(_AFTER[4:])[:3]]
            add(side(_BEFORE) + body + side(_AFTER))
    return out


def main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    Blocks of main text keep their order and are joined by an empty line. Null and empty
    pages, and pages without main text, give an empty text. The labeller is trained on the
    texts of at most 200 pages, chosen by a hash of page_id; every page is labelled as a
    whole. Repeated rows each give a row. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    # Tasks send the driver only their lowest hashes; pages follow once the sample is known.
    short = pages.where(F.length("html") <= SAMPLE_CHARS).select("html", F.xxhash64("page_id", "html").alias("order"))
    chosen = [r.order for r in short.select("order").distinct().orderBy("order").limit(SAMPLE_PAGES).collect()]
    sample = (short.where(F.col("order") <= max(chosen)).groupBy("order").agg(F.first("html").alias("html"))
              .orderBy("order").collect() if chosen else [])
    parsed = [p for p in (blocks(r.html, path_places) for r in sample) if p]
    labeller = BlockLabeller()
    if parsed:
        labeller.fit(training_sequences(parsed))
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                found = [blocks(h.as_py() or "", path_places) for h in rows.column("html")]
                texts = ["\n\n".join(b.text for b, y in zip(p, labels) if y)
                         for p, labels in zip(found, shared.value.label(found))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")
