"""Texts of an Arrow column as numpy arrays: bytes, word hashes and word shingles.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend only on the bytes, so every executor computes the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts are handled together up to this many bytes, which bounds the arrays in a task.
GROUP_BYTES = 1 << 20
# Words are hashed in pieces of about this many bytes: the sums take many times the text's memory.
PIECE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_WEIGHTS = np.random.default_rng(21).integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finisher of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 bytes with the first one's row number.

    A group holds at most ``limit`` bytes, or one longer text. Null texts are empty.
    """
    group: list[bytes] = []
    first = size = 0
    for row, text in enumerate(column.cast(pa.binary())):
        data = text.as_py() or b""
        if group and size + len(data) > limit:
            yield first, group
            group, first, size = [], row, 0
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def _pieces(data: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of about ``limit`` bytes that end after a gap byte; ``data`` ends with one."""
    start = 0
    while start < len(data):
        end = min(start + limit, len(data))
        while end < len(data) and not GAP[data[end - 1]]:
            end += 1
        yield start, end
        start = end


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the A-Z-lower-cased words of all texts, and each text's bounds.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begins, found = [], []
    for lo, hi in _pieces(data, PIECE_BYTES):
        part = LOWER[data[lo:hi]]
        edges = np.flatnonzero(np.diff(GAP[part], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _powers(1 << max(PIECE_BYTES, hi - lo).bit_length())
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_CODES[part] * power[:hi - lo], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        begins.append(starts + lo)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(found), np.searchsorted(np.concatenate(begins), offsets)


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; shorter input gives one run or none."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    last = len(words) - width + 1
    total = np.full(last, width, np.uint64)
    for i in range(width):
        total += words[i:last + i] * _WEIGHTS[i]
    return mix(total)


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """The distinct shingles of each text in ascending order of their hashes."""
    words, bounds = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b], width)) for a, b in zip(bounds, bounds[1:])]
