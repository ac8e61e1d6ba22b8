"""Word hashes: equal wherever a word stands, in a bounded amount of memory."""

import tracemalloc

import numpy as np

from lectern.llm import words


def test_hashing_takes_little_memory_beside_the_words():
    text = b"some Words of a longer text " * 36_000
    words._powers.cache_clear()
    tracemalloc.start()
    found, bounds = words.word_hashes([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(text) + 4 * found.nbytes
    assert bounds.tolist() == [0, 6 * 36_000]
    assert (found.reshape(-1, 6) == words.word_hashes([b"some words of a longer text"])[0]).all()


def test_words_longer_than_a_piece_are_hashed_whole():
    long = b"x" * (3 * words.PIECE_BYTES)
    found, bounds = words.word_hashes([b"a " + long, long + b" b", long + b"x"])
    assert bounds.tolist() == [0, 2, 4, 5]
    assert found[1] == found[2] and len(np.unique(found)) == 4
