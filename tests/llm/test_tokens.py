"""Token ids of texts with very long runs; all texts are made up for the tests."""

import os
import random

import pytest

from lectern.llm import tokens


@pytest.fixture(scope="module")
def codec():
    return tokens.encoding(tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def test_long_runs_of_white_space_are_encoded_as_one_match(codec):
    rng = random.Random(9)
    for _ in range(30):
        text = "".join(rng.choice(["word", "é", "1", ".", "\n"]) * rng.randrange(2) + rng.choice([" ", "\t", "\n", "　", "\r\n", " \n"]) * (
            rng.choice([1, 3, 9_999, 12_000])) for _ in range(4)) + rng.choice(["", "end", "'s"])
        assert tokens.encode(text, codec).tolist() == codec.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 5_000_000, " \n" * 1_000_000 + "x", "a" * 2_000_000, "a " * 1_000_000], ids=len)
def test_texts_of_millions_of_characters(codec, text):
    ids = tokens.encode(text, codec)
    assert codec.decode_bytes(ids.tolist()) == text.encode()
