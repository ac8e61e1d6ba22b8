"""Byte-level BPE token ids of documents, and their exact decoding."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# How texts are split before merges apply, as the rank files of this kind expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in parts of about this many characters.
PART_CHARS = 100_000
# No match of the split pattern goes on from a visible character to white space.
_SAFE = re.compile(r"\S[ \n]")
# Longer runs of white space are too much for the split pattern's look-ahead. The characters
# are those that it takes as white space.
SPACE_RUN = 10_000
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % SPACE_RUN)


def read_ranks(path: str) -> bytes:
    """The content of a tiktoken rank file on the machine that plans the job."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of at least ``size`` characters whose tokens are those of the whole."""
    start = 0
    while start < len(text):
        cut = _SAFE.search(text, start + size)
        end = cut.start() + 1 if cut else len(text)
        yield text[start:end]
        start = end


def encode(text: str, codec: tiktoken.Encoding) -> np.ndarray:
    """The ids of a text of any length, as if it was split by the pattern as a whole."""
    ids, start = [np.empty(0, np.uint32)], 0

    def add(part: str) -> None:
        ids.extend(codec.encode_to_numpy(p, disallowed_special=()) for p in text_parts(part))

    for run in _SPACES.finditer(text):
        add(text[start:run.start()])
        # A run is one match of the pattern, but for its last character if a word follows.
        start = run.end() - (run.end() < len(text))
        ids.append(np.array(codec._encode_single_piece(text[run.start():start]), np.uint32))
    add(text[start:])
    return np.concatenate(ids)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Return (doc_id, token_ids, decoded) for each row of ``docs`` (doc_id, text).

    ``rank_file`` is the content of a tiktoken rank file; special tokens have no meaning in
    a text. ``decoded`` holds the bytes that the ids stand for. Null and empty texts have
    no ids. Rows are handled one by one, so repeated rows and null doc_ids stay as they
    are; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                ids = [encode(t.as_py() or "", codec) for t in rows.column("text")]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(i) for i in ids]), pa.int32()),
                                             pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array([codec.decode_bytes(i.tolist()) for i in ids], pa.binary()),
                ], ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, decoded binary")
