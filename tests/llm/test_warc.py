"""WARC archives: exact round trips in small chunks. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import io
from collections import defaultdict

import pytest

from lectern.llm.warc import archived_pages, read_archives, record_chunks, write_archives


def _digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    """Long, empty, null and repeated pages, some that look like record ends, and odd URLs and ids."""
    rows = [(1, "http://a.example/ b\r\nX: y", "x" * 5000), (2, None, None), (3, "http://é.example", "x" * 5000), (-4, "u", ""),
            (5, "u", "é" * 1234), (5, "u", "é" * 1234), (None, "u", "x" * 5000), (7, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", "alone"),
            (8, "u", "y" * 1000), (9, "u", "y" * 1001)]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, data string").repartition(2)


@pytest.mark.parametrize("smallest", [0, 1, 5001])
def test_archives_hold_each_page_once(pages, smallest):
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = {}
    for i, data in rows:
        if i is not None:
            first[data] = min(first.get(data, i), i)
    expected = []
    for i, data in rows:
        revisit = len(data) >= smallest and data in first and first[data] != i
        expected.append((i, len(data), _digest(data), "revisit" if revisit else "response", first[data] if revisit else None))
    manifest = write_archives(pages, min_revisit_bytes=smallest, archive_bytes=300, chunk_bytes=1000)
    assert manifest.count() > 2 and manifest.agg({"n_records": "sum"}).first()[0] == len(rows)
    assert sorted(map(tuple, archived_pages(manifest).collect()), key=str) == sorted(expected, key=str)


def test_chunks_join_to_the_payload(pages):
    texts = {f"urn:page:{r.page_id}": (r.html or "").encode() for r in pages.where("page_id <> 5").collect()}
    manifest = write_archives(pages.where("page_id <> 5"), min_revisit_bytes=1 << 40, chunk_bytes=700)
    read = defaultdict(bytes)
    for row in read_archives(manifest, chunk_bytes=1000).orderBy("record_id", "chunk_no").collect():
        read[row.record_id] += bytes(row.data)
        assert len(row.data) <= 1000 and row.n_bytes == len(read[row.record_id])
        assert row.digest == _digest(read[row.record_id])
        assert row.last == (read[row.record_id] == texts[row.record_id])
    assert read == texts


def test_archives_are_plain_warc(pages):
    text = b""
    for row in write_archives(pages).collect():
        with open(row.archive.removeprefix("file:"), "rb") as file:
            text += gzip.decompress(file.read())
    assert text.count(b"WARC-Record-ID: <urn:page:") == 11
    assert b"WARC-Target-URI: http://a.example/%20b%0D%0AX:%20y\r\n" in text
    assert b"WARC-Refers-To: <urn:page:1>\r\n" in text


def test_other_records_and_broken_archives():
    other = (b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x>\r\nX-Long: a\r\n b\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    found = list(record_chunks(io.BytesIO(other * 2), 2))
    assert [(r["record_type"], r["chunk_no"], r["data"], r["last"]) for r in found] == [
        ("metadata", 0, b"ab", False), ("metadata", 1, b"c", True)] * 2
    with pytest.raises(ValueError, match="ends within"):
        list(record_chunks(io.BytesIO(other[:-6])))
    with pytest.raises(ValueError, match="no WARC record"):
        list(record_chunks(io.BytesIO(b"<html>")))


def test_no_pages_give_no_archives(pages):
    manifest = write_archives(pages.limit(0))
    assert manifest.count() == 0 and archived_pages(manifest).count() == 0
