"""Web pages in WARC archives, written and read in chunks.

A payload is a series of rows (record, chunk number), so no task outside the page table
itself holds a whole record. While an archive is read, every chunk carries the length and
digest of the payload up to its end; the last one's are those of the whole payload.

Tasks write archives of their own below one folder and list them in a manifest table. Only
archives in the manifest count: files left by a lost or repeated task are not in it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import new_run_folder
from .storage import saved

CHUNK_BYTES = 1 << 20
# An archive is closed with the record that reaches this size.
ARCHIVE_BYTES = 1 << 30
# Longest header line that is read; longer ones are no WARC header.
LINE_BYTES = 1 << 16

MANIFEST = "archive string, n_records long, n_bytes long"
CHUNKS = ("archive string, record_id string, record_type string, refers_to string, uri string, chunk_no long, "
          "data binary, n_bytes long, digest string, last boolean")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header(row: dict, date: str) -> bytes:
    """Everything of a page's record before its payload; a revisit has no payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['n_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["uri"], safe="!#$%&'()*+,/:;=?@[]~") if row["uri"] else None,
        "WARC-Payload-Digest": f"sha1:{base32_digest(bytes.fromhex(row['sha1']))}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["n_bytes"]),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def _writer(folder: str, date: str, archive_bytes: int):
    """Writes the chunks of a task, which come in order, and yields a manifest row for each archive."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        out, name, records, member = None, "", 0, None

        def manifest() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pylist([{"archive": name, "n_records": records, "n_bytes": size}])

        for batch in batches:
            heads = batch.drop_columns(["data"]).to_pylist()
            for row, data in zip(heads, batch.column("data")):
                if row["chunk_no"] == 0:
                    if out is not None and out.tell() >= archive_bytes:
                        yield manifest()
                        out = None
                    if out is None:
                        file = f"{uuid.uuid4().hex}.warc.gz"
                        out, name, records = files.open_output_stream(f"{path}/{file}", compression=None), f"{folder}/{file}", 0
                    member = zlib.compressobj(1, wbits=31)  # every record is a gzip member of its own
                    out.write(member.compress(_header(row, date)))
                    records += 1
                out.write(member.compress(data.as_buffer()))
                if row["chunk_no"] == row["last_chunk"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            yield manifest()

    return write


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) and list the archives.

    Returns (archive, n_records, n_bytes). Of pages with equal html of at least
    ``min_revisit_bytes`` bytes that with the smallest page_id becomes a response, the others
    revisits of it without a payload. Null html is empty. Rows that share the smallest page_id
    are all responses; rows without page_id are revisits only if an equal page has one. Archives
    go to ``folder``, a path that all machines can open, or to a new one on the shared storage.
    """
    spark = pages.sparkSession
    folder = folder or new_run_folder(spark, "archives")
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").alias("uri"), payload.alias("payload"),
                         F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("n_bytes"))
    repeated = saved(pages.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("sha1")
                     .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    pages = pages.join(broadcast_if_small(repeated), "sha1", "left")
    revisit = ~F.col("first").eqNullSafe(F.col("page_id")) & F.col("first").isNotNull()
    last = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("n_bytes") / chunk_bytes), F.lit(1)) - 1).otherwise(0)
    chunks = (pages.withColumn("refers_to", F.when(revisit, F.concat(F.lit("urn:page:"), "first")))
              .withColumn("last_chunk", last)
              .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last_chunk"))))
    part = F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    chunks = chunks.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "uri", "sha1", "n_bytes", "refers_to", "last_chunk", "chunk_no",
        F.when(F.col("refers_to").isNull(), part).otherwise(F.lit(b"")).alias("data"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(chunks.mapInArrow(_writer(folder, date, archive_bytes), MANIFEST), "manifest")


def _fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Header fields up to an empty line or ``limit`` bytes, by lower-case name, and their size."""
    fields, size, name = {}, 0, ""
    while size < limit:
        line = stream.readline(min(LINE_BYTES, limit - size))
        size += len(line)
        if not line.strip():
            break
        if line[:1] in b" \t" and name:  # a continued line
            fields[name] += " " + line.decode("utf-8", "replace").strip()
        else:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, size


def record_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, chunk by chunk.

    HTTP headers don't count as payload. A revisit has one chunk without data, with the length
    and digest that its headers give for the payload it refers to. Raises ValueError if the
    stream holds something else than records or ends within one.
    """
    while line := stream.readline(LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:60]!r}")
        fields, _ = _fields(stream, 1 << 62)
        left = int(fields["content-length"])
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            http, size = _fields(stream, left)
            left -= size
        kind = fields.get("warc-type")
        record = {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
                  "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "uri": fields.get("warc-target-uri")}
        digest, n_bytes, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"the archive ends within record {record['record_id']}")
            left -= len(data)
            n_bytes += len(data)
            digest.update(data)
            found = {"n_bytes": n_bytes, "digest": base32_digest(digest.digest())}
            if kind == "revisit":
                given = http.get("content-length", "")
                found = {"n_bytes": int(given) if re.fullmatch("[0-9]+", given) else None,
                         "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
            yield record | found | {"chunk_no": number, "data": data, "last": not left}
            number += 1


def read_archives(manifest: DataFrame, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of the archives listed in ``manifest`` (archive), a row for each chunk.

    Returns archive, record_id, record_type, refers_to, uri, chunk_no, data, n_bytes and digest
    (bare base32 SHA-1) of the payload up to the end of the chunk, and last. Without ``payloads``
    there is only the last chunk of each record, without data. Archives may be gzipped; each is
    read by one task, as a stream.
    """
    schema = pa.schema([("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("uri", pa.string()), ("chunk_no", pa.int64()), ("data", pa.binary()),
                        ("n_bytes", pa.int64()), ("digest", pa.string()), ("last", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
            files, path = FileSystem.from_uri(archive)
            with files.open_input_file(path) as raw:
                zipped = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                rows, size = [], 0
                for chunk in record_chunks(gzip.GzipFile(fileobj=raw) if zipped else raw, chunk_bytes):
                    if not payloads:
                        if not chunk["last"]:
                            continue
                        chunk["data"] = None
                    rows.append(chunk | {"archive": archive})
                    size += len(chunk["data"] or b"") + 500
                    if size > 4 * chunk_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    listed = manifest.select("archive")
    return listed.repartition(max(1, listed.count())).mapInArrow(read, CHUNKS)


def archived_pages(manifest: DataFrame) -> DataFrame:
    """What archives written by ``write_archives`` say about each page.

    Returns page_id, payload_bytes and payload_digest of the full payload, record_type
    (response or revisit) and refers_to, the page_id of the response that a revisit repeats.
    """
    page = F.lit("-?[0-9]+$")
    records = read_archives(manifest, payloads=False)
    return records.select(
        F.regexp_substr("record_id", page).cast("long").alias("page_id"), F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.regexp_substr("refers_to", page).cast("long").alias("refers_to"))
