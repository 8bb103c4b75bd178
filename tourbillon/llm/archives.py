"""WARC archives written and read by Spark tasks, payloads in chunks.

A record can be larger than a task should hold.  Reading turns archives into a
table with one row per chunk of a payload: record, chunk number, bytes.  The
length and the digest grow along with the chunks, so the last row of a record
describes the whole payload although no task ever held it.  Writing hashes and
compresses payloads in slices too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.session import pin

CHUNK_BYTES = 1 << 20

_CHUNKS = ("record_id string, record_type string, refers_to string, url string, chunk int, data binary, "
           "last boolean, payload_bytes long, payload_digest string")


def _base32(digest: "hashlib._Hash") -> str:
    return base64.b32encode(digest.digest()).decode()


def plan_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                 min_bytes: int = 0) -> DataFrame:
    """Columns id, url, payload and refers_to, the id whose equal payload is stored instead, or null.

    Of equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id is stored.  Rows that repeat that id are stored again, whatever
    their payloads.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("print", F.sha2("payload", 256))
    prints = rows.where(F.octet_length("payload") >= min_bytes).select("id", "print")
    first = prints.groupBy("print").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies"))
    first = first.where("copies > 1").drop("copies")
    revisits = prints.join(first, "print").where("id is null or id != refers_to").distinct()
    # ids can repeat with another payload, so the payload decides too
    same = F.col("r.id").eqNullSafe(F.col("v.id")) & (F.col("r.print") == F.col("v.print"))
    return rows.alias("r").join(revisits.alias("v"), same, "left").select("r.id", "url", "payload", "refers_to")


def _record(out: BinaryIO, row: dict, payload: memoryview, date: str, chunk: int) -> None:
    """One record as a gzip member of its own, payload slice by slice."""
    digest = hashlib.sha1()
    for at in range(0, len(payload), chunk):
        digest.update(payload[at:at + chunk])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    size = len(http) + (0 if revisit else len(payload))
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['id'] is None else row['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((row["url"] or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(size),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
        member.write(f"WARC/1.1\r\n{head}\r\n".encode() + http)
        for at in range(0, 0 if revisit else len(payload), chunk):
            member.write(payload[at:at + chunk])
        member.write(b"\r\n\r\n")


def write_archives(records: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write rows of ``plan_records`` to one archive per task; return the paths.

    ``folder`` is a URI that all executors reach.  A task that runs twice
    writes a second file; only files of finished tasks are in the result.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            payloads = batch.column("payload")
            for i, row in enumerate(batch.select(["id", "url", "refers_to"]).to_pylist()):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                _record(out, row, memoryview(payloads[i].as_buffer()), date, chunk_bytes)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
    return pin(records.mapInArrow(write, "path string"))


def _fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes read."""
    found, size = {}, 0
    while (line := stream.readline()).strip():
        size += len(line)
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size + len(line)


def _number(urn: str | None) -> str | None:
    return urn.strip("<>").removeprefix("urn:page:") or None if urn else None


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of an uncompressed archive; at least one per record."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields, _ = _fields(stream)
        status = stream.readline()
        http, size = _fields(stream)
        left = int(fields["content-length"]) - size - len(status)
        head = (_number(fields["warc-record-id"]), fields["warc-type"], _number(fields.get("warc-refers-to")),
                fields.get("warc-target-uri"))
        if fields["warc-type"] == "revisit":
            yield *head, 0, None, True, int(http["content-length"]), fields["warc-payload-digest"][5:]
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left - done))
            digest.update(data)
            done += len(data)
            last = done == left
            if not last and not data:
                raise EOFError(f"record {head[0]} ends after {done} of {left} bytes")
            found = _base32(digest)
            if last and found != fields["warc-payload-digest"][5:]:
                raise ValueError(f"record {head[0]} does not match its digest")
            yield *head, chunk, data, last, done, found
            if last:
                break
            chunk += 1


def read_archives(paths: DataFrame, folder: str, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives that ``write_archives`` wrote to ``folder``.

    payload_bytes and payload_digest cover the payload up to and including the
    row's chunk; in the row marked ``last`` they describe all of it.  Revisits
    have one row without data.  With ``payloads`` off, only last rows are
    returned, without data.
    """
    names = [c.split()[0] for c in _CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string()]
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                for row in read_records(stream, chunk_bytes):
                    if not payloads:
                        if not row[6]:
                            continue
                        row = (*row[:5], None, *row[6:])
                    rows.append(row)
                    held += 200 + len(row[5] or b"")
                    if held > 8 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    # an explicit number of partitions is never reduced, however short the paths are
    return paths.repartition(max(paths.count(), 1)).mapInArrow(read, _CHUNKS)
