"""Write web pages as WARC archives and read them back, one record at a time.

Every record is a gzip member of its own.  Archives are written by the executors through Arrow's file
systems, so the folder may be a mounted path or an object store; a table of finished archives, written
once, tells which files count, and files of failed attempts are not in it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.llm.columns import broadcast_up_to

#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 64 << 20
#: Equal payloads from this size on are stored once; shorter ones are always stored.
REVISIT_BYTES = 100
_BROADCAST_ROWS = 1_000_000
_READ = 1 << 18


def _record(page: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the page holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    target = "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or f"urn:page:{page}")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{first}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html) rows as archives below ``folder``; returns the written files (path, records).

    The payload is the html in UTF-8, empty for null.  Of equal payloads of ``REVISIT_BYTES`` or more, the page
    with the smallest id is a response and the others are revisits of it.  A null url becomes ``urn:page:ID``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    copies = (
        digested.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first").checkpoint()
    )
    rows = digested.join(broadcast_up_to(copies, _BROADCAST_ROWS), "digest", "left")
    rows = rows.select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, path, size, records = None, "", 0, 0
        for batch in batches:
            columns = [batch.column(n) for n in ("page_id", "url", "payload", "digest", "first")]
            for i in range(len(batch)):
                if out is None:
                    store.create_dir(base)
                    path, size, records = f"{base}/{uuid.uuid4()}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                member = _record(*[c[i].as_py() for c in columns], date)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], names=["path", "records"])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], names=["path", "records"])

    return rows.mapInArrow(run, "path string, records bigint").checkpoint()


class _Member:
    """Reads one gzip member from a stream piece by piece."""

    def __init__(self, stream, left: bytes):
        self.stream, self.left, self.unpack = stream, left, zlib.decompressobj(31)
        self.buffer = b""

    def more(self) -> bool:
        """Decompress another piece; false at the member's end."""
        if self.unpack.eof:
            return False
        if not self.left:
            self.left = self.stream.read(_READ)
            if not self.left:
                raise EOFError("archive ends inside a record")
        self.buffer += self.unpack.decompress(self.left, _READ)
        self.left = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        return True

    def headers(self) -> dict[str, str]:
        """Header lines up to the blank line, names in lower case."""
        while b"\r\n\r\n" not in self.buffer:
            if not self.more():
                raise ValueError("record without headers")
        head, self.buffer = self.buffer.split(b"\r\n\r\n", 1)
        pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:] if ":" in line)
        return {k.strip().lower(): v.strip() for k, v in pairs}

    def body(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.buffer and not self.more():
                raise ValueError("record shorter than its content length")
            piece, self.buffer = self.buffer[:size], self.buffer[size:]
            size -= len(piece)
            yield piece


def read_records(stream) -> Iterator[dict]:
    """Records of an open archive in order; memory does not grow with their size.

    Digests of blocks and stored payloads are verified: ``valid`` is false where one differs.
    """
    left = stream.read(_READ)
    while left:
        member = _Member(stream, left)
        warc = member.headers()
        length, block, payload = int(warc["content-length"]), hashlib.sha256(), hashlib.sha256()
        head, size, inside = b"", 0, False
        for piece in member.body(length):
            block.update(piece)
            if not inside:
                head += piece
                if b"\r\n\r\n" not in head:
                    continue
                head, piece = head.split(b"\r\n\r\n", 1)
                inside = True
            payload.update(piece)
            size += len(piece)
        while member.more():
            member.buffer = b""
        revisit = warc["warc-type"] == "revisit"
        stated = warc["warc-payload-digest"].removeprefix("sha256:")
        lengths = [line.split(b":")[1] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        yield {
            "page_id": int(warc["warc-record-id"].strip("<>").rpartition(":")[2]),
            "url": warc["warc-target-uri"],
            "payload_bytes": int(lengths[0]) if revisit else size,
            "payload_digest": stated if revisit else payload.hexdigest(),
            "record_type": warc["warc-type"],
            "refers_to": int(warc["warc-refers-to"].strip("<>").rpartition(":")[2]) if revisit else None,
            "valid": warc["warc-block-digest"] == f"sha256:{block.hexdigest()}" and (revisit or stated == payload.hexdigest()),
        }
        left = member.left or stream.read(_READ)


_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("valid", pa.bool_()),
])


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives in column ``path``, read as streams, each archive by one task.

    ``folder`` is the folder they were written to; it names the file system.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    rows = []
                    for record in read_records(stream):
                        rows.append(record)
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    ddl = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, valid boolean"
    return archives.select("path").mapInArrow(run, ddl)
