"""Web pages in WARC archives, and a reader that splits the archives by byte range.

Every record is a gzip member of its own, so reading can start at any of them.
A read task gets a byte range, looks for the first bytes of a gzip member and
takes a place for a record only if it decodes to the header of one. It owns
the records that start inside its range and reads the last one to its end,
so every record is read once however the ranges fall.

A page whose payload another page has too is a revisit: its record holds the
digest, the length and the record that it refers to, but not the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_written, materialize
from ..session import join_path, work_folder
from .files import locate

SPLIT_BYTES = 64 << 20
#: A member's first three bytes: the format's mark and its only compression method.
MEMBER = b"\x1f\x8b\x08"
PIECE = 1 << 14
BUFFER_BYTES = 1 << 20
#: Payload bytes that a read task hands over at once.
BATCH_BYTES = 8 << 20

RECORD_COLUMNS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


class Record(NamedTuple):
    """One record; ``payload`` is null for a revisit."""

    record_id: str | None
    record_type: str | None
    target_uri: str | None
    refers_to: str | None
    payload_digest: str | None
    payload_bytes: int
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """The gzip member of a page's record: a response, or a revisit of the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def unpack_record(content: bytes) -> Record:
    """The record that a gzip member decodes to. The digest is that of the payload as read, if there is one."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    kind, length = fields.get("warc-type"), len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        length = int(_fields(http).get("content-length", len(block)))
    revisit = kind == "revisit"
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return Record(
        bare("warc-record-id"), kind, fields.get("warc-target-uri"), bare("warc-refers-to"),
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None if revisit else payload_digest(block),
        length if revisit else len(block), None if revisit else block,
    )


def _fields(head: bytes) -> dict[str, str]:
    """Named fields below the first line, by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def records_in(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The decoded records whose gzip members start at ``start`` or later and before ``end``.

    Bytes that belong to no whole record are passed over.
    """
    at: int | None = start
    while at is not None and at < end:
        found = _record_at(file, at)
        if found:
            content, at = found
            yield content
        else:
            at = _next_mark(file, at + 1, end)


def _record_at(file: BinaryIO, at: int) -> tuple[bytes, int] | None:
    """The decoded record that starts at a place, and where its member ends; None if none starts there."""
    file.seek(at)
    unzip, content = zlib.decompressobj(31), bytearray()
    try:
        while not unzip.eof:
            piece = file.read(PIECE)
            if not piece:
                return None
            content += unzip.decompress(piece)
            at += len(piece)
            if not content.startswith(b"WARC/"[: len(content)]):
                return None
    except zlib.error:
        return None
    return (bytes(content), at - len(unzip.unused_data)) if content.startswith(b"WARC/") else None


def _next_mark(file: BinaryIO, at: int, end: int) -> int | None:
    """The first place from ``at`` on and before ``end`` that has a member's first bytes."""
    while at < end:
        file.seek(at)
        found = file.read(PIECE + len(MEMBER) - 1).find(MEMBER)
        if found >= 0:
            return at + found
        at += PIECE
    return None


def write_archives(
    pages: DataFrame, folder: str | None = None, id_col: str = "page_id", uri_col: str = "url",
    text_col: str = "html", revisit_bytes: int = 0, id_prefix: str = "urn:page:",
) -> DataFrame:
    """Write a record per row of ``pages`` to gzip archives; return their list: path, length, n_records.

    The payload is the text in UTF-8; null counts as empty. Of equal payloads of
    at least ``revisit_bytes`` the row with the largest id is a response and the
    others revisit it; rows with that same id, or with none, are responses too.
    A record's id is ``id_prefix`` and the row's id. Spaces and control
    characters in an address are percent-encoded, and a null one becomes
    ``about:blank``. No rows give no archives. Each task writes a new file and
    reports it only when complete, so the file of a lost task is never listed.
    ``folder`` must be reachable from every executor and defaults to a new one
    in the shared folder. Other columns of ``pages`` are not read.
    """
    folder = folder or work_folder(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), text.alias("text"),
        F.sha1(text.cast("binary")).alias("sha"), F.xxhash64(text).alias("hash"),
    )
    repeated = materialize(
        rows.where(F.octet_length("text") >= revisit_bytes).groupBy("sha", "hash")
        .agg(F.max("id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated",
    )
    record_id = lambda c: F.concat(F.lit(id_prefix), F.col(c).cast("string"))
    records = rows.join(broadcast_written(repeated), ["sha", "hash"], "left").select(
        F.coalesce(record_id("id"), F.concat(F.lit(id_prefix), F.uuid())).alias("id"), "uri", "text",
        F.when(F.col("id") != F.col("latest"), record_id("latest")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sink, length, n = join_path(folder, f"{uuid.uuid4().hex}.warc.gz"), None, 0, 0
        for batch in batches:
            for record, uri, body, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if sink is None:
                    system, local = locate(path)
                    system.create_dir(local.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(local, compression=None, buffer_size=BUFFER_BYTES)
                member = pack_record(record, uri, body.encode(), refers_to, date)
                sink.write(member)
                length, n = length + len(member), n + 1
        if sink is not None:
            sink.close()
            yield pa.record_batch({"path": [path], "length": [length], "n_records": [n]})

    return materialize(records.mapInArrow(write, "path string, length long, n_records long"), "archives")


def read_archives(files: DataFrame, payloads: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the listed archives; ``files`` has their path and length in bytes.

    For archives from elsewhere the list is
    ``spark.read.format("binaryFile").load(folder).select("path", "length")``.
    Archives are cut into ranges of ``split_bytes``, which tasks read on their
    own. Columns: record_id, record_type, target_uri, refers_to, payload_digest
    (base32 SHA-1), payload_bytes and, if wanted, payload. For a revisit digest
    and length are those of the payload that it stands for, and payload is null.
    """
    columns = RECORD_COLUMNS if payloads else RECORD_COLUMNS.rpartition(",")[0]
    names = [column.split()[0] for column in columns.split(", ")]

    def batch_of(records: list[Record]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.record_batch({
            name: pa.array([getattr(r, name) for r in records], kinds.get(name, pa.string())) for name in names
        })

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                system, local = locate(path)
                held, size = [], 0
                with system.open_input_file(local) as source, io.BufferedReader(source, BUFFER_BYTES) as file:
                    for content in records_in(file, start, min(start + split_bytes, length)):
                        held.append(unpack_record(content))
                        size += len(content) if payloads else 1000
                        if size > BATCH_BYTES:
                            yield batch_of(held)
                            held, size = [], 0
                if held:
                    yield batch_of(held)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    ranges = files.where("length > 0").select("path", starts.alias("start"), "length")
    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return ranges.repartition(tasks).mapInArrow(read, columns)
