"""Token ids in Arrow files of equal-length sequences, with masks.

Each file holds record batches with two fixed-size lists per row, ``ids`` and
``mask``, next to the document id. Since every row has the same length, the
place of any sequence follows from its number, and a reader that maps the file
into memory gets it without copying. A document starts on a new row and its
rows follow each other, so its ids are one slice of the batch's values; only
its last row is padded, which the mask shows.

Files are written in ascending id order. Each task gives its file a new name
and reports it only when complete, so the file of a lost task is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from ..session import join_path, work_folder
from .grouping import bounded_slices, byte_sizes
from .tokens import task_encoder

SLICE_DOCS = 500


def write_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
    width: int = 128, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``; return the list of files.

    The list has file_no (files ascend with it), path, n_docs and n_tokens.
    Null texts count as empty and hold just the end id. Null ids sort first;
    rows that repeat an id stay apart. ``folder`` must be reachable from every
    executor and defaults to a new one in the shared folder; ``width`` is the
    length of a row. No documents give no files.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "sequences")
    id_type = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n_docs, n_tokens, first = task_encoder(tokenizer_file), None, 0, 0, None
        kind = np.dtype("<u2" if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
        path = join_path(folder, f"{uuid.uuid4().hex}.arrow")
        for batch in batches:
            for places in bounded_slices(byte_sizes(batch["text"]), SLICE_DOCS):
                part = batch[places]
                ids = [np.append(np.frombuffer(b, "<u4"), end_id) for b in encoder.encode(part["text"].to_pylist())]
                rows = np.array([-(-len(i) // width) for i in ids])
                values, mask = np.zeros(rows.sum() * width, kind), np.zeros(rows.sum() * width, bool)
                for start, own in zip((np.cumsum(rows) - rows) * width, ids):
                    values[start : start + len(own)] = own
                    mask[start : start + len(own)] = True
                table = pa.record_batch({
                    "id": part["id"].take(pa.array(np.repeat(np.arange(len(part)), rows))),
                    "first": pa.array(_starts(rows)),
                    "ids": pa.FixedSizeListArray.from_arrays(pa.array(values), width),
                    "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), width),
                })
                if writer is None:
                    first = part["id"][0]
                    system, local = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
                    system.create_dir(local.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(local)
                    writer = pa.ipc.new_file(sink, table.schema)
                writer.write_batch(table)
                n_docs, n_tokens = n_docs + len(part), n_tokens + int(mask.sum())
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch({"first_id": pa.array([first.as_py()], first.type), "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    files = materialize(
        ordered.mapInArrow(write, f"first_id {id_type}, path string, n_docs long, n_tokens long"), "files"
    )
    by_first = Window.orderBy(F.col("first_id").asc_nulls_first())
    return files.select(F.row_number().over(by_first).alias("file_no"), "path", "n_docs", "n_tokens")


def read_documents(files: DataFrame, id_type: str = "bigint", id_col: str = "doc_id") -> DataFrame:
    """Every document of the listed files: ``id_col``, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, in file order, and
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit
    integers. Each file is read by one task, batch by batch.
    """
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listing in batches:
            for path, start in zip(listing["path"].to_pylist(), listing["start"].to_pylist()):
                for batch in open_sequences(path):
                    first = np.flatnonzero(batch["first"].to_numpy(zero_copy_only=False))
                    width = batch["ids"].type.list_size
                    used = np.add.reduceat(batch["mask"].flatten().to_numpy(zero_copy_only=False), first * width, dtype=np.int64)
                    values = batch["ids"].flatten().to_numpy()
                    sums = [zlib.crc32(values[a : a + n].astype("<u4").tobytes()) for a, n in zip(first * width, used)]
                    before = start + np.cumsum(used) - used
                    start += int(used.sum())
                    yield pa.record_batch({
                        "id": batch["id"].take(pa.array(first)), "start": before,
                        "n_tokens": used, "ids_crc32": pa.array(sums, pa.int64()),
                    })

    spread = listed.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4)
    found = spread.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
    return found.withColumnRenamed("id", id_col)


def open_sequences(path: str) -> Iterator[pa.RecordBatch]:
    """The record batches of a file; a local one is mapped into memory, not copied."""
    system, local = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
    source = pa.memory_map(local) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(local)
    with source, pa.ipc.open_file(source) as reader:
        for k in range(reader.num_record_batches):
            yield reader.get_batch(k)


def _starts(rows: np.ndarray) -> np.ndarray:
    """Marks the first of each document's rows."""
    marks = np.zeros(rows.sum(), bool)
    marks[np.cumsum(rows) - rows] = True
    return marks
