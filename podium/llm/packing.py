"""Packing of tokenized documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``limit`` tokens. Pieces are dealt by hash
into shards of bounded size, so no source or length can crowd a task, and each
shard is packed apart: best fit by descending length, then a local search that
moves pieces, or exchanges one or two for one, out of the emptiest sequence.
Every exchange raises the sum of squared fills; it ends when a sequence is
empty or no exchange is left. A shard wastes at most about one sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from .grouping import bounded_slices, byte_sizes
from .tokens import task_encoder

SHARD_PIECES = 20_000
SLICE_DOCS = 1000
PASSES = 20


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, limit: int,
    id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """The token pieces of every document: ``id_col``, piece, start, length, ids_crc32, and ids if kept.

    A document's ids are those of its text (null: empty) and then ``end_id``.
    Longer documents are cut into pieces of ``limit`` ids, of which the first
    may be shorter. ``ids`` holds little-endian unsigned 32-bit integers, of
    which ``ids_crc32`` is the checksum. Null and repeated ids pass through.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(tokenizer_file)
        for batch in batches:
            for places in bounded_slices(byte_sizes(batch["text"]), SLICE_DOCS):
                part = batch[places]
                rows = []
                for k, ids in enumerate(encoder.encode(part["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    ends = range((n - 1) % limit + 1, n + 1, limit)
                    for piece, stop in enumerate(ends):
                        start = max(0, stop - limit) if piece else 0
                        own = ids[4 * start : 4 * stop]
                        rows.append((k, piece, start, stop - start, zlib.crc32(own), own if keep_ids else None))
                cols = list(zip(*rows))
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(cols[0])), *(pa.array(c, t) for c, t in zip(cols[1:], types))],
                    names=["id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary"
    )
    return (out if keep_ids else out.drop("ids")).withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with sequence_id and offset: its sequence and its place there, without gaps.

    Needs the columns ``id_col``, piece and length (from 1 to ``limit``); all
    columns are kept. The result depends only on the rows, not on their order,
    so a task that runs again packs alike.
    """
    pieces = materialize(pieces, "pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    keys = [c for c in ("piece", "start", "ids_crc32") if c in pieces.columns]
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(id_col, *keys), F.lit(shards)))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), (id_col, "ascending"), *((k, "ascending") for k in keys)])
        length = table["length"].to_numpy()
        where = fill_sequences(length, limit)
        order = np.argsort(where, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        first = np.r_[True, np.diff(where[order]) > 0]
        offset = np.empty(len(length), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        shard = table["_shard"][0].as_py()
        return (
            table.drop_columns(["_shard"])
            .append_column("sequence_id", pa.array((shard << 32) + where))
            .append_column("offset", pa.array(offset))
        )

    types = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return dealt.groupBy("_shard").applyInArrow(fill, f"{types}, sequence_id long, offset long")


def fill_sequences(length: np.ndarray, limit: int) -> np.ndarray:
    """A sequence number for each length, given in descending order."""
    where, free = np.empty(len(length), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms = 0  # bit r is set when a sequence has room r
    for k, n in enumerate(length.tolist()):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = limit, len(free)
            free.append(0)
        where[k], free[b] = b, room - n
        if room > n:
            by_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return _exchange(length, where, np.array(free, np.int64), limit)


def _exchange(length: np.ndarray, where: np.ndarray, free: np.ndarray, limit: int) -> np.ndarray:
    """Exchange pieces between underfull sequences as long as that can empty one."""
    items = np.flatnonzero(free[where] > 0)
    size, at = length[items], where[items]
    for _ in range(PASSES):
        moved = False
        for low in sorted(set(at.tolist()), key=lambda b: (-free[b], b)):
            used = free[free < limit]
            if used.sum() - used.max() < limit - used.max():
                break  # not even the emptiest fits into all room elsewhere
            while (step := _best_exchange(size, at, free, limit, low)) is not None:
                gain, out, back, target = step
                at[list(out)] = target
                if back is not None:
                    at[back] = low
                free[target] -= gain
                free[low] += gain
                moved = True
        if not moved:
            break
    where[items] = at
    return where


def _best_exchange(
    size: np.ndarray, at: np.ndarray, free: np.ndarray, limit: int, low: int
) -> tuple[int, tuple[int, ...], int | None, int] | None:
    """The exchange that takes most tokens out of ``low`` and raises the sum of squared fills:
    tokens, pieces out, piece back and the other sequence."""
    own, best = np.flatnonzero(at == low), None
    single = {int(size[k]): (int(k),) for k in own}
    double = {a + b: single[a] + single[b] for a, b in combinations(sorted(single), 2)}
    room, usable = free[at], (at != low) & (free[at] < limit)
    least = room - free[low]  # a smaller gain would not raise the squares
    for n, out in sorted([*single.items(), *double.items()], reverse=True):
        if best and n <= best[0]:
            break
        if len(out) == 1:
            fits = np.flatnonzero(usable & (room >= n) & (n > least))
            if len(fits):
                best = (n, out, None, int(at[fits[room[fits].argmin()]]))
                continue
        gain = np.where(usable & (n - size <= room) & (n - size > least), n - size, 0)
        k = int(gain.argmax()) if len(gain) else 0
        if len(gain) and gain[k] > (best[0] if best else 0):
            best = (int(gain[k]), out, k, int(at[k]))
    return best
