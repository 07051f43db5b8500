"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash is
the smallest within ``REACH`` bytes on either side. Ends therefore depend only
on the bytes around them, so text inserted before a passage shifts its chunks
but does not change them. Neighbouring chunks form windows of a least length.
Windows with equal digests in several documents are repeated, and overlapping
ones join to passages. A short common phrase fills no window, so it decides
nothing about the longer passages that contain it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from .grouping import bounded_slices, text_sizes

REACH = 16
_PAD = 64
_random = np.random.RandomState(9)
_GEAR = np.r_[np.zeros(1, np.uint32), _random.randint(0, 2**32, 255, dtype=np.uint64).astype(np.uint32)]
_LETTER = _random.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps, out=steps)


def window_texts(texts: list[str | None], min_chars: int) -> tuple[np.ndarray, ...]:
    """Windows of all texts: text number, start and end in characters, 64-bit digest.

    From every chunk on and up to every chunk there is the shortest window of
    whole chunks with ``min_chars``, where the text has as many. Any run of
    chunks that long is therefore covered by the windows inside it. Arrays as
    long as the texts are dropped as soon as their values at the chunks' ends
    are known, so a byte of text takes about 20 bytes of memory.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(bytes(_PAD) + b"".join(r + bytes(_PAD) for r in raw), np.uint8)
    begin = _PAD + np.cumsum([0, *(len(r) + _PAD for r in raw[:-1])])
    sizes = np.array([len(r) for r in raw])
    rolled = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        rolled[shift:] += rolled[:-shift] << np.uint32(shift)
    inside = np.repeat(np.tile([False, True], len(raw)), np.c_[np.full(len(raw), _PAD), sizes].ravel())
    inside = np.r_[inside, np.zeros(_PAD, bool)]
    rolled[~inside] = 2**32 - 1
    low = rolled.copy()
    for step in (1, 2, 4, 8):  # the minimum of the REACH values from here on
        low[:-step] = np.minimum(low[:-step], low[step:].copy())
    before = np.full_like(rolled, 2**32 - 1)  # the minimum of the REACH values before
    before[REACH:] = low[:-REACH]
    # of equal values the first ends a chunk, so a long run of one character stays whole
    ends = np.flatnonzero((rolled == low) & (rolled < before) & inside) + 1
    while (within := (data[ends] & 0xC0) == 0x80).any():  # not inside a character
        ends[within] += 1
    del rolled, low, before, inside
    ends = np.unique(np.r_[ends, (begin + sizes)[sizes > 0]])
    text = np.searchsorted(begin, ends - 1, side="right") - 1
    first = np.r_[True, text[1:] != text[:-1]][: len(ends)]
    starts = np.where(first, begin[text], np.r_[0, ends[:-1]][: len(ends)])
    # a text never starts at the first byte, so there is always a byte before a chunk
    sums = _powers(_BASE, len(data))
    sums *= _LETTER[data]
    np.cumsum(sums, out=sums)
    sum_left, sum_right = sums[starts - 1], sums[ends - 1]
    del sums
    scale = _powers(_INVERSE, len(data))[starts]
    chars = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
    left, right, origin = (chars[at - 1].astype(np.int64) for at in (starts, ends, begin))
    del chars
    every = np.arange(len(ends))
    head = np.r_[every, np.searchsorted(left, right - min_chars, side="right") - 1]
    tail = np.r_[np.searchsorted(right, left + min_chars), every]
    whole = (head >= 0) & (tail < len(ends))
    head, tail = head[whole], tail[whole]
    whole = text[head] == text[tail]
    head, tail = np.divmod(np.unique(head[whole] * len(ends) + tail[whole]), max(len(ends), 1))
    digest = (sum_right[tail] - sum_left[head]) * scale[head]
    offset = origin[text[head]]
    return text[head], left[head] - offset, right[tail] - offset, digest.view(np.int64)


def repeated_passages(
    docs: DataFrame, min_chars: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per passage that other documents hold too: ``id_col``, start, length, first_id, first.

    ``start`` (from 0) and ``length`` count characters. A passage has at least
    ``min_chars`` in common with ``first_id``, the smallest id that holds it; up
    to a chunk at either edge of the shared text may lie outside it. ``first``
    marks that document's own passage, the one to keep. Passages of a document
    do not overlap: one to keep stays whole, and others beside it are reported
    without the common part. Null and empty texts and rows without id have
    none. Rows that repeat an id count as one document. Other columns are not
    read.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in bounded_slices(text_sizes(frame["text"]), 500):
                f = frame.iloc[part]
                text, start, end, digest = window_texts(f["text"].tolist(), min_chars)
                yield pd.DataFrame({"id": f["id"].to_numpy()[text], "start": start, "end": end, "digest": digest})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text <> ''")
    windows = materialize(rows.mapInPandas(cut, "id long, start int, end int, digest long"), "windows")
    shared = (
        windows.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    )
    repeated = windows.join(shared.select("digest", "first_id"), "digest").withColumn("first", F.col("id") == F.col("first_id"))
    order = Window.partitionBy("id").orderBy("start", "end")
    joins = (F.lag("first_id").over(order) == F.col("first_id")) & (F.lag("end").over(order) >= F.col("start"))
    passages = (
        repeated.withColumn("opens", (~F.coalesce(joins, F.lit(False))).cast("int"))
        .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"), F.min("first").alias("first"))
    )
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    kept_before, kept_after = F.max(F.when(F.col("first"), F.col("end"))).over(before), F.min(F.when(F.col("first"), F.col("start"))).over(after)
    return (
        passages.select(
            "id", "first_id", "first",
            F.greatest("start", F.when(F.col("first"), kept_before).otherwise(F.max("end").over(before))).alias("start"),
            F.when(F.col("first"), F.col("end")).otherwise(F.least("end", kept_after)).alias("end"),
        )
        .where("start < end")
        .select(F.col("id").alias(id_col), "start", (F.col("end") - F.col("start")).alias("length"), "first_id", "first")
    )
