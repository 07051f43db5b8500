"""Hard negatives for anchors: rows of another label that score just below a positive.

Scores are exact integer inner products, computed by the method of the Four
Russians. The integer components of every candidate are packed into bit
planes: one byte holds a bit of eight neighbouring components. For each such
group of eight, a table holds the sum of an anchor's components over all 256
subsets. A candidate's byte picks its sum, so a plane's share of the score is
a few lookups, and shifted additions over the planes give the whole score.

Anchors are handled in blocks with one label. A task reads the packed
candidates from the shared folder in chunks, first to find the positives of
its anchors and then the negatives below each, and keeps only the best rows so
far. So its memory does not grow with the table, and no pair of rows is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from .files import locate

GROUP = 8
BLOCK_ANCHORS = 64
#: So few that a chunk's scores stay in a core's own memory.
CHUNK_ROWS = 1024
#: Components have at most this many bits, so that 64-bit scores cannot overflow.
MAX_PLANES = 24
#: The bits of every byte, in the order in which numpy packs them.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Rows of integers in two's complement as bytes [row, plane, group], lowest plane first."""
    bits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2)


def subset_tables(anchors: np.ndarray, planes: int) -> np.ndarray:
    """[group, byte, anchor]: the sum of the group's components that the byte's bits select."""
    groups = anchors.reshape(len(anchors), -1, GROUP)
    short = 2 * planes + anchors.shape[1].bit_length() < 31
    return np.einsum("bi,agi->gba", SUBSETS, groups).astype(np.int32 if short else np.int64, order="C")


def scores(packed: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """[candidate, anchor]: inner products, from the highest plane down, which counts as negative."""
    share = lambda plane: sum(table[packed[:, plane, group]] for group, table in enumerate(tables))
    top = packed.shape[1] - 1
    total = -share(top)
    for plane in reversed(range(top)):
        total = (total << 1) + share(plane)
    return total


class Best:
    """The first ``count`` rows seen for each column: highest score, then smallest id."""

    def __init__(self, count: int, least: np.ndarray) -> None:
        self.count = count
        self.column, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        #: Per column the score below which a row cannot be among the first any more.
        self.least = least.copy()

    def add(self, column: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        if not len(column):
            return
        column = np.concatenate([self.column, column])
        score, row_id = np.concatenate([self.score, score]), np.concatenate([self.id, row_id])
        order = np.lexsort((row_id, -score, column))
        place = np.arange(len(order)) - np.searchsorted(column[order], column[order])
        kept, last = order[place < self.count], order[place == self.count - 1]
        self.column, self.score, self.id = column[kept], score[kept], row_id[kept]
        self.least[column[last]] = score[last]


def mine(anchors: pd.DataFrame, files: list[str], planes: int, count: int, low: int, high: int) -> pd.DataFrame:
    """Positives and negatives of a block of anchors that share a label."""
    own, label = anchors["id"].to_numpy(), anchors["label"].iloc[0]
    tables = subset_tables(np.stack(anchors["vector"].to_numpy()), planes)
    positives = Best(count, np.full(len(own), np.iinfo(tables.dtype).min, tables.dtype))
    for ids, labels, packed in _chunks(files, planes):
        ids, found = ids[labels == label], scores(packed[labels == label], tables)
        row, column = np.nonzero((found >= positives.least) & (ids[:, None] != own))
        positives.add(column, found[row, column], ids[row])

    # from here on a column stands for an anchor with one of its positives
    anchor, most = positives.column, positives.score.astype(tables.dtype)
    negatives = Best(count, (-(-low * positives.score // high)).astype(tables.dtype))
    for ids, labels, packed in _chunks(files, planes):
        ids, found = ids[labels != label], scores(packed[labels != label], tables)[:, anchor]
        row, column = np.nonzero((found <= most) & (found >= negatives.least))
        negatives.add(column, found[row, column], ids[row])
    pair = negatives.column
    return pd.DataFrame({
        "anchor_id": own[anchor[pair]], "positive_id": positives.id[pair],
        "rank": np.arange(len(pair)) - np.searchsorted(pair, pair) + 1,
        "negative_id": negatives.id, "positive_score": positives.score[pair], "negative_score": negatives.score,
    })


def _chunks(files: list[str], planes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and bit planes of all candidates."""
    for path in files:
        system, local = locate(path)
        with system.open_input_file(local) as source:
            for part in pq.ParquetFile(source).iter_batches(CHUNK_ROWS):
                packed = np.frombuffer(b"".join(part["planes"].to_pylist()), np.uint8)
                yield part["id"].to_numpy(), part["label"].to_numpy(), packed.reshape(len(part), planes, -1)


def hard_negatives(
    vectors: DataFrame, anchor: Column, label: Column, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 256, count: int = 5, low: int = 80, high: int = 100,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Every component x of a vector becomes floor(``scale`` * x), and a score is
    the inner product of two such vectors. Higher scores come first, ties by
    smaller id. ``anchor`` selects the anchors. An anchor's positives are its
    first ``count`` other rows with an equal ``label``. Its hard negatives for a
    positive are the first ``count`` rows of other labels whose score is at most
    the positive's and at least ``low`` / ``high`` of it; a negative positive
    score leaves none. ``rank`` counts them from 1.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. Shorter vectors count as padded with zeros. A row
    that repeats an anchor's id is never its positive; other repeated rows count
    each. Components beyond ``MAX_PLANES`` bits raise an error. Other columns are
    not read, and an empty table gives no rows.
    """
    parts = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    whole = F.forall(F.col(vector_col).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"),
        F.when(whole, parts).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).na.drop(subset=["id", "label", "vector"])
    span = rows.agg(
        F.max(F.array_max("vector")).alias("most"), F.min(F.array_min("vector")).alias("least"),
        F.max(F.size("vector")).alias("width"),
    ).first()
    planes = max(span.most or 0, -1 - (span.least or 0)).bit_length() + 1
    if planes > MAX_PLANES:
        raise ValueError(f"scaled components need {planes} bits; at most {MAX_PLANES} are supported")
    width = -(-max(span.width or 1, 1) // GROUP) * GROUP
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", padded)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            packed = pack_planes(np.stack(f["vector"].to_numpy()), planes) if len(f) else []
            yield f[["id", "label"]].assign(planes=[row.tobytes() for row in packed])

    packed = materialize(
        rows.select("id", "label", "vector").mapInPandas(pack, "id long, label long, planes binary"), "packed"
    )
    files = packed.inputFiles()
    anchors = rows.where("anchor").select("id", "label", "vector")
    blocks = anchors.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("blocks"))
    split = anchors.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    # the anchors are few bytes but much work, so their number of tasks must not follow from their size
    spread = split.repartition(vectors.sparkSession.sparkContext.defaultParallelism * 4, "label", "block")
    return spread.groupBy("label", "block").applyInPandas(lambda f: mine(f, files, planes, count, low, high), RESULT)
