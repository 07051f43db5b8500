"""Links between near-equal vectors through an inverted multi-index.

Vectors are scaled to length one and cut in halves. Each half has a codebook
of its own, and the pairs of codes form a grid of cells far finer than either.
A multi-sequence traversal visits a query's cells in ascending distance until
the target recall is met; each visited vector is then verified in full.

How far to go is measured, not set: of sampled vectors moved to exactly the
threshold's angle, the wanted share must fall in cells no farther than the limit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from .components import components
from .grouping import local_roots

SAMPLE = 20_000
BLOCK = 500
#: Vectors of all labels to a grid cell, which sets the size of the codebooks.
CELL_VECTORS = 5000
MAX_CODES = 256


def train_codebook(half: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``codes`` clusters (k-means from a fixed start)."""
    random = np.random.RandomState(3)
    half = np.unique(half, axis=0)
    centres = half[random.permutation(len(half))[:codes]].copy()
    for _ in range(rounds):
        nearest = _distances(half, centres).argmin(axis=1)
        for k in range(len(centres)):
            if (own := nearest == k).any():
                centres[k] = half[own].mean(axis=0)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1), 0)


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """Grid cells by ascending sum of the two halves' distances, up to ``reach``, and always the nearest one."""
    a, b = np.argsort(first), np.argsort(second)
    heap, seen, cells = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
    while heap and (not cells or heap[0][0] <= reach):
        _, i, j = heapq.heappop(heap)
        cells.append((int(a[i]), int(b[j])))
        for n in ((i + 1, j), (i, j + 1)):
            if n[0] < len(a) and n[1] < len(b) and n not in seen:
                seen.add(n)
                heapq.heappush(heap, (first[a[n[0]]] + second[b[n[1]]], *n))
    return cells


def _reach(sample: np.ndarray, books: list[np.ndarray], threshold: float, recall: float) -> float:
    """The distance within which the wanted share of partners at the threshold's angle has its cell."""
    random = np.random.RandomState(4)
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(1)[:, None] * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    partner = threshold * sample + np.sqrt(1 - threshold**2) * aside
    total, cut = np.zeros(len(sample)), sample.shape[1] // 2
    for book, part in zip(books, (slice(None, cut), slice(cut, None))):
        code = _distances(partner[:, part], book).argmin(axis=1)
        total += _distances(sample[:, part], book)[np.arange(len(sample)), code]
    return float(np.quantile(total, recall))


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.995,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, n_links, component_id, kept.

    Two vectors are linked when their labels are equal and not null and their
    cosine, in double precision, is at least ``threshold``. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id
    reachable over links. Null, empty and zero vectors, those with null or
    non-finite components, and rows with a null label or id link with nothing.
    Vectors of different lengths never link. Equal vectors are compared once.
    The codebooks are fitted on at most ``SAMPLE`` vectors; all are indexed.
    """
    source = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    classes = materialize(
        source.where(usable).groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
        "vectors",
    )
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    found = None
    for size in sizes:
        part = _link_size(classes.where(F.size("vector") == size), size, threshold, recall)
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "rep long, root long, links long")
    found = materialize(found, "verified")
    joined = components(found, "rep", "root").withColumnRenamed("node", "rep")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = classes.join(links, "rep", "left").join(joined, "rep", "left").select(
        "label", "vector", F.coalesce("component", "rep").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    component = F.coalesce("component", "id")
    return (
        source.withColumn("label", F.when(F.coalesce(usable, F.lit(False)), F.col("label")))
        .join(known, ["label", "vector"], "left")
        .select(
            F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
            component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )


def _link_size(classes: DataFrame, size: int, threshold: float, recall: float) -> DataFrame:
    """Linked vectors of one length: rep, root (smallest id linked with it in a cell) and links."""
    picked = classes.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = _unit(picked)
    codes = int(np.clip(np.sqrt(classes.count() / CELL_VECTORS), 2, MAX_CODES))
    cut = size // 2
    halves = (slice(None, cut), slice(cut, None))
    books = [train_codebook(sample[:, h], codes) for h in halves]
    reach = _reach(sample, books, threshold, recall)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if not len(f):
                continue
            unit = _unit(f["vector"])
            first, second = (_distances(unit[:, h], b) for h, b in zip(halves, books))
            own = first.argmin(axis=1) * codes + second.argmin(axis=1)
            cells = [[i * codes + j for i, j in nearest_cells(a, b, reach)] for a, b in zip(first, second)]
            yield f.assign(cell=own, visits=cells)

    kind = dict(classes.dtypes)["vector"]
    columns = f"rep long, copies long, label string, vector {kind}, cell long, visits array<long>"
    indexed = materialize(classes.select("rep", "copies", "label", "vector").mapInPandas(index, columns), "index")
    members = indexed.groupBy("label", "cell").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    stored = indexed.join(members, ["label", "cell"]).select(
        "label", "cell", F.pmod(F.xxhash64("rep"), parts).cast("int").alias("part"), F.lit(0).alias("asks"), "rep", "copies", "vector",
        F.col("cell").alias("home"), "visits",
    )
    asking = (
        indexed.select("label", F.explode("visits").alias("cell"), "rep", "copies", "vector", F.col("cell").alias("home"))
        .join(members, ["label", "cell"])
        .select("label", "cell", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(1).alias("asks"), "rep", "copies", "vector",
                "home", F.lit(None).cast("array<long>").alias("visits"))
    )

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, stock = None, None
        for frame in frames:
            for key, f in frame.groupby(["label", "cell", "part"], sort=False):
                own = f[f["asks"] == 0]
                stock = pd.concat([stock, own]) if key == place else own
                place = key
                asks = f[f["asks"] == 1]
                for at in range(0, len(asks), 2000):
                    yield _verified(asks.iloc[at : at + 2000], stock, threshold)

    return (
        stored.union(asking)
        .repartition("label", "cell", "part")
        .sortWithinPartitions("label", "cell", "part", "asks")
        .mapInPandas(verify, "rep long, root long, links long")
    )


def _verified(asks: pd.DataFrame, stock: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """A row per linked vector with the smallest id that it reaches here, and its links.

    A link counts for the asking side, and for the other one only if that does
    not visit the asking one's home cell, where it would count it itself.
    """
    a, b = asks["rep"].to_numpy(), stock["rep"].to_numpy()
    left, right = np.nonzero((_unit(asks["vector"]) @ _unit(stock["vector"]).T >= threshold) & (a[:, None] != b))
    if not len(left):
        return pd.DataFrame({"rep": [], "root": [], "links": []}, dtype=np.int64)
    ids, place = np.unique(np.r_[a, b], return_inverse=True)
    left_at, right_at = place[left], place[len(a) + right]
    root = ids[local_roots(len(ids), left_at, right_at)]
    homes, home = np.unique(asks["home"], return_inverse=True)
    visits = np.concatenate(stock["visits"].to_numpy())
    at = np.minimum(np.searchsorted(homes, visits), len(homes) - 1)
    known = homes[at] == visits
    returned = np.zeros((len(b), len(homes)), bool)
    returned[np.repeat(np.arange(len(b)), stock["visits"].map(len))[known], at[known]] = True
    one_sided = ~returned[right, home[left]]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, left_at, stock["copies"].to_numpy()[right])
    np.add.at(links, right_at[one_sided], asks["copies"].to_numpy()[left[one_sided]])
    used = np.unique(np.r_[left_at, right_at])
    return pd.DataFrame({"rep": ids[used], "root": root[used], "links": links[used]})


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]
