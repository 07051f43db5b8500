"""Near-duplicate texts by the Jaccard similarity of their word shingles.

1. Each text becomes a set of shingles and a sketch of 24 x 4 MinHash values.
   Texts with equal sets form one class, which then counts as one text.
2. Classes that agree in all four values of a band are candidates. At a
   similarity of 0.8 a pair misses every band with probability 3e-6.
3. Candidates are compared value by value: a pair is dropped once the
   posterior probability that it reaches the threshold falls below a
   tolerance (uniform prior), and the rest is verified on the full sets.

Tasks compare the members of a bucket in blocks of bounded size and return a
row per linked text, never a row per pair, so a large group of near copies
gives no flood of rows. A pair in several common buckets counts in the first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_written, materialize
from .components import components
from .grouping import bounded_slices, local_roots, pairs_within, text_sizes, whole_groups
from .shingles import BAND_ROWS, BANDS, HASHES, shingle_sets, sketches

#: Members of a bucket that a task compares with as many others, and the shingles that they may have in all.
BLOCK = 400
BLOCK_SHINGLES = 1_000_000
LOOKS = range(16, HASHES + 1, 16)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After n compared values, the fewest matches that keep a pair.

    With a uniform prior the posterior of the similarity after m matches is
    Beta(m + 1, n - m + 1); its mass above t equals P(Binomial(n + 1, t) <= m).
    """
    out = {}
    for n in LOOKS:
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def _bayes_pairs(f: pd.DataFrame, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a sorted frame that share this bucket first and outlast the pruning."""
    bands = np.stack(f["sketch"].to_numpy())
    values = np.ascontiguousarray(bands).view(np.uint16)
    band, side, crossed = (f[c].to_numpy() for c in ("band", "side", "crossed"))
    kept = []
    for i, j in pairs_within(f["block"].to_numpy()):
        use = ~crossed[i] | (side[i] != side[j])
        i, j = i[use], j[use]
        first = (bands[i] == bands[j]).argmax(axis=1) == band[i]
        i, j = i[first], j[first]
        matches = np.zeros(len(i), np.int64)
        for n in LOOKS:
            new = slice(n - LOOKS.step, n)
            matches += (values[i, new] == values[j, new]).sum(axis=1)
            alive = matches >= least[n]
            i, j, matches = i[alive], j[alive], matches[alive]
        if len(i):
            kept.append((i, j))
    if not kept:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept])


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``threshold``, exactly."""
    sizes = np.array([len(s) for s in sets])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    here = np.zeros(len(names), np.int64)
    common = np.zeros(len(left), np.int64)
    order = np.argsort(left, kind="stable")
    for run in np.split(order, np.flatnonzero(np.diff(left[order])) + 1):
        i, others = left[run[0]], right[run]
        here[codes[i]] = 1
        starts = np.cumsum([0, *sizes[others[:-1]]])
        common[run] = np.add.reduceat(here[np.concatenate([codes[j] for j in others])], starts)
        here[codes[i]] = 0
    return common >= threshold * (sizes[left] + sizes[right] - common) - 1e-9


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-7,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, class_id, n_links, kept.

    ``class_id`` is the smallest id reachable over links (similarity of at
    least ``threshold``), ``n_links`` the number of other rows linked
    directly, and ``kept`` marks the row that stands for its class. Texts
    without words and rows without id link with nothing; ``class_id`` is then
    their own id. Ids should be unique; rows that repeat an id with the same
    text count as copies. Other columns of ``docs`` are not read.
    """
    least = least_matches(threshold, tolerance)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in bounded_slices(text_sizes(frame["text"]), 1000):
                f = frame.iloc[part].reset_index(drop=True)
                sets = shingle_sets(f["text"].tolist(), words)
                full = [k for k, s in enumerate(sets) if len(s)]
                out = pd.DataFrame({"id": f["id"], "digest": None, "size": [len(s) for s in sets], "sketch": None}, dtype=object)
                if full:
                    rows = sketches([sets[k] for k in full]).view(np.int64)
                    out.loc[full, "digest"] = pd.Series([_digest(sets[k]) for k in full], index=full)
                    out.loc[full, "sketch"] = pd.Series(list(rows), index=full)
                yield out

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = source.where("id is not null")
    sketched = materialize(known.mapInPandas(sketch, "id long, digest binary, size long, sketch array<long>"), "sketches")
    classes = materialize(
        sketched.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch")),
        "classes",
    )

    bands = classes.select("rep", "size", F.posexplode("sketch").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("total") / BLOCK_SHINGLES)).cast("int")
    members = (
        bands.drop("size").join(shared, ["band", "value"])
        .withColumn("side", F.pmod(F.xxhash64("rep"), parts).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "rep", "band", "side", (F.col("side") != F.col("with")).alias("one"),
            F.xxhash64("band", "value", F.least("side", "with"), F.greatest("side", "with")).alias("block"),
        )
        .withColumnRenamed("one", "crossed")
    )

    columns = "rep long, band int, side int, crossed boolean, block long, digest binary, copies long, sketch array<long>"

    def prune(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_groups(frames, "block"):
            left, right = _bayes_pairs(f, least)
            yield f.iloc[np.unique(np.concatenate([left, right]))]

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_groups(frames, "block"):
            sets = shingle_sets(f["text"].tolist(), words)
            own = [len(s) > 0 and _digest(s) == bytes(d) for s, d in zip(sets, f["digest"])]
            f, sets = f[own].reset_index(drop=True), [s for s, o in zip(sets, own) if o]
            left, right = _bayes_pairs(f, least) if len(f) else (np.empty(0, int), np.empty(0, int))
            if not len(left):
                continue
            found = _similar(sets, left, right, threshold)
            left, right = left[found], right[found]
            copies, links = f["copies"].to_numpy(), np.zeros(len(f), np.int64)
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            rep, root = f["rep"].to_numpy(), local_roots(len(f), left, right)
            yield pd.DataFrame({"rep": rep, "root": rep[root], "links": links})[links > 0]

    candidates = members.join(classes, "rep").select(*(c.split()[0] for c in columns.split(", ")))
    pruned = materialize(
        candidates.repartition("block").sortWithinPartitions("block").mapInPandas(prune, columns), "candidates"
    )
    asked = broadcast_written(pruned.select("rep"))
    texts = known.select(F.col("id").alias("rep"), "text").join(asked, "rep", "left_semi")
    verified = materialize(
        pruned.join(texts, "rep")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(verify, "rep long, root long, links long"),
        "verified",
    )
    joined = components(verified, "rep", "root").withColumnRenamed("node", "rep")
    links = verified.groupBy("rep").agg(F.sum("links").alias("links"))
    found = classes.select("digest", "rep", "copies").join(links, "rep", "left").join(joined, "rep", "left")
    key = F.coalesce("digest", F.col("id").cast("string").cast("binary")).alias("digest")
    linked = (
        sketched.select("id", key)
        .join(found, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("component", "rep", "id").alias("class_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    alone = source.where("id is null").select(
        F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    kept = F.coalesce(F.col(id_col) == F.col("class_id"), F.lit(True))
    return linked.union(alone).withColumn("kept", kept)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


assert BANDS * BAND_ROWS == HASHES
