"""A quality score for texts, learned from labelled rows.

Each text becomes a few statistics. Random Fourier features approximate a
Gaussian kernel over them; every partition sums its part of the normal
equations, and their sum gives ridge weights. Isotonic regression on labelled
rows that the weights have not seen turns the raw value into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize

FEATURES = 300
WIDTH = 0.35
RIDGE = 1e-3
BINS = 500
_GROUPS = ("upper", "lower", "digit", "space", "line", "bar", "stop", "mark", "other")


def _byte_groups() -> np.ndarray:
    group = np.full(256, _GROUPS.index("mark"))
    for b in range(256):
        c = chr(b)
        if b >= 128:
            group[b] = _GROUPS.index("other")
        elif c.isalpha():
            group[b] = _GROUPS.index("upper" if c.isupper() else "lower")
        elif c.isdigit():
            group[b] = _GROUPS.index("digit")
        elif c in " \n|":
            group[b] = _GROUPS.index({" ": "space", "\n": "line", "|": "bar"}[c])
        elif c in ".,;:'\"?-()":
            group[b] = _GROUPS.index("stop")
    return group


_GROUP = _byte_groups()


def text_statistics(text: str | None) -> list[float]:
    """Shares of kinds of characters, sizes, and how much words and lines repeat; all zero for an empty text."""
    if not text:
        return [0.0] * (len(_GROUPS) + 6)
    raw = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(_GROUP[raw], minlength=len(_GROUPS)) / len(raw)
    words, lines = text.split(), text.split("\n")
    most = Counter(words).most_common(1)
    return [
        *np.sqrt(shares),
        np.log1p(len(raw)) / 10,
        len(raw) / max(len(words), 1) / 20,
        len({*words}) / max(len(words), 1),
        (most[0][1] if most else 0) / max(len(words), 1),
        len({*lines}) / len(lines),
        np.log1p(len(raw) / len(lines)) / 10,
    ]


def score_quality(
    docs: DataFrame, labels: DataFrame, learn: Column, calibrate: Column,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 5,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and score, from 0 to 1, higher where label 1 is likelier.

    ``learn`` and ``calibrate`` pick the labelled rows that fit the weights and
    the probabilities; other labels are never read. Only the text enters a
    score. Null labels are ignored, repeated ones count once with their
    highest value, and without usable labels every score is 0.5. Null texts
    count as empty. Ids pass through, null and repeated ones too.
    """

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"id": f["id"], "stats": [text_statistics(t) for t in f["text"]]})

    stats = materialize(
        docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
            measure, "id string, stats array<double>"
        ),
        "statistics",
    )
    chosen = labels.where(learn | calibrate).where(F.col(label_col).isNotNull())
    known = materialize(
        chosen.groupBy(F.col(id_col).cast("string").alias("id"))
        .agg(F.max(label_col).cast("double").alias("label"), F.max(learn).alias("learn"))
        .join(stats, "id"),
        "labelled",
    )
    weights = _fit(known.where("learn"), seed)
    if weights is None:
        result = stats.withColumn("score", F.lit(0.5))
    else:
        raw = lambda f: _project(np.stack(f["stats"].to_numpy()), seed) @ weights

        def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                if len(f):
                    yield f[["label"]].assign(raw=raw(f))

        held = known.where("not learn")
        held = known if held.isEmpty() else held
        bins = (
            held.mapInPandas(predict, "label double, raw double")
            .groupBy((F.round(F.col("raw") * BINS) / BINS).alias("raw"))
            .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
        )
        model = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(bins)
        at, value = np.array(model.boundaries.toArray()), np.array(model.predictions.toArray())

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                if len(f):
                    x = raw(f)
                    # a trace of the raw value keeps the order within a flat step
                    yield f[["id"]].assign(score=0.998 * np.interp(x, at, value) + 0.002 / (1 + np.exp(-4 * (x - 0.5))))

        result = stats.mapInPandas(score, "id string, score double")
    return result.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "score")


def _project(stats: np.ndarray, seed: int) -> np.ndarray:
    random = np.random.RandomState(seed)
    directions = random.normal(size=(stats.shape[1], FEATURES)) / WIDTH
    waves = np.cos(stats @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.c_[waves, np.ones(len(stats))]


def _fit(known: DataFrame, seed: int) -> np.ndarray | None:
    """Ridge weights from the summed normal equations; None without rows."""

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for f in frames:
            if len(f):
                z = _project(np.stack(f["stats"].to_numpy()), seed)
                total += z.T @ np.c_[z, f["label"]]
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    parts = known.mapInPandas(sums, "row int, sums array<double>").select("row", F.posexplode("sums").alias("col", "x"))
    cells = parts.groupBy("row", "col").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    total[cells["row"], cells["col"]] = cells["x"]
    rows = total[-1, -2]
    if not rows:
        return None
    return np.linalg.solve(total[:, :-1] + RIDGE * rows / FEATURES * np.eye(FEATURES + 1), total[:, -1])
