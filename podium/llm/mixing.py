"""Sampling of documents so that source, language and topic shares meet given targets.

Tokens are summed per combination of the dimensions. Iterative proportional
fitting scales these cells to each target in turn until all hold, with no cell
above what the corpus has, so every document can be drawn at most once. A
document is drawn with the probability of its cell.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_written, materialize

#: Cells that are fitted in memory; more are fitted as a table.
MAX_CELLS = 200_000
ROUNDS = 500
SETTLED = 1e-9


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], total: float) -> np.ndarray:
    """Per cell the share to draw: at most 1, with each dimension's drawn tokens at its target shares of ``total``.

    ``members[d]`` numbers each cell's value in dimension d and ``targets[d]``
    has the shares by that number. Where a target asks for more than a value
    has, all of it is drawn and the other values keep their targets.
    """
    share = np.full(len(tokens), total / max(tokens.sum(), 1.0))
    for _ in range(ROUNDS):
        before = share.copy()
        for value, target in zip(members, targets):
            now = np.bincount(value, share * tokens, len(target))
            scale = np.divide(target * total, now, out=np.zeros(len(target)), where=now > 0)
            share = np.minimum(1.0, share * scale[value])
        if np.abs(share - before).max(initial=0) < SETTLED:
            break
    return share


def rake_table(cells: DataFrame, names: Sequence[str], aims: Sequence[DataFrame], total: float) -> DataFrame:
    """``cells`` with the column share, fitted as ``rake`` does, by a grouped sum and a join per dimension and round.

    ``aims[d]`` has the target share ``aim`` of each value of ``names[d]``. Every
    round is written, so a lost executor repeats no earlier one.
    """
    volume = cells.agg(F.sum("tokens")).first()[0] or 1.0
    fitted = cells.withColumn("share", F.lit(total / max(volume, 1.0)))
    for _ in range(ROUNDS):
        fitted = fitted.withColumn("before", F.col("share"))
        for name, aim in zip(names, aims):
            now = fitted.groupBy(name).agg(F.sum(F.col("share") * F.col("tokens")).alias("now"))
            scale = F.when(F.col("now") > 0, F.col("aim") * total / F.col("now")).otherwise(0.0)
            scales = materialize(now.join(aim, name).select(name, scale.alias("scale")), "scales")
            fitted = fitted.join(broadcast_written(scales), name).withColumn("share", F.least(F.lit(1.0), F.col("share") * F.col("scale"))).drop("scale")
        fitted = materialize(fitted, "cells")
        if fitted.agg(F.max(F.abs(F.col("share") - F.col("before")))).first()[0] < SETTLED:
            break
    return fitted.drop("before")


def mix(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    targets: Mapping[str, Mapping[str, float]] | None = None,
    flatten: float = 0.7,
    volume: float = 0.5,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with mix_tokens, mix_probability and mix_drawn.

    ``dimensions`` names the marginals and gives each one's value as a column
    expression; null is a value of its own. ``targets`` gives wanted shares of
    the tokens; a dimension without one aims at its present shares raised to
    ``flatten``, which lifts small sources. ``volume`` is the wanted part of all
    tokens. Tokens are the words of the text, and at least one. The draw is a
    hash of id and text, so a rerun draws the same rows and copies of a row
    share its fate. An empty table stays empty.
    """
    names = [f"_mix{k}" for k in range(len(dimensions))]
    words = F.greatest(F.lit(1), F.size(F.split(F.trim(F.coalesce(text_col, F.lit(""))), r"\s+"))).cast("long")
    rows = docs.withColumns(
        {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, dimensions.values())} | {"mix_tokens": words}
    )
    cells = materialize(rows.groupBy(*names).agg(F.sum("mix_tokens").cast("double").alias("tokens")), "cells")
    fit = _fit_in_memory if cells.count() <= MAX_CELLS else _fit_as_table
    wanted = [(targets or {}).get(dimension) for dimension in dimensions]
    table = fit(cells, names, wanted, flatten, volume)
    chance = F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(2**52)) / 2.0**52
    return (
        rows.join(table, names)
        .withColumn("mix_drawn", chance < F.col("mix_probability"))
        .drop(*names)
    )


def _fit_in_memory(
    cells: DataFrame, names: Sequence[str], wanted: Sequence[Mapping[str, float] | None], flatten: float, volume: float
) -> DataFrame:
    local = cells.toPandas()
    tokens = local["tokens"].to_numpy(float)
    members, shares = [], []
    for name, own in zip(names, wanted):
        values, member = np.unique(local[name].to_numpy(str), return_inverse=True)
        now = np.bincount(member, tokens, len(values))
        aim = now**flatten if own is None else np.array([own.get(v, 0.0) for v in values])
        members.append(member)
        shares.append(aim / max(aim.sum(), 1e-300))
    local["mix_probability"] = rake(tokens, members, shares, volume * tokens.sum())
    schema = ", ".join(f"{name} string" for name in names) + ", mix_probability double"
    return F.broadcast(cells.sparkSession.createDataFrame(local[[*names, "mix_probability"]].values.tolist(), schema))


def _fit_as_table(
    cells: DataFrame, names: Sequence[str], wanted: Sequence[Mapping[str, float] | None], flatten: float, volume: float
) -> DataFrame:
    aims = []
    for name, own in zip(names, wanted):
        aim = F.pow(F.sum("tokens"), F.lit(flatten))
        values = cells.groupBy(name).agg(aim.alias("aim"))
        if own is not None:
            given = cells.sparkSession.createDataFrame([*own.items()], f"{name} string, given double")
            values = values.join(given, name, "left").select(name, F.coalesce("given", F.lit(0.0)).alias("aim"))
        values = materialize(values, "aims")
        whole = values.agg(F.sum("aim")).first()[0] or 1e-300
        aims.append(values.withColumn("aim", F.col("aim") / whole))
    total = volume * cells.agg(F.sum("tokens")).first()[0]
    return rake_table(cells, names, aims, total).select(*names, F.col("share").alias("mix_probability"))


def text_form(text: Column) -> Column:
    """A topic for corpora without one: the form that a text's first lines and marks give it."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / size
    return (
        F.when(share(r"[^|]+") > 0.01, "table")
        .when(share(r"[^\p{Lu}]+") > 0.4, "capitals")
        .when(share(r"[\p{L}\s]+") > 0.15, "marked")
        .when(size < 600, "note")
        .otherwise("prose")
    )
