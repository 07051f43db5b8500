"""Equi-joins of the warehouse: widening, backfilling, enrichment and key lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sizing import sized_broadcast


def widen(
    long: DataFrame,
    keys: Sequence[str],
    name: str,
    value: str,
    names: Mapping[str, str],
    unique: bool = True,
) -> DataFrame:
    """Turn (keys, name, value) rows into one column per entry of ``names``.

    ``names`` maps each value of ``name`` to its output column, in output
    order; a name with no rows gives an all-null column. A key that occurs
    once in any series yields a row. With ``unique``, a key occurring twice
    within one series raises an error instead of picking a value.

    This is one grouped aggregation (a pivot with explicit values), not a
    chain of outer joins: one shuffle, combined map-side.
    """
    keys = list(keys)
    aggs = []
    for series, out in names.items():
        hit = F.col(name) == F.lit(series)
        val = F.max(F.when(hit, F.col(value)))
        if unique:
            cnt = F.count(F.when(hit, F.lit(1)))
            val = F.when(
                cnt > 1,
                F.raise_error(F.lit(f"repeated key within series {series}")),
            ).otherwise(val)
        aggs.append(val.cast("double").alias(out))
    return long.groupBy(*keys).agg(*aggs)


def backfill(df: DataFrame, lookup: DataFrame, key: str, col: str) -> DataFrame:
    """Fill nulls of ``col`` from ``lookup`` (one row per ``key``); present values stay."""
    side = sized_broadcast(lookup.select(F.col(key), F.col(col).alias("__backfill")))
    return (
        df.join(side, on=key, how="left")
        .withColumn(col, F.coalesce(F.col(col), F.col("__backfill")))
        .select(*df.columns)
    )


def enrich(df: DataFrame, lookup: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Add ``cols`` of ``lookup`` to every row by exact ``key``; unmatched rows keep nulls.

    A key with several lookup rows yields one row per match.
    """
    side = sized_broadcast(lookup.select(key, *cols))
    return df.join(side, on=key, how="left").select(*df.columns, *cols)


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    id_col: str,
    out_col: str | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Attach the dimension's surrogate ``id_col`` by natural key; a miss gives null.

    ``on`` lists shared column names or maps fact columns to dimension
    columns. Keys match null to null when ``null_safe``. The dimension side is
    broadcast after a size check.
    """
    pairs = list(on.items()) if isinstance(on, Mapping) else [(c, c) for c in on]
    out_col = out_col or id_col
    side = dim.select(
        *[F.col(r).alias(f"__lk{i}") for i, (_, r) in enumerate(pairs)],
        F.col(id_col).alias("__id"),
    )
    side = sized_broadcast(side)
    conds = [
        (F.col(l).eqNullSafe(F.col(f"__lk{i}")) if null_safe else F.col(l) == F.col(f"__lk{i}"))
        for i, (l, _) in enumerate(pairs)
    ]
    joined = fact.join(side, on=conds, how="left")
    return joined.select(*fact.columns, F.col("__id").alias(out_col))


def restrict_to_domains(df: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose value in each of ``cols`` occurs in ``other``; tests are independent."""
    out = df
    for c in cols:
        out = out.join(other.select(c).distinct(), on=c, how="left_semi")
    return out.select(*df.columns)


def attach(df: DataFrame, panel: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left-join ``cols`` of ``panel`` on exact ``keys``; rows of ``df`` always stay."""
    return df.join(panel.select(*keys, *cols), on=list(keys), how="left").select(*df.columns, *cols)
