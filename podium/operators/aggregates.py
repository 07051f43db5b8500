"""Counting, first-row selection, deduplication and profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_category(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    labels: Mapping[str, str],
) -> DataFrame:
    """One count column per category label, per group of ``keys``.

    ``labels`` maps a category value to its output column. Rows with a null
    key are ignored, as are rows of other categories; a group without any of
    the labels is absent and a missing label counts 0. One aggregation.
    """
    keys = list(keys)
    rows = df.na.drop(subset=keys).filter(F.col(category).isin(list(labels)))
    return rows.groupBy(*keys).agg(
        *[F.count(F.when(F.col(category) == F.lit(v), F.lit(1))).alias(out) for v, out in labels.items()]
    )


def first_per_key(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """Per key, ``value`` of the row that comes first in ``order`` (nulls last)."""
    ordering = F.struct(*[F.col(o) for o in order])
    ranked = df.filter(F.col(order[0]).isNotNull()) if order else df
    return ranked.groupBy(*keys).agg(F.min_by(F.col(value), ordering).alias(value))


def keep_first(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """Collapse rows equal in ``cols`` (nulls equal) to the one with the smallest ``order``.

    Only ``cols`` and ``order`` survive. Combined map-side, so a hot group of
    copies shrinks before the shuffle.
    """
    return df.groupBy(*cols).agg(F.min(order).alias(order))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, non-null count and row count."""
    dtypes = df.dtypes
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, (c, _) in enumerate(dtypes)],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, (c, t) in enumerate(dtypes)
    ]))
    return counts.select(rows.alias("r"), F.col("__rows").alias("row_count")).select(
        "r.column_name", "r.data_type", "r.non_null", "row_count"
    )


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the count of nulls in each of ``cols``."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])


def unmatched_keys(df: DataFrame, key: str, col: str, out: str = "entries") -> DataFrame:
    """Per non-null ``key``, the count of rows whose ``col`` is still null."""
    return (
        df.filter(F.col(key).isNotNull() & F.col(col).isNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(out))
    )
