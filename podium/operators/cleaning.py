"""Row filters, overrides and constant fills."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, keys: Iterable[str], empty_is_null: bool = False) -> DataFrame:
    """Drop rows whose key columns are null (or, optionally, the empty string)."""
    keys = list(keys)
    out = df.na.drop(subset=keys)
    if empty_is_null:
        for k in keys:
            out = out.filter(F.col(k) != F.lit(""))
    return out


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; rows with a null ``col`` stay."""
    return df.filter(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def override(df: DataFrame, key: str, target: str, mapping: Mapping[str, str]) -> DataFrame:
    """Set ``target`` to ``mapping[key]`` wherever ``key`` is in the mapping."""
    expr = F.col(target)
    for k, v in mapping.items():
        expr = F.when(F.col(key) == F.lit(k), F.lit(v)).otherwise(expr)
    return df.withColumn(target, expr)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns by constants."""
    return df.na.fill(dict(values))
