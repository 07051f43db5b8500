"""Pearson correlation of many (measure, indicator) pairs in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pearson(df: DataFrame, measures: Sequence[str], indicators: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per (by..., measure, indicator): n pairs and Pearson r.

    n counts rows where the indicator is present (measures are never null);
    r is null when n is below 2 or either side is constant over the pairs.
    The rows are unpivoted into (measure, indicator, y, x) and reduced with
    the co-moment aggregates, combined map-side.
    """
    by = list(by)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(i).alias("indicator"),
                 F.col(m).cast("double").alias("y"), F.col(i).cast("double").alias("x"))
        for m in measures for i in indicators
    ]))
    long = df.select(*by, pairs.alias("p")).select(*by, "p.*")
    return correlate(long, [*by, "measure", "indicator"], "y", "x")


def correlate(df: DataFrame, by: Sequence[str], y: str, x: str, least_variance: float = 0.0) -> DataFrame:
    """(``by``, n, r): rows with ``x`` and their Pearson correlation with ``y``, which is never null.

    r is null below two rows, or when a side's variance is at most ``least_variance``.
    """
    agg = df.groupBy(*by).agg(
        F.count(x).alias("n"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
    )
    varied = lambda c: F.col(c) > least_variance * F.col("n")
    r = F.when((F.col("n") >= 2) & varied("sxx") & varied("syy"), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return agg.select(*by, F.col("n").cast("bigint").alias("n"), r.alias("r"))
