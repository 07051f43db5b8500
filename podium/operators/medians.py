"""Exact medians of groups too large for one task.

A median is found by repeated counting. Each pass counts a group's values per
stretch of their range and goes on with the one stretch that holds the
middle. When few values are left there, they are sorted. No task ever holds
more of a group than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sizing import broadcast_written, materialize

STRETCHES = 1000
SORTED_VALUES = 10_000


def group_medians(df: DataFrame, by: Sequence[str], col: str, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """(``by``, median) for every group without a null key that has values; equals ``median``.

    Null and NaN values are left out. An even number of values has the mean of the
    middle two as its median. Every pass reads ``df`` once; three are usual.
    """
    by = [*by]
    value = F.col(col).cast("double")
    rows = df.na.drop(subset=by).select(*by, value.alias("v")).where("v is not null and not isnan(v)")
    spans = rows.groupBy(*by).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    # one row for each middle value to find: its place among the n values from low to high
    middles = F.explode(F.array_distinct(F.array(F.expr("(n - 1) div 2"), F.expr("n div 2"))))
    sought = materialize(spans.select(*by, middles.alias("middle"), "n", "low", "high").withColumn("place", F.col("middle")), "medians")
    key = [*by, "middle"]
    is_open = (F.col("low") < F.col("high")) & (F.col("n") > sorted_values)
    while not sought.where(is_open).isEmpty():
        # a range too wide for a double is measured in halves
        unit = F.when(F.col("high") - F.col("low") < float("inf"), 1.0).otherwise(0.5)
        part = (F.col("v") * unit - F.col("low") * unit) / (F.col("high") * unit - F.col("low") * unit)
        stretch = F.least(F.floor(part * STRETCHES), F.lit(STRETCHES - 1)).alias("stretch")
        counts = (
            _within(rows, sought.where(is_open), by)
            .groupBy(*key, "place", stretch)
            .agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        )
        before = F.sum("n").over(Window.partitionBy(*key).orderBy("stretch")) - F.col("n")
        narrowed = counts.withColumn("place", F.col("place") - before).where("place >= 0 and place < n").drop("stretch")
        sought = materialize(narrowed.unionByName(sought.where(~is_open)), "medians")
    few = F.col("low") < F.col("high")
    found = (
        _within(rows, sought.where(few), by).groupBy(*key, "place").agg(F.sort_array(F.collect_list("v")).alias("values"))
        .select(*by, F.get("values", F.col("place").cast("int")).alias("v"))
    )
    return found.unionByName(sought.where(~few).select(*by, F.col("low").alias("v"))).groupBy(*by).agg(
        (F.sum(F.col("v") / F.lit(2)) * 2 / F.count("*")).alias("median")
    )


def _within(rows: DataFrame, sought: DataFrame, by: list[str]) -> DataFrame:
    """The values between the bounds of what is sought in their group."""
    bounds = broadcast_written(materialize(sought.drop("n"), "bounds"))
    return rows.join(bounds, by).where("v between low and high")
