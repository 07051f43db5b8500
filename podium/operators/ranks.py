"""Ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sizing import materialize


def average_ranks(df: DataFrame, by: Sequence[str], value: str, rank: str = "rank") -> DataFrame:
    """(``by``, ``value``, ``rank``): every distinct value with its rank from 1; equal values share their mean rank.

    Values are sorted over all tasks. Each task counts within its stretch of
    the order, and a row per group and task tells how many rows come before, so
    no task holds a whole group. Null values have no rank; ``by`` holds no nulls.
    """
    by = [*by]
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("__n"))
    ordered = materialize(counts.orderBy(*by, value).withColumn("__part", F.spark_partition_id()), "ordered")
    sizes = ordered.groupBy(*by, "__part").agg(F.sum("__n").alias("__size"))
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*by, "__part", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    up_to = F.sum("__n").over(Window.partitionBy(*by, "__part").orderBy(value))
    ranked = ordered.withColumn("__up_to", up_to).join(before, [*by, "__part"])
    return ranked.select(*by, value, (F.col("__before") + F.col("__up_to") - (F.col("__n") - 1) / 2).alias(rank))
