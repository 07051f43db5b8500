"""Exact distinct counts from stored summaries that can be merged.

A summary lists each member of a group once. The distinct members of any pool
of groups are counted from the summaries alone, where counts could not be
added up. Its size follows the number of members, however thinly a group's
members are spread over all numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summarise_members(df: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """(``keys``, member): which values of ``member`` occur per group; null is no member."""
    return df.where(F.col(member).isNotNull()).select(*keys, F.col(member).alias("member")).distinct()


def count_members(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(``by``, n_members): distinct members of every pool of summarised groups."""
    return summaries.groupBy(*by).agg(F.count_distinct("member").alias("n_members"))


def count_members_to_date(summaries: DataFrame, by: Sequence[str], time: str) -> DataFrame:
    """(``by``, ``time``, n_members, n_new, n_to_date) for every time that a pool has.

    ``n_new`` counts the members that the pool had at no earlier time, and
    ``n_to_date`` those up to and including this one.
    """
    by = [*by]
    times = summaries.groupBy(*by, "member").agg(F.collect_set(time).alias("times"))
    seen = times.select(*by, F.array_min("times").alias("first"), F.explode("times").alias(time))
    per_time = seen.groupBy(*by, time).agg(F.count("*").alias("n_members"), F.count_if(F.col(time) == F.col("first")).alias("n_new"))
    return per_time.withColumn("n_to_date", F.sum("n_new").over(Window.partitionBy(*by).orderBy(time)))
