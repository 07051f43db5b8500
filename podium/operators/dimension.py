"""Surrogate numbering of dimension members.

Numbering needs a total order over the distinct members. A window ordered
over the whole table would pull every member into one task, so the members
are instead sorted with a range-partitioned sort (spread over all tasks),
each row takes its position within its sorted partition, and the partitions'
offsets come from a table of one row per partition. The sorted members are
written to the shared folder before the offsets are taken, so a lost
executor cannot reshuffle rows between the two passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sizing import materialize


def number_in_order(df: DataFrame, order: Sequence[Column], id_col: str, cols: Sequence[str]) -> DataFrame:
    """Number the rows of ``df`` 1..n in ``order`` (which must be total) and keep ``cols``."""
    ordered = df.orderBy(*order).select(
        *cols,
        F.spark_partition_id().alias("__part"),
        # ids count up from partition_index << 33 in row order within each partition
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("__pos"),
    )
    ordered = materialize(ordered, "numbering")
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition of the sort: bounded by the partition count, not the data
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    numbered = ordered.join(F.broadcast(offsets), "__part")
    return numbered.select((F.col("__off") + F.col("__pos") + 1).cast("bigint").alias(id_col), *cols)


def number_by_first_seen(df: DataFrame, cols: Sequence[str], order: str, id_col: str) -> DataFrame:
    """Distinct ``cols``, numbered 1..n by the smallest ``order`` of each member.

    Members tied on ``order`` are numbered in key order (nulls last).
    """
    cols = list(cols)
    members = df.groupBy(*cols).agg(F.min(order).alias("__first"))
    total = [F.col("__first").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in cols]]
    return number_in_order(members, total, id_col, cols)


def number_by_key(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Distinct ``cols``, numbered 1..n in ascending key order (nulls last)."""
    cols = list(cols)
    members = df.select(*cols).distinct()
    return number_in_order(members, [F.col(c).asc_nulls_last() for c in cols], id_col, cols)
