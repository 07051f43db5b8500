"""Materialization of reused tables and size-checked broadcasting.

``materialize`` writes a table that several builders read to the shared
folder as Parquet and reads it back: lineage is cut, an executor lost later
costs no recomputation of the upstream stages, and the optimizer sees the
real file sizes.

``sized_broadcast`` ships a lookup side to every executor only after
counting it: what each executor receives is bounded by a measured row count,
not by an estimate. Beyond the bound the side is joined with a regular
shuffle join (and AQE may still re-plan it at run time).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_path, work_folder

# Largest lookup, in rows, that is shipped to every executor.
MAX_BROADCAST_ROWS = 1_000_000

_counter = itertools.count()


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = join_path(work_folder(spark, "materialized"), f"{name}-{next(_counter)}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def save_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in a fresh folder under the shared folder; read it back."""
    path = join_path(work_folder(df.sparkSession, "tables"), name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def broadcast_written(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast when its files hold at most ``max_rows`` rows.

    Beyond that a join with it shuffles both sides, and as both are then plain
    shuffles, adaptive execution can split a partition that one key fills.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` (kept in the block cache); mark it for broadcast when it has at most ``max_rows`` rows.

    A side over the bound is released from the cache and returned unmarked,
    so the join falls back to a shuffle join.
    """
    kept = df.persist()
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df
