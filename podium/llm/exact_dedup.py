"""Exact copies of texts by progressive refinement, with DataFrame functions only.

Texts can only be equal when they have the same length, then the same hash of
their first characters; one aggregation counts both. Only the texts of groups
that still hold several rows get a hash of their full content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_written, materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HEAD_CHARS = 256


def without_space(text: Column) -> Column:
    """The text without ASCII white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``carry``, keep_id, group_size, kept.

    Texts are equal when they are identical without ASCII white space. Of equal
    texts the longest original stays (in code points), then the smallest id.
    Null texts count as empty, and all empty texts are copies of each other. Rows
    that repeat an id with an equal text all carry that id's mark. A null id
    stays only where its whole group has none. Columns not named are dropped.
    """
    text = without_space(F.col(text_col))
    size, head = F.length(text), F.xxhash64(F.substring(text, 1, HEAD_CHARS))
    # written first, so that its size is known: while it is small, no text is shuffled to meet it
    open_groups = materialize(
        docs.select(size.alias("_size"), head.alias("_head"))
        .groupBy("_size", "_head")
        .agg(F.count("*").alias("_n"))
        .where("_n > 1")
        .select("_size", "_head", F.lit(True).alias("_open")),
        "open-groups",
    )
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.struct(F.lit(0), *carry).alias("_carried"),
        F.length(F.coalesce(text_col, F.lit(""))).alias("_points"),
        F.col(text_col).alias("_text"),
        size.alias("_size"),
        head.alias("_head"),
    )
    # null for a text that has no other of its length and beginning
    key = F.when(F.col("_open"), F.sha2(without_space(F.col("_text")), 256)).alias("_key")
    hashed = materialize(
        rows.join(broadcast_written(open_groups), ["_size", "_head"], "left").select("_id", "_carried", "_points", key),
        "hashed",
    )
    best = F.min(F.struct(-F.col("_points"), F.col("_id").isNull(), F.col("_id").alias("id")))
    groups = materialize(
        hashed.where("_key is not null").groupBy("_key").agg(best.alias("_best"), F.count("*").alias("_n")).where("_n > 1"),
        "groups",
    )
    alone = F.col("_n").isNull()
    keep_id = F.when(alone, F.col("_id")).otherwise(F.col("_best.id"))
    return hashed.join(broadcast_written(groups), "_key", "left").select(
        F.col("_id").alias(id_col),
        *(F.col("_carried")[c].alias(c) for c in carry),
        keep_id.alias("keep_id"),
        F.coalesce("_n", F.lit(1).cast("long")).alias("group_size"),
        F.col("_id").eqNullSafe(keep_id).alias("kept"),
    )
