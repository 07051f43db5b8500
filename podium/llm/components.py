"""Connected components of a link table, by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Every round takes the smallest label among a node's neighbours and then
    follows that label one step on, so the rounds grow with the logarithm of
    the longest chain. Labels are written to the shared folder each round;
    neither links nor labels pass through the driver. Links with a null end
    are ignored, repeated ones count once, and an empty table gives none.
    """
    ends = links.select(F.col(left).alias("node"), F.col(right).alias("other")).where("node <> other")
    edges = materialize(ends.union(ends.select("other", "node")).distinct(), "links")
    labels = materialize(
        edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels"
    )
    while True:
        near = (
            edges.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("target")
        )
        onward = labels.select(F.col("node").alias("target"), F.col("component").alias("onward"))
        moved = materialize(
            lower.join(onward, "target").select("node", "before", F.least("target", "onward").alias("component")),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
