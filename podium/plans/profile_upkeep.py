"""A stored profile of landed lines that is updated as more arrive.

The profile keeps sketches that can be merged: of distinct values, of
quantiles and of frequent values. A batch is sketched on its own and merged
into the stored ones, so earlier lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import TableStore

#: Base-2 logarithm of a distinct-value sketch's slots: an error of about 0.6%.
DISTINCT_SLOTS = 15
#: Size of a quantile sketch: an error in rank of about 0.3%.
QUANTILE_SIZE = 1000
#: Tracked frequent values: an error in count of about 0.02% of all values.
TRACKED_VALUES = 10_000
#: Values with a larger share than this are reported as frequent.
FREQUENT_SHARE = 0.0075
#: Sketches are merged in so many tasks before the last one.
MERGERS = 64


class ProfileKeeper:
    """The stored profile of a table whose lines land in ascending order of ``order``."""

    def __init__(self, store: TableStore, schema: T.StructType, order: str) -> None:
        self.store = store
        self.order = order
        self.fields = [*enumerate(schema.fields)]

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch into the stored profile. Lines up to the last merged one are skipped, so a rerun changes nothing."""
        last = self.store.current("profile")
        if last is not None:
            seen = self.store.read("profile").select("high").first()[0]
            batch = batch.where(F.col(self.order) > F.lit(seen))
        if batch.isEmpty():
            return
        new = self._merged(batch.groupBy(F.spark_partition_id() % MERGERS).agg(*self._sketches()))
        if last is not None:
            new = self._merged(new.unionByName(self.store.read("profile")))
        self.store.write("profile", new)

    def profile(self) -> DataFrame:
        """One row per column: lines, values, distinct values, quartiles of numbers and frequent texts."""
        rows = [self._report(k, field) for k, field in self.fields]
        return self.store.read("profile").select(F.inline(F.array(*rows)))

    def _sketches(self) -> list[Column]:
        out = [F.count("*").alias("lines"), F.max(self.order).alias("high")]
        for k, field in self.fields:
            value = F.col(f"`{field.name}`")
            out += [
                F.count(value).alias(f"values_{k}"),
                F.hll_sketch_agg(value.cast("string"), DISTINCT_SLOTS).alias(f"distinct_{k}"),
            ]
            if _is_text(field):
                out.append(F.expr(f"approx_top_k_accumulate(`{field.name}`, {TRACKED_VALUES})").alias(f"frequent_{k}"))
            else:
                number = value.cast("double")
                out.append(F.kll_sketch_agg_double(F.when(~F.isnan(number), number), QUANTILE_SIZE).alias(f"quantiles_{k}"))
        return out

    def _merged(self, sketches: DataFrame) -> DataFrame:
        out = [F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.max("high").alias("high")]
        for k, field in self.fields:
            out += [
                F.coalesce(F.sum(f"values_{k}"), F.lit(0)).alias(f"values_{k}"),
                F.hll_union_agg(f"distinct_{k}").alias(f"distinct_{k}"),
            ]
            if _is_text(field):
                out.append(F.expr(f"approx_top_k_combine(frequent_{k}, {TRACKED_VALUES})").alias(f"frequent_{k}"))
            else:
                out.append(F.kll_merge_agg_double(f"quantiles_{k}", QUANTILE_SIZE).alias(f"quantiles_{k}"))
        return sketches.agg(*out)

    def _report(self, k: int, field: T.StructField) -> Column:
        values = F.col(f"values_{k}")
        quartile = lambda p: F.when(F.kll_sketch_get_n_double(f"quantiles_{k}") > 0, F.kll_sketch_get_quantile_double(f"quantiles_{k}", F.lit(p)))
        quartiles, frequent = [F.lit(None).cast("double")] * 3, F.lit(None)
        if _is_text(field):
            most = F.expr(f"approx_top_k_estimate(frequent_{k}, {int(2 / FREQUENT_SHARE)})")
            counted = F.transform(most, lambda x: F.struct(x["item"].alias("value"), x["count"].alias("count")))
            frequent = F.filter(counted, lambda x: x["value"].isNotNull() & (x["count"] > values * FREQUENT_SHARE))
        else:
            quartiles = [quartile(p) for p in (0.25, 0.5, 0.75)]
        return F.struct(
            F.lit(field.name).alias("column_name"), F.col("lines").alias("row_count"), values.alias("non_null"),
            F.hll_sketch_estimate(f"distinct_{k}").alias("distinct_values"),
            *[q.alias(name) for q, name in zip(quartiles, ("q1", "median", "q3"))],
            frequent.cast("array<struct<value: string, count: bigint>>").alias("frequent"),
        )


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)
