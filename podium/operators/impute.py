"""Group-wise gap filling.

Each statistic is computed with ``groupBy(by).agg(stat)`` and joined back,
rather than a window over the group: the aggregate is combined map-side
before the shuffle (exact ``median`` keeps one count per distinct value), so
a group holding a third of all rows never lands whole in one task, and the
small statistics table is broadcast to the rows instead of shuffling them.
Rows whose group key is null find no statistics and stay unfilled; a group
without values yields a null statistic and fills nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sizing import sized_broadcast

STATISTICS = {
    "mean": F.avg,
    "median": F.median,
    "min": F.min,
    "max": F.max,
}


def _stat(name: str, c: str) -> Column:
    try:
        return STATISTICS[name](F.col(c))
    except KeyError:
        raise ValueError(f"unknown statistic {name!r}") from None


def group_statistics(df: DataFrame, stats: Mapping[str, str], by: Sequence[str]) -> DataFrame:
    """One row per ``by`` group with ``__fill_<col>`` holding each statistic."""
    return df.groupBy(*by).agg(*[_stat(s, c).alias(f"__fill_{c}") for c, s in stats.items()])


def impute(
    df: DataFrame,
    stats: Mapping[str, str],
    by: Sequence[str],
    flag: str | None = None,
) -> DataFrame:
    """Fill nulls of each column in ``stats`` with its group statistic over ``by``.

    ``stats`` maps column name to 'mean', 'median', 'min' or 'max'. Present
    values never change. With ``flag``, an extra boolean column tells, for the
    first column of ``stats``, whether this step filled it.
    """
    by = list(by)
    table = sized_broadcast(group_statistics(df, stats, by))
    joined = df.join(table, on=by, how="left")
    cols = []
    for c in df.columns:
        if c in stats:
            cols.append(F.coalesce(F.col(c), F.col(f"__fill_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    if flag:
        first = next(iter(stats))
        cols.append((F.col(first).isNull() & F.col(f"__fill_{first}").isNotNull()).alias(flag))
    return joined.select(*cols)


def impute_cascade(
    df: DataFrame,
    col: str,
    levels: Sequence[Sequence[str]],
    stat: str,
    flags: Sequence[str] | None = None,
) -> DataFrame:
    """Fill ``col`` level by level; each level sees the fills of the ones before.

    ``flags`` optionally names one boolean column per level marking the rows
    that level filled. Medians over nested levels (each level's keys within
    the previous level's) take the single-pass route of ``_median_cascade``.
    """
    levels = [list(by) for by in levels]
    nested = all(set(levels[i]) <= set(levels[i - 1]) for i in range(1, len(levels)))
    if stat == "median" and levels and nested:
        return _median_cascade(df, col, levels, flags)
    out = df
    for i, by in enumerate(levels):
        out = impute(out, {col: stat}, by, flag=flags[i] if flags else None)
    return out


def _median_cascade(
    df: DataFrame,
    col: str,
    levels: Sequence[Sequence[str]],
    flags: Sequence[str] | None,
) -> DataFrame:
    """Exact cascaded medians from one histogram of (first-level keys, value).

    The rows are reduced once, map-side, to value counts per first-level
    group; a null value's count is the group's number of gaps. Each level's
    median is a weighted ``percentile`` over the present values plus the
    fills of earlier levels (the fill value weighted by its gap count), which
    equals the median over the filled rows. The gaps table has one row per
    first-level group and is joined back to the rows once; keys match null
    to null there, and a group with a null key is never filled, as with a
    plain equi-join of statistics.
    """
    first = list(levels[0])
    # read once per level below; the cache is rebuilt from lineage if an executor is lost
    hist = df.groupBy(*first, col).agg(F.count(F.lit(1)).alias("__n")).persist()
    present = hist.filter(F.col(col).isNotNull()).select(
        *first, F.col(col).cast("double").alias("__v"), "__n"
    )
    gaps = hist.filter(F.col(col).isNull()).select(
        *first, F.col("__n"), F.lit(None).cast("double").alias("__fill"), F.lit(None).cast("int").alias("__level")
    )
    for i, by in enumerate(levels):
        by = list(by)
        fills = gaps.filter(F.col("__fill").isNotNull()).select(*first, F.col("__fill").alias("__v"), "__n")
        values = present.unionByName(fills)
        stats = values.groupBy(*by).agg(F.percentile("__v", 0.5, F.col("__n")).alias("__stat"))
        stats = stats.na.drop(subset=by).select(*[F.col(c).alias(f"__s_{c}") for c in by], "__stat")
        cond = [F.col(c) == F.col(f"__s_{c}") for c in by]
        # both sides are per-group tables read from shuffle output: AQE measures
        # them at run time and broadcasts only when they are small
        joined = gaps.join(stats, cond, "left")
        take = F.col("__fill").isNull() & F.col("__stat").isNotNull()
        gaps = joined.select(
            *first, "__n",
            F.when(take, F.col("__stat")).otherwise(F.col("__fill")).alias("__fill"),
            F.when(take, F.lit(i)).otherwise(F.col("__level")).alias("__level"),
        )
    table = sized_broadcast(gaps.filter(F.col("__fill").isNotNull()).select(
        *[F.col(c).alias(f"__g_{c}") for c in first], "__fill", "__level"
    ))
    cond = [F.col(c).eqNullSafe(F.col(f"__g_{c}")) for c in first]
    joined = df.join(table, cond, "left")
    gap = F.col(col).isNull()
    cols = [F.coalesce(F.col(col), F.col("__fill")).alias(c) if c == col else F.col(c) for c in df.columns]
    if flags:
        cols += [(gap & F.coalesce(F.col("__level") == F.lit(i), F.lit(False))).alias(name)
                 for i, name in enumerate(flags)]
    return joined.select(*cols)
