"""Whether an indicator matters for sporting results.

Three answers stand beside the plain correlation: the correlation of ranks,
which no outlier or skewed scale drives; an interval that tells how much the
correlation depends on which countries there are; and what is left within
countries once lasting differences between them and common trends are removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranks import average_ranks
from ..operators.sizing import materialize
from ..operators.stats import correlate

PAIR = ["measure", "indicator"]
#: Variance of standardised values below which nothing but rounding is left.
ROUNDING = 1e-20


def evidence(cases: DataFrame, redraws: int = 1000, seed: int = 20) -> DataFrame:
    """(measure, indicator, n, rank_r, r_low, r_high, within_r) per pair.

    ``cases`` has measure, indicator, unit (such as a country), time, y and x;
    those without x are left out. ``r_low`` and ``r_high`` enclose 95% of the
    correlations over redraws of whole units. Draws come from a hash, so runs
    agree. A correlation is null below two cases or where a side is constant.
    """
    all_pairs = cases.select(*PAIR).distinct()
    cases = _standardised(cases.where("x is not null"))
    counts = cases.groupBy(*PAIR).agg(F.count("*").alias("n"))
    ranks = rank_correlation(cases)
    spread = resampled_interval(cases, redraws, seed)
    within = within_correlation(cases)
    rows = all_pairs.join(counts, PAIR, "left").join(ranks, PAIR, "left").join(spread, PAIR, "left").join(within, PAIR, "left")
    known = lambda c: F.when(F.col("rank_r").isNotNull(), F.col(c)).alias(c)
    return rows.select(*PAIR, F.coalesce("n", F.lit(0).cast("long")).alias("n"), "rank_r", known("r_low"), known("r_high"), "within_r")


def _standardised(cases: DataFrame) -> DataFrame:
    """Both sides with mean 0 and deviation 1 per pair, so that neither unit nor size of the values matters."""
    stats = cases.groupBy(*PAIR).agg(
        *[f(c).alias(f"{name}_{c}") for c in "yx" for name, f in (("mean", F.avg), ("spread", F.stddev_pop))],
    )
    scaled = lambda c: F.coalesce(F.try_divide(F.col(c) - F.col(f"mean_{c}"), F.col(f"spread_{c}")), F.lit(0.0)).alias(c)
    return materialize(cases.join(stats, PAIR).select(*PAIR, "unit", "time", scaled("y"), scaled("x")), "cases")


def rank_correlation(cases: DataFrame) -> DataFrame:
    """Pearson correlation of both sides' ranks per pair, equal values sharing their mean rank."""
    ranked = cases.join(average_ranks(cases, PAIR, "y", "rank_y"), [*PAIR, "y"]).join(
        average_ranks(cases, PAIR, "x", "rank_x"), [*PAIR, "x"]
    )
    return correlate(ranked, PAIR, "rank_y", "rank_x").select(*PAIR, F.col("r").alias("rank_r"))


def resampled_interval(cases: DataFrame, redraws: int, seed: int) -> DataFrame:
    """2.5% and 97.5% quantiles of the correlation over redraws of as many units as there are, with replacement.

    A redraw only adds up its units' moments, so its cost follows the number of
    units, not that of cases.
    """
    sums = {"s": F.count("*"), "sx": F.sum("x"), "sy": F.sum("y"), "sxx": F.sum(F.col("x") * F.col("x")),
            "syy": F.sum(F.col("y") * F.col("y")), "sxy": F.sum(F.col("x") * F.col("y"))}
    ends = {"low_x": F.min("x"), "high_x": F.max("x"), "low_y": F.min("y"), "high_y": F.max("y")}
    units = cases.groupBy(*PAIR, "unit").agg(*[f.alias(name) for name, f in (sums | ends).items()])
    number = F.row_number().over(Window.partitionBy(*PAIR).orderBy("unit")) - 1
    units = materialize(units.withColumn("number", number), "units")

    rounds = units.groupBy(*PAIR).agg(F.count("*").alias("k")).select(*PAIR, "k", F.explode(F.sequence(F.lit(1), F.lit(redraws))).alias("round"))
    draws = rounds.repartition(*PAIR, "round").withColumn("draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("k"))))
    drawn = draws.withColumn("number", F.pmod(F.xxhash64(F.lit(seed), "round", "draw"), F.col("k")).cast("int"))
    times = drawn.groupBy(*PAIR, "round", "number").agg(F.count("*").alias("times"))
    total = times.join(units, [*PAIR, "number"]).groupBy(*PAIR, "round").agg(
        *[F.sum(F.col("times") * F.col(name)).alias(name) for name in sums],
        (F.max("high_x") > F.min("low_x")).alias("varied_x"), (F.max("high_y") > F.min("low_y")).alias("varied_y"),
    )
    moment = lambda a, b, ab: F.col(ab) / F.col("s") - F.col(a) * F.col(b) / (F.col("s") * F.col("s"))
    r = moment("sx", "sy", "sxy") / F.sqrt(moment("sx", "sx", "sxx") * moment("sy", "sy", "syy"))
    found = total.where("varied_x and varied_y").groupBy(*PAIR).agg(F.percentile(r, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    return found.select(*PAIR, F.col("ends")[0].alias("r_low"), F.col("ends")[1].alias("r_high"))


def within_correlation(cases: DataFrame) -> DataFrame:
    """Correlation of what a constant per unit plus one per time, fitted by least squares, leaves of both sides.

    Units are removed by their means. What remains is fitted to the times,
    whose equations are summed up here: their size is the number of times.
    """
    own = Window.partitionBy(*PAIR, "unit")
    centred = cases.select(
        *PAIR, "unit", "time", *[(F.col(c) - F.avg(c).over(own)).alias(c) for c in "yx"], F.count("*").over(own).alias("size")
    )
    centred = materialize(centred, "centred")
    cells = centred.groupBy(*PAIR, "unit", "time", "size").agg(F.count("*").alias("n"))
    other = cells.select(*PAIR, "unit", F.col("time").alias("other"), F.col("n").alias("m"))
    # at most a row for each two times of a unit
    shared = cells.join(other, [*PAIR, "unit"]).groupBy(*PAIR, "time", "other").agg(
        F.sum(F.when(F.col("time") == F.col("other"), F.col("n")).otherwise(0) - F.col("n") * F.col("m") / F.col("size")).alias("a")
    ).toPandas()
    sums = centred.groupBy(*PAIR, "time").agg(F.sum("y").alias("y"), F.sum("x").alias("x")).toPandas()
    effects = []
    for pair, rows in sums.groupby(PAIR):
        times = sorted(rows["time"])
        equations = shared[(shared[PAIR] == list(pair)).all(axis=1)].pivot(index="time", columns="other", values="a")
        equations = equations.reindex(index=times, columns=times).fillna(0.0).to_numpy()
        fitted = np.linalg.lstsq(equations, rows.set_index("time").loc[times, ["y", "x"]].to_numpy(), rcond=1e-12)[0]
        effects += [(*pair, int(t), float(y), float(x)) for t, (y, x) in zip(times, fitted)]
    schema = "measure string, indicator string, time int, fit_y double, fit_x double"
    fits = cases.sparkSession.createDataFrame(effects, schema)
    left = centred.join(fits, [*PAIR, "time"]).select(
        *PAIR, *[(F.col(c) - F.col(f"fit_{c}") + F.avg(f"fit_{c}").over(own)).alias(c) for c in "yx"]
    )
    return correlate(left, PAIR, "y", "x", least_variance=ROUNDING).select(*PAIR, F.col("r").alias("within_r"))
