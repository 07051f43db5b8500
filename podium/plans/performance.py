"""How a code's results relate to hosting the Games and to its indicators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..domain import INDICATOR_COLUMNS
from ..functions.expressions import is_medal, medal_score, safe_ratio
from .panel import by_code_year

#: Correlation matrices with a smaller eigenvalue than this count as singular.
SINGULAR = 1e-11


def host_city_effect(entries: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each code's medals at a host city's Games beside its average at its other Games of that season.

    One row per (City, Year, Season, NOC) with entries. Other Games are the
    years of other entries of the code in the same season, in any city; those
    without a medal count as 0. Without any, the average and the difference
    are null. A team medal counts once per member.
    """
    games = ["City", "Year", "Season", "NOC"]
    there = entries.where("NOC is not null").groupBy(*games).agg(F.sum(is_medal()).alias("medals"))
    career, that_year = Window.partitionBy("NOC", "Season"), Window.partitionBy("NOC", "Season", "Year")
    others = F.size(F.collect_set("Year").over(career)).cast("bigint") - 1
    elsewhere = F.sum("medals").over(career) - F.sum("medals").over(that_year)
    rows = there.select("*", others.alias("other_games"), safe_ratio(elsewhere, others).alias("usual_medals"))
    hosted = hosts.select(*games).distinct().withColumn("is_host", F.lit(True))
    return rows.join(hosted, games, "left").select(
        *games, "medals", "other_games", "usual_medals",
        (F.col("medals") - F.col("usual_medals")).alias("difference"),
        F.coalesce("is_host", F.lit(False)).alias("is_host"),
    )


def indicator_change_vs_medals(entries: DataFrame, clean: DataFrame) -> DataFrame:
    """Each indicator's change between a code's consecutive Games beside that of its medals.

    The Games of a code are the years of its entries, a list per season. Every
    Games but the first of a list gives a row per indicator, with the change
    in medals since the Games before and the one that follows at the next.
    A change is null where either value is missing.
    """
    medals = entries.where("NOC is not null").groupBy("NOC", "Season", "Year").agg(F.sum(is_medal()).alias("medals"))
    games = Window.partitionBy("NOC", "Season").orderBy("Year")
    since = lambda c: F.col(c) - F.lag(c).over(games)
    changes = F.array(*[
        F.struct(F.lit(c).alias("indicator"), since(c).alias("indicator_change")) for c in INDICATOR_COLUMNS
    ])
    rows = medals.join(by_code_year(clean), ["NOC", "Year"], "left").select(
        "NOC", "Season", "Year",
        F.lag("Year").over(games).alias("previous_year"),
        since("medals").alias("medals_change"),
        (F.lead("medals").over(games) - F.col("medals")).alias("next_medals_change"),
        changes.alias("changes"),
    )
    return rows.where("previous_year is not null").select("*", F.inline("changes")).select(
        "NOC", "Season", "Year", "indicator", "previous_year", "indicator_change", "medals_change", "next_medals_change"
    )


def performance_regression(entries: DataFrame, clean: DataFrame) -> DataFrame:
    """Least-squares coefficients of the yearly medal score on all indicators at once.

    Cases are the (NOC, Year) pairs with entries and all indicators. Score and
    indicators are standardised, so coefficients compare with each other and
    do not depend on units. One row per indicator: n, coefficient, r_squared.
    """
    scores = entries.where("NOC is not null").groupBy("NOC", "Year").agg(F.sum(medal_score()).alias("score"))
    cases = scores.join(by_code_year(clean).na.drop(), ["NOC", "Year"])
    return linear_fit(cases, "score", INDICATOR_COLUMNS)


def linear_fit(cases: DataFrame, target: str, inputs: Sequence[str]) -> DataFrame:
    """Regression of ``target`` on all ``inputs``, standardised: indicator, n, coefficient, r_squared.

    One aggregation gives the covariances; only that single row is solved for
    here. Coefficients and r_squared are null when a column is constant or
    the inputs depend on each other, so that no single solution exists.
    Columns hold no nulls.
    """
    names = [*inputs, target]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    row = cases.select(*[F.col(c).cast("double") for c in names]).agg(
        F.count(F.lit(1)),
        F.least(*[F.max(c) > F.min(c) for c in names]),
        *[F.covar_pop(names[i], names[j]) for i, j in pairs],
    ).first()
    n, varied = row[0], row[1]
    weights, explained = [None] * len(inputs), None
    if varied:
        covariance = np.empty((len(names), len(names)))
        for (i, j), value in zip(pairs, row[2:]):
            covariance[i, j] = covariance[j, i] = value
        spread = np.sqrt(np.diag(covariance))
        correlation = covariance / np.outer(spread, spread)
        among, with_target = correlation[:-1, :-1], correlation[:-1, -1]
        if n > len(inputs) and np.linalg.eigvalsh(among)[0] > SINGULAR:
            solved = np.linalg.solve(among, with_target)
            weights, explained = solved.tolist(), float(solved @ with_target)
    return cases.sparkSession.createDataFrame(
        [(name, n, weight, explained) for name, weight in zip(inputs, weights)],
        "indicator string, n bigint, coefficient double, r_squared double",
    )
