"""Distinct counts, medians, ranks and evidence against plain computations. All values are made up for the tests."""

from __future__ import annotations

import random
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from podium.domain import INDICATOR_COLUMNS
from podium.operators.distinct import count_members, count_members_to_date, summarise_members
from podium.operators.medians import group_medians
from podium.operators.ranks import average_ranks
from podium.plans.evidence import evidence
from podium.plans.outlook import medal_forecast


def test_summaries_count_any_pool_without_the_rows(spark):
    r = random.Random(1)
    rows = [(r.choice("abc"), r.choice([2000, 2004, 2008]), r.choice([r.randrange(-40, 90_000), r.randrange(50), None])) for _ in range(4000)]
    summaries = summarise_members(spark.createDataFrame(rows, "code string, year int, person long"), ["code", "year"], "person")
    pool = lambda keep: len({p for c, y, p in rows if p is not None and keep(c, y)})
    assert count_members(summaries).first()[0] == pool(lambda c, y: True)
    assert {x.code: x.n_members for x in count_members(summaries, ["code"]).collect()} == {k: pool(lambda c, y: c == k) for k in "abc"}
    some = count_members(summaries.where("code <> 'b' and year > 2000")).first()[0]
    assert some == pool(lambda c, y: c != "b" and y > 2000)
    for x in count_members_to_date(summaries, ["code"], "year").collect():
        now, to_date = pool(lambda c, y: (c, y) == (x.code, x.year)), pool(lambda c, y: c == x.code and y <= x.year)
        before = pool(lambda c, y: c == x.code and y < x.year)
        assert (x.n_members, x.n_to_date, x.n_new) == (now, to_date, to_date - before)


def test_summaries_of_thinly_spread_members_stay_small(spark):
    rows = [("a", i * 1_000_003) for i in range(200)] * 2
    summaries = summarise_members(spark.createDataFrame(rows, "code string, person long"), ["code"], "person")
    sizes = [sum(len(v) if hasattr(v, "__len__") else 8 for v in row) for row in summaries.collect()]
    assert sum(sizes) < 200 * 20 and count_members(summaries).first()[0] == 200


def test_forecast_reads_the_entries_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(season):
        read.add(1)
        return season

    codes = [("Summer", year, code, medal) for year in (2000, 2004, 2008) for code in ("AAA", "BBB") for medal in ("Gold", "Aucune")]
    entries = spark.createDataFrame(codes, "Season string, Year int, NOC string, Medal string").withColumn("Season", counted("Season"))
    clean = spark.createDataFrame([], "NOC string, region string, Year int, " + ", ".join(f"{c} double" for c in INDICATOR_COLUMNS))
    rows = medal_forecast(entries, clean).collect()
    assert sorted((r.NOC, r.Year, r.medals, r.previous_medals) for r in rows) == [("AAA", 2008, 1, 1), ("BBB", 2008, 1, 1)]
    assert read.value == len(codes)


def test_medians_of_large_groups_are_exact(spark):
    r = random.Random(2)
    groups = {
        "skewed": [r.lognormvariate(0, 9) for _ in range(5001)], "ties": [float(r.randrange(3)) for _ in range(4000)],
        "wide": [-1.7e308, 1.7e308, 5e-324, 0.0] * 40, "one": [7.5], "two": [1.0, 2.0], "none": [None, float("nan")],
        None: [1.0, 2.0], "odd": [None, float("nan"), 3.0, 1.0, 2.0],
    }
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(7)
    known = {g: [v for v in values if v is not None and v == v] for g, values in groups.items() if g}
    want = {g: median(values) for g, values in known.items() if values}
    for most in (3, 100, 10_000):
        assert {x.g: x.median for x in group_medians(df, ["g"], "v", sorted_values=most).collect()} == pytest.approx(want)
    assert group_medians(df.where("false"), ["g"], "v").isEmpty()


def test_ranks_share_the_mean_where_values_are_equal(spark):
    r = random.Random(3)
    rows = pd.DataFrame([(r.choice("xy"), float(r.randrange(40)) / 7) for _ in range(900)], columns=["g", "v"])
    rows["want"] = rows.groupby("g")["v"].rank()
    got = {(x.g, x.v): x["rank"] for x in average_ranks(spark.createDataFrame(rows[["g", "v"]]).repartition(6), ["g"], "v").collect()}
    assert all(got[x.g, x.v] == x.want for x in rows.itertuples())


def test_evidence_equals_plain_computations(spark):
    r = np.random.default_rng(4)
    rows = []
    for unit in range(40):
        level = r.normal()
        for time in r.choice(12, r.integers(1, 12), replace=False):
            x = level + 0.3 * time + r.normal()
            rows.append((f"u{unit}", int(time), float(3 * level + 0.5 * x + r.normal()), float(np.exp(x))))
    cases = pd.DataFrame(rows, columns=["unit", "time", "y", "x"])
    df = spark.createDataFrame(cases).selectExpr("'m' measure", "inline(array(struct('i' indicator, x v), struct('scaled' indicator, 1e9 * x v), "
                                                 "struct('constant' indicator, 2D v), struct('missing' indicator, null v)))", "unit", "time", "y")
    found = {e.indicator: e for e in evidence(df.withColumnRenamed("v", "x"), redraws=1500).collect()}
    e = found["i"]
    assert e.n == len(cases) and e.rank_r == pytest.approx(np.corrcoef(cases.y.rank(), cases.x.rank())[0, 1])
    dummies = np.c_[pd.get_dummies(cases.unit), pd.get_dummies(cases.time)].astype(float)
    left = [v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0] for v in (cases.y.to_numpy(), cases.x.to_numpy())]
    assert e.within_r == pytest.approx(np.corrcoef(*left)[0, 1])
    units = [g.index.to_numpy() for _, g in cases.groupby("unit")]
    drawn = [np.concatenate([units[k] for k in r.integers(0, 40, 40)]) for _ in range(3000)]
    ends = np.percentile([np.corrcoef(cases.x[i], cases.y[i])[0, 1] for i in drawn], [2.5, 97.5])
    assert np.abs(np.array([e.r_low, e.r_high]) - ends).max() < 0.15 * (ends[1] - ends[0])
    assert tuple(found["scaled"])[2:] == pytest.approx(tuple(e)[2:])
    assert tuple(found["constant"])[2:] == (len(cases), None, None, None, None)
    assert tuple(found["missing"])[2:] == (0, None, None, None, None)
