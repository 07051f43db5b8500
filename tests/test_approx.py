"""Approximate aggregates checked against exact counts within their stated error."""

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import entries
from podium.sources import tables as raw

from .conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_age_quartiles_within_rank_error(spark, data_root, folder):
    base = tables_dir(data_root, folder)
    got = {r["Sport"]: r for r in jobs.age_quantiles_by_sport_approx(spark, base).collect()}
    clean = jobs.entry_clean(spark, base)
    ages = {}
    for r in clean.select("Sport", "Age").collect():
        ages.setdefault(r["Sport"], [])
        if r["Age"] is not None:
            ages[r["Sport"]].append(r["Age"])
    assert set(got) == set(ages)
    for sport, values in ages.items():
        row = got[sport]
        n = len(values)
        assert row["with_age"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = row[col]
            if n == 0:
                assert v is None
                continue
            assert v in values
            assert sum(a < v for a in values) <= (q + 0.01) * n
            assert sum(a <= v for a in values) >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_people_per_year_within_five_percent(spark, data_root, folder):
    base = tables_dir(data_root, folder)
    got = {r["Year"]: r["athletes"] for r in jobs.distinct_athletes_by_year_approx(spark, base).collect()}
    exact = {
        r["Year"]: r["n"]
        for r in jobs.entry_enrich(spark, base).groupBy("Year").agg(F.count_distinct("ID").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_entry_clean_keeps_ages_integer(spark, data_root):
    clean = entries.entry_clean(raw.read_entries(spark, tables_dir(data_root, "sf0.001")))
    assert dict(clean.dtypes)["Age"] == "int"
