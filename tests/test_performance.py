"""Regression on made-up cases against a direct least-squares solution, and landed CSV fields."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.plans.careers import age_at_peak, team_continuity
from podium.plans.performance import linear_fit
from podium.session import work_folder
from podium.sources.tables import read_landed_csv


def _fit(spark, columns: dict[str, np.ndarray]):
    cases = spark.createDataFrame(list(zip(*(c.tolist() for c in columns.values()))), [*columns]).repartition(3)
    return {r["indicator"]: r for r in linear_fit(cases, "y", ["a", "b"]).collect()}


def test_coefficients_equal_least_squares_in_any_unit(spark):
    random = np.random.RandomState(1)
    a = random.normal(size=60)
    b = a + random.normal(size=60)
    y = 2 * a - b + random.normal(size=60)
    z = lambda v: (v - v.mean()) / v.std()
    want, squares = np.linalg.lstsq(np.c_[z(a), z(b)], z(y), rcond=None)[:2]
    got = _fit(spark, {"a": a * 1e12 + 5e12, "b": b, "y": y})
    assert [got[k]["coefficient"] for k in "ab"] == pytest.approx(want.tolist())
    assert got["a"]["r_squared"] == got["b"]["r_squared"] == pytest.approx(1 - squares[0] / 60)
    assert got["a"]["n"] == 60


@pytest.mark.parametrize("b", [np.full(5, 0.1), 3.3 * np.arange(5.0) + 0.7], ids=["constant", "dependent"])
def test_no_single_solution_gives_nulls(spark, b):
    got = _fit(spark, {"a": np.arange(5.0), "b": b, "y": np.array([1.0, 0, 2, 5, 1])})
    assert [tuple(got[k])[1:] for k in "ab"] == [(5, None, None)] * 2


def test_no_cases_give_nulls(spark):
    rows = linear_fit(spark.createDataFrame([], "a double, b double, y double"), "y", ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [("a", 0, None, None), ("b", 0, None, None)]


@pytest.mark.parametrize(("null", "line_end"), [("", "\n"), ("NA", "\r")])
def test_landed_csv_keeps_text_and_finds_columns_by_name(spark, null, line_end):
    texts = ["a,b", 'q"q', "line\nbreak", " lead", "trail ", "NA", " NA", "", None, "é", "\\", 'a\\"b', "#x", '"', ' "x" ']
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, v string").coalesce(2)
    path = f"{work_folder(spark, 'csv-test')}/rows"
    rows.select("v", "k").write.options(
        header=True, nullValue=null, emptyValue='""', escape='"', lineSep=line_end,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(path)
    got = {r["k"]: r["v"] for r in read_landed_csv(spark, path, rows.schema).collect()}
    assert got == {k: None if v in ("", "NA") else v for k, v in enumerate(texts)}


# Made-up entries: person, code, year, medal, age.
CAREERS = [
    (1, "AAA", 2000, "Gold", 20), (1, "AAA", 2004, None, 24), (2, "AAA", 2000, None, 30), (2, "AAA", 2008, "Gold", 38),
    (3, "AAA", 2004, "Silver", 22), (3, "AAA", 2008, "Bronze", 26), (3, "AAA", 2008, "Gold", 26), (4, "BBB", 2008, "Gold", 40),
    (4, "BBB", 2012, "Gold", 44), (1, "BBB", 2012, "gold", 32), (5, None, 2012, None, None),
]


def test_careers_on_made_up_entries(spark):
    rows = [(i, c, y, m, a, "Rowing", "Summer", "F") for i, c, y, m, a in CAREERS]
    entries = spark.createDataFrame(rows, "ID long, NOC string, Year int, Medal string, Age int, Sport string, Season string, Sex string")
    teams = {(r.NOC, r.Year): (r.previous_year, r.people, r.returning, r.medals, r.previous_medals) for r in team_continuity(entries).collect()}
    # person 2 missed 2004, so only person 3 returns in 2008; person 1 is new to BBB in 2012
    assert teams == {("AAA", 2004): (2000, 2, 1, 1, 1), ("AAA", 2008): (2004, 2, 1, 3, 1), ("BBB", 2012): (2008, 2, 1, 2, 1)}
    ages = {r.decade: (r.medals, r.peak_age, r.mean_age, r.mean_age_shift) for r in age_at_peak(entries).collect()}
    assert ages == {2000: (6, 26, 172 / 6, None), 2010: (2, 32, 38.0, 38.0 - 172 / 6)}
