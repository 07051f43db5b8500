"""Rules of the panel, the KPIs, response files and the kept profile on rows made up for the tests."""

from __future__ import annotations

import json

import pytest

from podium.domain import INDICATOR_COLUMNS, INDICATOR_LABELS, KPI_COLUMNS
from podium.jobs import indicator_files_load
from podium.plans.kpis import drill_kpis, slice_kpis
from podium.plans.panel import participation_panel
from podium.plans.star import Star, dim_country, fact_world


@pytest.fixture(scope="module")
def star(spark):
    """Two codes at two Games years. Ann enters for both codes; UNK has no country."""
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    entries = [(1, 1, 1, 1, 1, 1, 3), (1, 1, 1, 2, 4, 0, 0), (2, 1, 1, 1, 3, 1, 1), (1, 2, 1, 2, 2, 1, 2), (3, None, 1, 2, 4, 0, 0)]
    fact = "id_athlete long, id_country long, id_event long, id_date long, id_medal long, is_medalist int, score_pondere int"
    world = "id_country long, id_date long, nbr_partic_femmes long, nbr_partic_hommes long, " + ", ".join(f"{c} double" for c in INDICATOR_COLUMNS)
    values = lambda working, growth, urban, people: [{
        "per_Pop15_64": working, "per_Crois_PIB": growth, "per_pop_urbaine": urban, "Population_Totale": people}.get(c) for c in INDICATOR_COLUMNS]
    return Star(
        frame([(1, "Ann", "F"), (2, "Bo", "M"), (3, "Cy", "M")], "id_athlete long, Name string, Sex string"),
        frame([(1, "Gold", 3), (2, "Silver", 2), (3, "Bronze", 1), (4, "Aucune", 0)], "id_medal long, type_medal string, score_pondere int"),
        frame([(1, "AAA", "Aland"), (2, "BBB", "Bland")], "id_country long, NOC string, region string"),
        frame([(1, "Run", "Summer", "Running")], "id_event long, Event string, Season string, Sport string"),
        frame([(1, 2000), (2, 2004)], "id_date long, Year int"),
        frame(entries, fact),
        frame([(1, 1, 1, 1, *values(50.0, 2.0, 80.0, 100.0)), (1, 2, 1, 0, *values(60.0, -2.0, 60.0, 300.0)),
               (2, 2, 1, 0, *values(40.0, None, None, 400.0))], world),
    )


def test_kpis_follow_their_formulas(star):
    """Worked out by hand: medals over the urban fraction, people over the working-age share, and so on."""
    rows = {r.NOC: tuple(r)[1:] for r in slice_kpis(star, ["NOC"]).collect()}
    assert KPI_COLUMNS[2:] == ["medals_per_urban_share", "athletes_per_working_age", "medals_per_gdp_growth", "medals_per_working_age",
                               "female_participation", "male_participation", "score_per_capita"]
    # AAA: 2 medals, score 4, 2 people; urban fraction 0.7, working age 55, growth 0, 200 people; 2 women's and 1 man's entry
    assert rows["AAA"] == pytest.approx((2, 4, 2 / 0.7, 2 / 55, None, 2 / 55, 2 / 55, 1 / 55, 4 / 200))
    assert rows["BBB"] == pytest.approx((1, 2, None, 1 / 40, None, 1 / 40, 1 / 40, 0, 2 / 400))
    assert rows[None] == (0, 0, *[None] * 7)
    assert tuple(slice_kpis(star).first()) == pytest.approx((3, 6, 3 / 0.7, 3 / 50, None, 3 / 50, 3 / 50, 1 / 50, 6 * 3 / 800))


def test_every_level_of_a_drill_down_equals_its_slice(star):
    levels = {"all": [], "name": ["region"], "year": ["Year"], "both": ["region", "Year"]}
    drilled = drill_kpis(star, levels)
    for level, by in levels.items():
        got = drilled.where(drilled.level == level).select(*by, *KPI_COLUMNS).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, slice_kpis(star, by).collect()), key=str)
    with pytest.raises(ValueError, match="Sport"):
        drill_kpis(star, {"sport": ["Sport"]})


def test_a_drill_down_does_not_multiply_people_by_levels_and_rows(star):
    plan = drill_kpis(star, {"all": [], "name": ["region"], "year": ["Year"]})._jdf.queryExecution().optimizedPlan().toString()
    expands = [line for line in plan.splitlines() if "Expand [" in line]
    assert expands and not any("id_athlete" in line for line in expands)


def test_a_code_with_two_source_names_has_one_panel_row(spark):
    entries = spark.createDataFrame([("AAA", 2000, "Aland", "F")] * 3, "NOC string, Year int, region string, Sex string")
    schema = "NOC string, region string, Year int, " + ", ".join(f"{c} double" for c in INDICATOR_COLUMNS)
    clean = spark.createDataFrame([("AAA", name, 2000, *[value] * 7) for name, value in (("Old", 2.0), ("New", 1.0), (None, 3.0))], schema)
    panel = participation_panel(entries, clean)
    [row] = panel.collect()
    assert (row.nbr_partic_femmes, row.PIB) == (3, 1.0)
    dates = spark.createDataFrame([(1, 2000)], "id_date long, Year int")
    assert fact_world(panel, dim_country(panel), dates).count() == 1


def land(folder, code, page, fetched, body):
    path = folder / f"indicator={code}"
    path.mkdir(exist_ok=True)
    (path / f"page-{page}_fetched-{fetched}.json").write_text(body, encoding="utf-8")


def response(*records):
    return [{"page": 1}, [{"countryiso3code": c, "country": {"value": n}, "date": y, "value": v} for c, n, y, v in records]]


def test_panel_from_response_files(spark, tmp_path):
    people, growth = "SP.POP.TOTL", "NY.GDP.MKTP.KD.ZG"
    land(tmp_path, people, 1, 2_000_001, json.dumps(response(("AAA", "Åland", "2000", 7.0)), indent=1, ensure_ascii=False))
    land(tmp_path, people, 1, 2_000_000, json.dumps(response(("AAA", "Åland", "2000", 5.0))))
    land(tmp_path, people, 2, 5, json.dumps(response(("BBB", "Bland", "2000", 8.0))))
    land(tmp_path, growth, 1, 5, json.dumps(response(("AAA", "Åland", "2000", -1.0))))
    land(tmp_path, growth, 2, 5, "[{}, null]")
    land(tmp_path, "OTHER", 1, 5, "no JSON")
    rows = {r.ISO3Code: r.asDict() for r in indicator_files_load(spark, str(tmp_path)).collect()}
    assert {k: (r["Country_Name"], r[INDICATOR_LABELS[people]], r[INDICATOR_LABELS[growth]]) for k, r in rows.items()} == {
        "AAA": ("Åland", 7.0, -1.0), "BBB": ("Bland", 8.0, None)}


@pytest.mark.parametrize("body", ["", "<html>busy</html>"])
def test_response_files_without_json_are_an_error(spark, tmp_path, body):
    land(tmp_path, "SP.POP.TOTL", 1, 5, json.dumps(response(("AAA", "Aland", "2000", 7.0))))
    land(tmp_path, "SP.POP.TOTL", 2, 5, body)
    with pytest.raises(Exception, match="not a JSON array"):
        indicator_files_load(spark, str(tmp_path))
