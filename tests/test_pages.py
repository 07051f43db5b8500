"""Indicator page handling on made-up page bodies (not real fetched data)."""

import datetime as dt
import json

import pytest

from podium.sources.pages import classify_pages, flatten_records, latest_copies

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)
T1 = dt.datetime(2024, 1, 2, 10, 0, 0)
SCHEMA = "indicator_code string, page int, fetched_at timestamp, body string"


def rec(iso, name, year, value):
    return {"countryiso3code": iso, "country": {"id": iso[:2], "value": name},
            "date": str(year), "value": value}


def body(records):
    return json.dumps([{"page": 1}, records])


@pytest.fixture()
def pages(spark):
    rows = [
        ("A", 1, T0, body([rec("FRA", "France", 2000, 1.5)])),           # superseded copy
        ("A", 1, T1, body([rec("FRA", "France", 2000, 2.5), rec("DEU", "Germany", 1950, 9.0)])),
        ("A", 2, T0, body([])),                                          # empty list
        ("A", 3, T0, json.dumps([{"page": 3}, None])),                   # null records
        ("A", 4, T0, json.dumps([{"page": 4}])),                         # no records element
        ("B", 1, T0, "not json at all"),                                 # invalid body
        ("Z", 1, T0, body([rec("ITA", "Italy", 2001, 3.0)])),            # series not listed
        ("Z", 2, T0, "not json at all"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_classify_pages(pages):
    got = {(r["indicator_code"], r["page"], r["fetched_at"]): (r["status"], r["records"])
           for r in classify_pages(pages, ["A", "B"]).collect()}
    assert got[("A", 1, T0)] == ("superseded", 1)
    assert got[("A", 1, T1)] == ("used", 2)
    assert got[("A", 2, T0)] == ("empty", 0)
    assert got[("A", 3, T0)] == ("empty", 0)
    assert got[("A", 4, T0)] == ("empty", 0)
    assert got[("B", 1, T0)] == ("invalid", None)
    assert got[("Z", 1, T0)] == ("not_listed", 1)
    assert got[("Z", 2, T0)] == ("not_listed", 0)


def test_latest_copy_records_within_years(pages):
    latest = latest_copies(pages.filter("indicator_code = 'A'"), ["A"])
    got = sorted(tuple(r) for r in flatten_records(latest, 1960, 2030).collect())
    # the 1950 record is outside the year range; the older copy of page 1 is ignored
    assert got == [("A", "FRA", "France", 2000, 2.5)]


def test_invalid_body_is_an_error(pages):
    latest = latest_copies(pages, ["B"])
    with pytest.raises(Exception, match="not a JSON array"):
        flatten_records(latest, 1960, 2030).collect()
