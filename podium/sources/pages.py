"""Landed indicator web pages: copy selection, validation and record flattening.

A page body is the JSON text of a two-element array ``[meta, records]``. The
source is fetched page by page; a page can land twice after a restarted
fetch, and only its latest copy counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .schemas import INDICATOR_RECORDS

PAGE_KEY = ["indicator_code", "page"]


def records_text(body: str | Column = "body") -> Column:
    """JSON text of the second element of a response (null when absent or null)."""
    b = F.col(body) if isinstance(body, str) else body
    second = F.get_json_object(b, "$[1]")
    return F.when(second == F.lit("null"), F.lit(None).cast("string")).otherwise(second)


def is_json_array(body: str | Column = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.json_array_length(b).isNotNull()


def latest_copies(pages: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Pages of the listed series, one row per (indicator_code, page): the latest fetch.

    Copies equal in fetch time are the same copy. The grouping shuffle also
    spreads the pages over tasks, so their bodies are parsed in parallel.
    """
    listed = pages.filter(F.col("indicator_code").isin(list(codes)))
    return listed.groupBy(*PAGE_KEY).agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("body", "fetched_at").alias("body"),
    )


def flatten_records(pages: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """One row per record of each page: (indicator, ISO3Code, Country_Name, Year, value).

    A body that is not a JSON array raises an error; a page whose records
    element is missing, null or empty adds nothing. The year is parsed as an
    integer (bad text is an error under ANSI mode) and kept within the range.
    """
    checked = F.when(
        ~is_json_array("body"),
        F.raise_error(F.concat(F.lit("indicator page is not a JSON array: "),
                               F.col("indicator_code"), F.lit(" page "), F.col("page").cast("string"))),
    ).otherwise(records_text("body"))
    recs = pages.select(
        F.col("indicator_code").alias("indicator"),
        F.explode(F.from_json(checked, INDICATOR_RECORDS)).alias("r"),
    )
    out = recs.select(
        "indicator",
        F.col("r.countryiso3code").alias("ISO3Code"),
        F.col("r.country.value").alias("Country_Name"),
        F.col("r.date").cast("int").alias("Year"),
        F.col("r.value").cast("double").alias("value"),
    )
    return out.filter(F.col("Year").between(first_year, last_year))


def classify_pages(pages: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Status and record count of every landed page row.

    status, first that applies: 'not_listed', 'invalid', 'superseded',
    'empty', 'used'. records is the length of the records element when it is
    a list, 0 when missing or null, null where the status is invalid.
    """
    latest = pages.groupBy(*PAGE_KEY).agg(F.max("fetched_at").alias("__latest"))
    rows = pages.join(latest, on=PAGE_KEY, how="left")
    second = records_text("body")
    valid = is_json_array("body")
    status = (
        F.when(~F.col("indicator_code").isin(list(codes)), F.lit("not_listed"))
        .when(~valid, F.lit("invalid"))
        .when(F.col("fetched_at") < F.col("__latest"), F.lit("superseded"))
        .when(second.isNull() | (F.json_array_length(second) == 0), F.lit("empty"))
        .otherwise(F.lit("used"))
    )
    n_records = F.when(status == "invalid", F.lit(None)).when(second.isNull(), F.lit(0)).otherwise(
        F.json_array_length(second)
    ).cast("bigint")
    return rows.select(
        "indicator_code", "page", "fetched_at", status.alias("status"), n_records.alias("records")
    )
