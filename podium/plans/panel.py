"""Participation panel: entries counted by sex per code and Games year, with indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..domain import INDICATOR_COLUMNS
from ..operators.aggregates import count_by_category
from ..operators.joins import attach

PANEL_GROUP = ["NOC", "Year", "region"]
COUNT_COLUMNS = ["nbr_partic_femmes", "nbr_partic_hommes"]
PANEL_COLUMNS = PANEL_GROUP + COUNT_COLUMNS + INDICATOR_COLUMNS


def participation_counts(entries: DataFrame) -> DataFrame:
    """Female and male entries per (NOC, Year, region); seasons pooled.

    Entries, not people, are counted. Rows with a null group value are
    ignored and a group with neither sex is absent.
    """
    return count_by_category(
        entries, PANEL_GROUP, "Sex", {"F": "nbr_partic_femmes", "M": "nbr_partic_hommes"}
    )


def by_code_year(clean: DataFrame) -> DataFrame:
    """One row of indicators per (NOC, Year): of several country names the first in order, null last."""
    first = F.min(F.struct(F.col("region").isNull(), "region", *INDICATOR_COLUMNS)).alias("row")
    return clean.groupBy("NOC", "Year").agg(first).select("NOC", "Year", *[f"row.{c}" for c in INDICATOR_COLUMNS])


def participation_panel(entries: DataFrame, clean_indicators: DataFrame) -> DataFrame:
    """Counts with the cleaned indicators of the same (NOC, Year); no match gives nulls.

    Each group has one row, also where the indicators know a code by several names.
    """
    counts = participation_counts(entries)
    return attach(counts, by_code_year(clean_indicators), ["NOC", "Year"], INDICATOR_COLUMNS).select(*PANEL_COLUMNS)


def participation_panel_crosswalk(
    entries: DataFrame, clean_indicators: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Counts whose indicators are looked up through the code crosswalk.

    The lookup code is the crosswalk's source code for the row's NOC, or the
    NOC itself when the crosswalk has none; the output keeps the committee code.
    """
    counts = participation_counts(entries)
    mapped = counts.join(
        crosswalk.select(F.col("noc").alias("NOC"), F.col("iso3code").alias("__code")),
        on="NOC", how="left",
    ).withColumn("__code", F.coalesce(F.col("__code"), F.col("NOC")))
    ind = by_code_year(clean_indicators).select(F.col("NOC").alias("__code"), "Year", *INDICATOR_COLUMNS)
    return mapped.join(ind, on=["__code", "Year"], how="left").select(*PANEL_COLUMNS)


def codes_without_indicators(panel: DataFrame, clean_indicators: DataFrame) -> DataFrame:
    """Per panel code: its rows and the rows whose (NOC, Year) has no indicator row."""
    keys = clean_indicators.select("NOC", "Year").distinct().withColumn("__hit", F.lit(True))
    flagged = panel.select("NOC", "Year").join(keys, on=["NOC", "Year"], how="left")
    per_code = flagged.groupBy("NOC").agg(
        F.count(F.lit(1)).alias("panel_years"),
        F.count_if(F.col("__hit").isNull()).alias("unmatched_years"),
    )
    return per_code.filter(F.col("unmatched_years") > 0)
