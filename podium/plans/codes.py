"""Committee code table cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..domain import EXCLUDED_CODES
from ..operators.aggregates import first_per_key
from ..operators.cleaning import exclude_values
from ..operators.joins import backfill


def code_clean(codes: DataFrame, clean_indicators: DataFrame) -> DataFrame:
    """Codes with missing names filled from the indicator source.

    A code's source name is its region on the first row ordered by region
    then Year. Present names never change; unknown and refugee codes are
    removed; notes are dropped; repeated (NOC, region) pairs are kept once.
    """
    names = first_per_key(clean_indicators, ["NOC"], "region", ["region", "Year"])
    filled = backfill(codes.select("NOC", "region"), names, "NOC", "region")
    return exclude_values(filled, "NOC", EXCLUDED_CODES).distinct()
