"""Suggestions for codes that differ between the entries and the indicator source."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Letters and digits before the first comma or bracket, without case and accents; null if none remain."""

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = unicodedata.normalize("NFD", name.partition(",")[0].partition("(")[0].lower())
        return "".join(c for c in letters if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") or None

    return names.map(plain, na_action=None)


def crosswalk_suggest(panel: DataFrame, clean: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(NOC, region, iso3code, in_crosswalk) for panel codes that the cleaned indicators lack.

    Every source code with an equal country name is suggested, and null where
    there is none. Only distinct code and name pairs are compared.
    """
    lacking = panel.select("NOC", "region").distinct().join(clean.select("NOC"), "NOC", "left_anti")
    source = clean.select(F.col("NOC").alias("iso3code"), F.col("region").alias("name")).distinct()
    named = source.select("iso3code", plain_name("name").alias("plain")).where("plain is not null").distinct()
    suggested = lacking.withColumn("plain", plain_name("region")).join(named, "plain", "left")
    listed = crosswalk.select(F.col("noc").alias("NOC"), "iso3code").distinct().withColumn("listed", F.lit(True))
    return suggested.join(listed, ["NOC", "iso3code"], "left").select(
        "NOC", "region", "iso3code", F.coalesce("listed", F.lit(False)).alias("in_crosswalk")
    )
