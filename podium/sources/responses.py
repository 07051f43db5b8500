"""Indicator responses as they land: one JSON file per fetched page, in one folder per series.

The folder ``indicator=<series code>`` names the series, and the file
``page-<page>_fetched-<microseconds since 1970>.json`` the page and when it was
fetched. The files are read whole and in parallel; of the series that are not
asked for none is opened.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACE = r"indicator=([^/]+)/page-(\d+)_fetched-(\d+)\.json$"


def response_place(indicator_code: Column, page: Column, fetched_at: Column) -> Column:
    """Where a response lands, below the folder of all responses."""
    return F.format_string("indicator=%s/page-%d_fetched-%d.json", indicator_code, page, F.unix_micros(fetched_at))


def read_responses(spark: SparkSession, location: str, codes: Iterable[str]) -> DataFrame:
    """Pages (indicator_code, page, fetched_at, body) of the listed series, from their files alone.

    A file without content has an empty body, which is no JSON. Files with other
    names are not responses and are ignored.
    """
    files = (
        spark.read.schema("body string, indicator string")
        .option("pathGlobFilter", "page-*_fetched-*.json")
        .text(location, wholetext=True)
        .where(F.col("indicator").isin([*codes]))
    )
    bodies = files.select(F.col("_metadata.file_path").alias("path"), "body")
    # Spark gives no row for a file of no bytes, but it lists the file
    listed = spark.createDataFrame([(path,) for path in files.inputFiles()], "path string")
    part = lambda k: F.regexp_extract("path", _PLACE, k)
    pages = bodies.unionByName(listed.withColumn("body", F.lit(""))).select(
        part(1).alias("indicator_code"), part(2).cast("int").alias("page"),
        F.timestamp_micros(part(3).cast("long")).alias("fetched_at"), "body",
    )
    found = pages.groupBy("indicator_code", "page", "fetched_at").agg(F.max("body").alias("body"))
    return found.where(F.col("indicator_code").isin([*codes]))
