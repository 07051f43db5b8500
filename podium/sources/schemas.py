"""Declared schemas of the raw inputs. Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

ATHLETE_EVENTS = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("Height", T.DoubleType()),
    T.StructField("Weight", T.DoubleType()),
    T.StructField("Team", T.StringType()),
    T.StructField("NOC", T.StringType()),
    T.StructField("Games", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Season", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Sport", T.StringType()),
    T.StructField("Event", T.StringType()),
    T.StructField("Medal", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

NOC_REGIONS = T.StructType([
    T.StructField("NOC", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("notes", T.StringType()),
])

NOC_ISO_MAP = T.StructType([
    T.StructField("noc", T.StringType()),
    T.StructField("iso3code", T.StringType()),
    T.StructField("note", T.StringType()),
])

GAMES_HOSTS = T.StructType([
    T.StructField("City", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Season", T.StringType()),
    T.StructField("NOC", T.StringType()),
])

INDICATOR_PAGES = T.StructType([
    T.StructField("indicator_code", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The fields read from the second element of an indicator response.
INDICATOR_RECORDS = T.ArrayType(T.StructType([
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("country", T.StructType([T.StructField("value", T.StringType())])),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
]))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "athlete_events": ATHLETE_EVENTS,
    "noc_regions": NOC_REGIONS,
    "noc_iso_map": NOC_ISO_MAP,
    "games_hosts": GAMES_HOSTS,
    "indicator_pages": INDICATOR_PAGES,
}
