"""Readers of the raw tables of one landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import join_path
from .csv import CSV_READ_OPTIONS, read_csv
from .schemas import RAW_SCHEMAS


def raw_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``base_dir`` (one Parquet set each)."""
    return join_path(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` with its declared schema.

    Parquet keeps filter and column pushdown; the declared schema guards
    against drift in the landed files.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(base_dir, name))


def read_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "athlete_events")


def read_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "noc_regions")


def read_landed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A landed CSV file set with the columns of ``schema``, found by their header names.

    A field that is empty or exactly ``NA`` is null, quoted or not; all other
    text stays as it is, but where lines end with a bare CR, one inside a field
    is read as a line feed. The files of a set share one order of columns.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    fields = read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in header]))
    value = lambda f: F.when(~F.col(f.name).isin("", "NA"), F.col(f.name)).cast(f.dataType).alias(f.name)
    return fields.select(*map(value, schema))


def read_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The code table as a headered CSV file or file set; empty fields and ``NA`` are null."""
    return read_csv(spark, path, RAW_SCHEMAS["noc_regions"], null_value="NA")


def read_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "noc_iso_map")


def read_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "games_hosts")


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "indicator_pages")
