"""Indicator panel: landed pages -> long records -> wide panel -> cleaned panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..domain import (
    CLEAN_NAMES, FIRST_YEAR, INDICATOR_COLUMNS, INDICATOR_FILL, INDICATOR_LABELS, LAST_YEAR,
)
from ..operators.cleaning import require_keys
from ..operators.impute import impute
from ..operators.joins import widen
from ..sources.pages import classify_pages, flatten_records, latest_copies

PANEL_KEY = ["ISO3Code", "Country_Name", "Year"]
PANEL_COLUMNS = PANEL_KEY + list(INDICATOR_LABELS.values())
PANEL_SCHEMA = T.StructType([
    T.StructField("ISO3Code", T.StringType()),
    T.StructField("Country_Name", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    *[T.StructField(label, T.DoubleType()) for label in INDICATOR_LABELS.values()],
])
CLEAN_COLUMNS = ["NOC", "region", "Year"] + INDICATOR_COLUMNS


def indicator_records(pages: DataFrame) -> DataFrame:
    """Long form of the used pages of the listed series, one row per record."""
    used = latest_copies(pages, INDICATOR_LABELS)
    return flatten_records(used, FIRST_YEAR, LAST_YEAR)


def indicator_panel(pages: DataFrame) -> DataFrame:
    """Wide country-year panel: one column per listed series.

    Fails on a body that is not JSON and on a key repeated within a series.
    """
    return widen(indicator_records(pages), PANEL_KEY, "indicator", "value", INDICATOR_LABELS)


def sort_panel(panel: DataFrame) -> DataFrame:
    """Panel in Country_Name then Year order, nulls last, for export."""
    return panel.orderBy(
        F.col("Country_Name").asc_nulls_last(), F.col("Year").asc_nulls_last(),
        F.col("ISO3Code").asc_nulls_last(),
    )


def rename_panel(panel: DataFrame) -> DataFrame:
    """Panel with cleaned names and without rows lacking a code (null or empty)."""
    renamed = panel.select(
        F.col("ISO3Code").alias("NOC"),
        F.col("Country_Name").alias("region"),
        "Year",
        *[F.col(label).alias(name) for label, name in CLEAN_NAMES.items()],
    )
    return require_keys(renamed, ["NOC"], empty_is_null=True)


def indicator_clean(panel: DataFrame) -> DataFrame:
    """Cleaned panel: gaps of four indicators filled from the same code's series.

    Statistics span every year of the code, not just Games years.
    """
    return impute(rename_panel(panel), INDICATOR_FILL, ["NOC"]).select(*CLEAN_COLUMNS)


def indicator_imputation_audit(panel: DataFrame, clean: DataFrame) -> DataFrame:
    """Per indicator column: gaps before filling, values filled, gaps left."""
    before = rename_panel(panel).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in INDICATOR_COLUMNS]
    )
    after = clean.agg(*[F.count_if(F.col(c).isNull()).alias(f"a_{c}") for c in INDICATOR_COLUMNS])
    both = before.select(
        *[F.col(c) for c in INDICATOR_COLUMNS],
        *[after.select(f"a_{c}").scalar().alias(f"a_{c}") for c in INDICATOR_COLUMNS],
    )
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("bigint").alias("nulls_before"),
            (F.col(c) - F.col(f"a_{c}")).cast("bigint").alias("filled"),
            F.col(f"a_{c}").cast("bigint").alias("nulls_after"),
        )
        for c in INDICATOR_COLUMNS
    ]))
    return both.select(rows.alias("r")).select("r.*")


def indicator_coverage(panel: DataFrame) -> DataFrame:
    """Per panel label and Year: rows of that year and rows carrying a value."""
    labels = list(INDICATOR_LABELS.values())
    per_year = panel.groupBy("Year").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        *[F.count(F.col(c)).alias(f"__v{i}") for i, c in enumerate(labels)],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(f"__v{i}").alias("with_value"))
        for i, c in enumerate(labels)
    ]))
    return per_year.select("Year", "panel_rows", rows.alias("r")).select(
        "r.indicator", "Year", "panel_rows", "r.with_value"
    )


def indicator_panel_head(panel: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` panel rows in Country_Name, Year, ISO3Code order, numbered from 1."""
    from pyspark.sql import Window

    top = sort_panel(panel).limit(n)
    w = Window.orderBy(
        F.col("Country_Name").asc_nulls_last(), F.col("Year").asc_nulls_last(),
        F.col("ISO3Code").asc_nulls_last(),
    )
    return top.select(F.row_number().over(w).cast("int").alias("position"), *PANEL_COLUMNS)


def pages_audit(pages: DataFrame) -> DataFrame:
    return classify_pages(pages, INDICATOR_LABELS)
