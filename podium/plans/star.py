"""The star schema: five dimensions and two facts.

Dimensions are numbered after distinct members are reduced, so numbering
never runs over fact-sized data. The large person dimension is keyed by its
source id. Lookups of small dimensions are broadcast after a size check;
the fact rows are never shuffled for them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..domain import INDICATOR_COLUMNS, MEDALS
from ..functions.expressions import is_medal, medal_label, medal_score
from ..operators.dimension import number_by_first_seen, number_by_key
from ..operators.joins import lookup_key
from .panel import COUNT_COLUMNS

DIM_MEDAL_SCHEMA = T.StructType([
    T.StructField("id_medal", T.LongType()),
    T.StructField("type_medal", T.StringType()),
    T.StructField("score_pondere", T.IntegerType()),
])

FACT_ATHLETE_COLUMNS = [
    "id_athlete", "id_country", "id_event", "id_date", "id_medal", "is_medalist", "score_pondere",
]
FACT_WORLD_COLUMNS = ["id_country", "id_date"] + COUNT_COLUMNS + INDICATOR_COLUMNS


def dim_athlete(entries: DataFrame) -> DataFrame:
    """Distinct (ID, Name, Sex); the source id is the key and is not promised unique."""
    return entries.select(F.col("ID").alias("id_athlete"), "Name", "Sex").distinct()


def dim_medal(spark: SparkSession) -> DataFrame:
    """The fixed medal dimension with the 3-2-1 weighted score."""
    return spark.createDataFrame(MEDALS, DIM_MEDAL_SCHEMA)


def dim_country(panel: DataFrame) -> DataFrame:
    """Distinct (NOC, region) of the participation panel, numbered in code order."""
    return number_by_key(panel, ["NOC", "region"], "id_country")


def code_keys(d_country: DataFrame) -> DataFrame:
    """One country key per code: the smallest, when a code has several names."""
    return d_country.groupBy("NOC").agg(F.min("id_country").alias("id_country"))


def dim_event(entries: DataFrame) -> DataFrame:
    """Distinct (Event, Season, Sport), numbered by first appearance (smallest line_no)."""
    return number_by_first_seen(entries, ["Event", "Season", "Sport"], "line_no", "id_event")


def dim_date(entries: DataFrame) -> DataFrame:
    """Distinct Games years, numbered by first appearance; seasons share a year."""
    return number_by_first_seen(entries, ["Year"], "line_no", "id_date")


def fact_athlete(
    entries: DataFrame,
    d_athlete: DataFrame | None,
    d_country: DataFrame,
    d_event: DataFrame,
    d_date: DataFrame,
    d_medal: DataFrame,
) -> DataFrame:
    """One row per enriched entry: five keys, the medal flag and the weighted score.

    Keys match exactly, null to null; a miss gives null, and no key adds rows. When ``d_athlete``
    is None it is the person dimension of these same entries: every
    (ID, Name, Sex) then finds exactly its own row, whose key is the ID, so
    the key is taken directly instead of joining the largest dimension.
    """
    rows = entries.select(
        "ID", "Name", "Sex", "NOC", "Event", "Season", "Sport", "Year",
        medal_label("Medal").alias("__medal"),
        is_medal("Medal").alias("is_medalist"),
        medal_score("Medal").cast("int").alias("score_pondere"),
    )
    if d_athlete is None:
        rows = rows.withColumn("id_athlete", F.col("ID"))
    else:
        rows = lookup_key(rows, d_athlete, {"ID": "id_athlete", "Name": "Name", "Sex": "Sex"},
                          "id_athlete", out_col="id_athlete")
    rows = lookup_key(rows, code_keys(d_country), ["NOC"], "id_country")
    rows = lookup_key(rows, d_event, ["Event", "Season", "Sport"], "id_event")
    rows = lookup_key(rows, d_date, ["Year"], "id_date")
    rows = lookup_key(rows, d_medal, {"__medal": "type_medal"}, "id_medal")
    return rows.select(*FACT_ATHLETE_COLUMNS)


def fact_world(panel: DataFrame, d_country: DataFrame, d_date: DataFrame) -> DataFrame:
    """One row per panel row with its country and date keys; measures copied."""
    rows = lookup_key(panel, code_keys(d_country), ["NOC"], "id_country")
    rows = lookup_key(rows, d_date, ["Year"], "id_date")
    return rows.select(*FACT_WORLD_COLUMNS)


@dataclass
class Star:
    """The seven star tables."""

    dim_athlete: DataFrame
    dim_medal: DataFrame
    dim_country: DataFrame
    dim_event: DataFrame
    dim_date: DataFrame
    fact_athlete: DataFrame
    fact_world: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_athlete": self.dim_athlete,
            "dim_medal": self.dim_medal,
            "dim_country": self.dim_country,
            "dim_event": self.dim_event,
            "dim_date": self.dim_date,
            "fact_athlete": self.fact_athlete,
            "fact_world": self.fact_world,
        }
