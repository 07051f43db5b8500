"""The nine dashboard KPIs, sliceable by any mix of star attributes.

The two facts have different grains (an entry, a country-year), so each is
aggregated alone per group and only the two small results are joined.
Joining the facts row by row would weight averages and inflate sums by the
number of entries. Country and date attributes group and filter both facts;
athlete, event and medal attributes only apply to the entry fact, and the
country-year values are then taken over all (filtered) country-years.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..domain import KPI_COLUMNS
from ..functions.expressions import safe_ratio
from ..operators.sizing import sized_broadcast
from .star import Star

# Sliceable attribute -> the dimension that carries it.
ATTRIBUTE_DIMENSION = {
    "NOC": "country",
    "region": "country",
    "Year": "date",
    "Event": "event",
    "Season": "event",
    "Sport": "event",
    "type_medal": "medal",
}
# Attributes carried by the entry fact itself.
FACT_ATTRIBUTES = {"id_athlete"}
# Dimensions shared by the country-year fact.
WORLD_DIMENSIONS = {"country", "date"}

_DIM_KEYS = {"country": "id_country", "date": "id_date", "event": "id_event", "medal": "id_medal"}


def _dims(star: Star) -> dict[str, DataFrame]:
    return {"country": star.dim_country, "date": star.dim_date, "event": star.dim_event,
            "medal": star.dim_medal}


def _check(attrs: Sequence[str]) -> None:
    for a in attrs:
        if a not in ATTRIBUTE_DIMENSION and a not in FACT_ATTRIBUTES:
            raise ValueError(f"cannot slice by {a!r}")


def _with_attributes(fact: DataFrame, star: Star, attrs: Sequence[str]) -> DataFrame:
    """Fact rows with the named attributes of their dimensions (a miss gives nulls)."""
    needed: dict[str, list[str]] = {}
    for a in attrs:
        if a in ATTRIBUTE_DIMENSION:
            needed.setdefault(ATTRIBUTE_DIMENSION[a], []).append(a)
    dims = _dims(star)
    out = fact
    for dim_name, cols in needed.items():
        key = _DIM_KEYS[dim_name]
        side = sized_broadcast(dims[dim_name].select(F.col(key).alias("__dk"), *dict.fromkeys(cols)))
        out = out.join(side, out[key] == side["__dk"], "left").drop("__dk")
    return out


def _filter(df: DataFrame, where: Mapping[str, object], attrs: Sequence[str]) -> DataFrame:
    for a in attrs:
        v = where[a]
        values = list(v) if isinstance(v, (list, tuple, set, frozenset)) else [v]
        df = df.filter(F.col(a).isin(values))
    return df


def entry_sums() -> list[Column]:
    return [
        F.sum("is_medalist").cast("bigint").alias("total_medals"),
        F.sum("score_pondere").cast("bigint").alias("weighted_score"),
    ]


def entry_measures() -> list[Column]:
    return [*entry_sums(), F.count_distinct("id_athlete").cast("bigint").alias("athletes")]


def world_measures() -> list[Column]:
    return [
        F.avg(F.col("per_pop_urbaine") / F.lit(100.0)).alias("u"),
        F.avg("per_Pop15_64").alias("p"),
        F.avg("per_Crois_PIB").alias("g"),
        F.avg("Population_Totale").alias("t"),
        F.sum("nbr_partic_femmes").cast("bigint").alias("fem"),
        F.sum("nbr_partic_hommes").cast("bigint").alias("men"),
    ]


WORLD_VALUES = ["u", "p", "g", "t", "fem", "men"]


def kpi_columns() -> list[Column]:
    """The nine KPIs from the entry measures and the country-year values."""
    return [
        F.col("total_medals"),
        F.col("weighted_score"),
        safe_ratio("total_medals", "u").alias("medals_per_urban_share"),
        safe_ratio("athletes", "p").alias("athletes_per_working_age"),
        safe_ratio("total_medals", "g").alias("medals_per_gdp_growth"),
        safe_ratio("total_medals", "p").alias("medals_per_working_age"),
        safe_ratio("fem", "p").alias("female_participation"),
        safe_ratio("men", "p").alias("male_participation"),
        safe_ratio("weighted_score", "t").alias("score_per_capita"),
    ]


def slice_kpis(
    star: Star,
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
    kpis: Sequence[str] | None = None,
) -> DataFrame:
    """KPIs grouped by ``by`` and filtered by ``where`` (attribute -> value or values).

    One row per group present in the filtered entry fact. Attributes of the
    country and date dimensions group and filter the country-year fact too;
    the rest apply to the entry fact only.
    """
    by = list(by)
    where = dict(where or {})
    _check(by + list(where))
    world_by = [a for a in by if ATTRIBUTE_DIMENSION.get(a) in WORLD_DIMENSIONS]
    world_where = [a for a in where if ATTRIBUTE_DIMENSION.get(a) in WORLD_DIMENSIONS]

    a_rows = _filter(_with_attributes(star.fact_athlete, star, by + list(where)), where, list(where))
    a_res = a_rows.groupBy(*by).agg(*entry_measures())

    w_rows = _filter(_with_attributes(star.fact_world, star, world_by + world_where), where, world_where)
    if world_by:
        w_res = w_rows.na.drop(subset=world_by).groupBy(*world_by).agg(*world_measures())
        w_res = w_res.select(*[F.col(a).alias(f"__w_{a}") for a in world_by], *WORLD_VALUES)
        cond = [F.col(a).eqNullSafe(F.col(f"__w_{a}")) for a in world_by]
        combined = a_res.join(w_res, cond, "left")
    else:
        total = w_rows.agg(F.struct(*world_measures()).alias("w")).select("w").scalar()
        combined = a_res.select("*", total.alias("__w")).select(
            *a_res.columns, *[F.col(f"__w.{v}").alias(v) for v in WORLD_VALUES]
        )
    out = combined.select(*[F.col(a) for a in by], *kpi_columns())
    if kpis is not None:
        out = out.select(*by, *kpis)
    return out


def _people_per_level(entries: DataFrame, levels: Mapping[str, Sequence[str]], attrs: Sequence[str]) -> DataFrame:
    """(__level, __p_<attribute>.., athletes): different people in each group of each level.

    The rows are reduced to one per person before they are multiplied by the
    levels, and then only counts are grouped.
    """
    people = entries.where("id_athlete is not null").groupBy("id_athlete").agg(F.collect_set(F.struct(*attrs)).alias("found"))

    def groups_of(name: str, by: Sequence[str]) -> Column:
        group = lambda g: F.struct(F.lit(name).alias("__level"), *[F.when(F.lit(a in by), g[a]).alias(f"__p_{a}") for a in attrs])
        return F.array_distinct(F.transform("found", group))

    member_of = F.concat(*[groups_of(name, by) for name, by in levels.items()])
    return people.select(F.inline(member_of)).groupBy("__level", *[f"__p_{a}" for a in attrs]).agg(F.count("*").alias("athletes"))


def drill_kpis(star: Star, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """The nine KPIs of several levels in one result, each fact read once for all of them.

    ``levels`` names each level's attributes, which must be of the country or
    date dimension. One row per level and group, equal to the row that
    ``slice_kpis`` gives; attributes by which a level does not group are null.
    """
    attrs = [*dict.fromkeys(a for by in levels.values() for a in by)]
    for a in attrs:
        if ATTRIBUTE_DIMENSION.get(a) not in WORLD_DIMENSIONS:
            raise ValueError(f"cannot drill by {a!r}")
    sets = [[F.col(a) for a in by] for by in levels.values()]
    # grouping_id has a bit for each attribute by which a row is not grouped, the first one highest
    names = {sum(2**k for k, a in enumerate(reversed(attrs)) if a not in by): name for name, by in levels.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.grouping_id().cast("int"))

    def groups(rows: DataFrame, measures: list[Column]) -> DataFrame:
        return rows.groupingSets(sets, *[F.col(a) for a in attrs]).agg(
            level.alias("level"), *[F.grouping(a).alias(f"__all_{a}") for a in attrs], *measures
        )

    entries = _with_attributes(star.fact_athlete, star, attrs)
    people = _people_per_level(entries, levels, attrs)
    same = [F.col("level") == F.col("__level"), *[F.col(a).eqNullSafe(F.col(f"__p_{a}")) for a in attrs]]
    results = groups(entries, entry_sums()).join(people, same, "left").select(
        "level", *attrs, "total_medals", "weighted_score", F.coalesce("athletes", F.lit(0)).alias("athletes")
    )
    world = groups(_with_attributes(star.fact_world, star, attrs), world_measures())
    for a in attrs:  # country-years without the attribute belong to none of its groups
        world = world.where(F.col(a).isNotNull() | (F.col(f"__all_{a}") == 1))
    world = world.select(F.col("level").alias("__level"), *[F.col(a).alias(f"__w_{a}") for a in attrs], *WORLD_VALUES)
    same = [F.col("level") == F.col("__level"), *[F.col(a).eqNullSafe(F.col(f"__w_{a}")) for a in attrs]]
    return results.join(world, same, "left").select("level", *attrs, *kpi_columns())


__all__ = ["slice_kpis", "drill_kpis", "KPI_COLUMNS", "ATTRIBUTE_DIMENSION"]
