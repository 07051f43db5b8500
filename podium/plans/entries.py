"""Entry lines: cleaning, enrichment, validation and cleaning audits.

Step order is part of the meaning: medians are taken over all landed lines
before repeats and the unknown and refugee codes are removed, and the sport
median counts the event-year median's fills as values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..domain import (
    AGE_LEVELS, ENTRY_COLUMNS, ENTRY_DEDUPE_KEY, ENTRY_TELLING, EXCLUDED_CODES, MEDAL_SCORES,
    NO_MEDAL, REGION_OVERRIDES, SEASONS, SEXES,
)
from ..functions.expressions import capitalize, truncate_int
from ..operators.aggregates import keep_first
from ..operators.cleaning import exclude_values, fill_constant, override
from ..operators.impute import impute_cascade
from ..operators.joins import enrich
from ..operators.repeats import mark_repeats

LEVEL_FLAGS = ["__filled_event_year", "__filled_sport"]


def filled_entries(raw: DataFrame, flags: bool = False) -> DataFrame:
    """All landed lines with Medal and Age filled and Age truncated to an integer.

    Height, Weight and Games are dropped. With ``flags`` two boolean columns
    mark the lines each median level filled.
    """
    lines = fill_constant(raw.drop("Height", "Weight", "Games"), {"Medal": NO_MEDAL})
    lines = impute_cascade(lines, "Age", AGE_LEVELS, "median", flags=LEVEL_FLAGS if flags else None)
    return lines.withColumn("Age", truncate_int("Age"))


def _by_repeats(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The filled lines that have no repeat, and those that may have one.

    Lines are told apart before they are filled, by the few columns that
    differ between nearly all of them and that filling leaves as they are.
    """
    lines = filled_entries(mark_repeats(raw, ENTRY_TELLING, "__repeat"))
    return lines.where("not __repeat"), lines.where("__repeat")


def entry_clean(raw: DataFrame) -> DataFrame:
    """Cleaned entries: filled, truncated, repeats kept once (smallest line_no),
    unknown and refugee codes removed last."""
    single, others = _by_repeats(raw)
    kept = single.select(*ENTRY_COLUMNS).unionByName(keep_first(others, ENTRY_DEDUPE_KEY, "line_no"))
    return exclude_values(kept, "NOC", EXCLUDED_CODES)


def entry_enrich(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Cleaned entries with the country name of their code; SGP forced to Singapore."""
    named = enrich(entries, codes, "NOC", ["region"])
    return override(named, "NOC", "region", REGION_OVERRIDES)


def age_imputation_audit(raw: DataFrame) -> DataFrame:
    """Lines missing an age, filled per level, and still missing, over all landed lines."""
    lines = filled_entries(raw, flags=True)
    counts = lines.agg(
        F.count_if(F.col(LEVEL_FLAGS[0]) | F.col(LEVEL_FLAGS[1]) | F.col("Age").isNull()).alias("missing_raw"),
        F.count_if(F.col(LEVEL_FLAGS[0])).alias("filled_event_year"),
        F.count_if(F.col(LEVEL_FLAGS[1])).alias("filled_sport"),
        F.count_if(F.col("Age").isNull()).alias("still_missing"),
    )
    stages = ["missing_raw", "filled_event_year", "filled_sport", "still_missing"]
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("lines")) for s in stages
    ]))
    return counts.select(rows.alias("r")).select("r.*")


def duplicate_entry_report(raw: DataFrame) -> DataFrame:
    """Per landed code (null and excluded codes included): lines and repeats removed."""
    single, others = _by_repeats(raw)
    groups = others.groupBy(*ENTRY_DEDUPE_KEY).agg(F.count(F.lit(1)).alias("__n")).select("NOC", "__n")
    return groups.unionByName(single.select("NOC", F.lit(1).alias("__n"))).groupBy("NOC").agg(
        F.sum("__n").cast("bigint").alias("lines"),
        F.sum(F.col("__n") - 1).cast("bigint").alias("removed"),
    )


def validation_rules(lines: DataFrame) -> dict[str, "F.Column"]:
    """Rule name -> condition that is true when a line breaks it."""
    medal = F.col("Medal")
    return {
        "sex": ~F.coalesce(F.col("Sex").isin(SEXES), F.lit(False)),
        "season": ~F.coalesce(F.col("Season").isin(SEASONS), F.lit(False)),
        "medal": medal.isNotNull() & ~F.coalesce(capitalize(medal).isin(list(MEDAL_SCORES)), F.lit(False)),
        "noc": F.col("NOC").isNull(),
        "games": ~F.coalesce(
            F.col("Games") == F.concat(F.col("Year").cast("string"), F.lit(" "), F.col("Season")),
            F.lit(False),
        ),
    }


def broken_rules(lines: DataFrame) -> DataFrame:
    """Lines with an array ``broken`` of the rule names they break (possibly empty)."""
    rules = validation_rules(lines)
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return lines.withColumn("broken", F.filter(names, lambda x: x.isNotNull()))


def entries_validate(raw: DataFrame) -> DataFrame:
    """One row per (line, broken rule); lines breaking nothing give no row."""
    return broken_rules(raw).select("line_no", F.explode("broken").alias("rule"))
