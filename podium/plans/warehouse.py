"""The whole warehouse over one landing folder, built lazily table by table.

Tables that several builders read (the parsed indicator panel, the enriched
entries, the participation panel, the numbered dimension members) are
materialized once in the shared checkpoint folder; the rest stay lazy so Catalyst can prune and push down into them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.sizing import materialize
from ..sources import tables as raw
from . import codes, entries, indicators, panel, star


class Warehouse:
    """Builders of every warehouse table from the four raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        athlete_events: DataFrame,
        noc_regions: DataFrame,
        indicator_pages: DataFrame,
        noc_iso_map: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.athlete_events = athlete_events
        self.noc_regions = noc_regions
        self.indicator_pages = indicator_pages
        self.noc_iso_map = noc_iso_map

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> "Warehouse":
        """Warehouse over the raw tables of ``base_dir``, read with declared schemas."""
        return cls(
            spark,
            raw.read_entries(spark, base_dir),
            raw.read_codes(spark, base_dir),
            raw.read_pages(spark, base_dir),
            raw.read_crosswalk(spark, base_dir),
        )

    # indicators
    @cached_property
    def indicator_records(self) -> DataFrame:
        return indicators.indicator_records(self.indicator_pages)

    @cached_property
    def indicator_panel(self) -> DataFrame:
        return materialize(indicators.indicator_panel(self.indicator_pages), "worldbank_indic")

    @cached_property
    def indicator_clean(self) -> DataFrame:
        return materialize(indicators.indicator_clean(self.indicator_panel), "world_clean")

    @cached_property
    def code_clean(self) -> DataFrame:
        return codes.code_clean(self.noc_regions, self.indicator_clean)

    # entries
    @cached_property
    def entry_clean(self) -> DataFrame:
        return entries.entry_clean(self.athlete_events)

    @cached_property
    def entry_enrich(self) -> DataFrame:
        return materialize(self.entry_rows, "merge_athl_reg_clean")

    def keep_entry_columns(self, *columns: str) -> None:
        """Write only ``columns`` of the enriched entries, for a job whose tables need no others."""
        self.entry_enrich = materialize(self.entry_rows.select(*columns), "merge_athl_reg_clean")

    @property
    def entry_rows(self) -> DataFrame:
        """The enriched entries for a single reader: not written first, so column pruning reaches the scan."""
        return entries.entry_enrich(self.entry_clean, self.code_clean)

    @cached_property
    def participation_panel(self) -> DataFrame:
        return materialize(panel.participation_panel(self.entry_enrich, self.indicator_clean), "merged_athwld")

    def participation_panel_crosswalk(self) -> DataFrame:
        if self.noc_iso_map is None:
            raise ValueError("no code crosswalk was given")
        return panel.participation_panel_crosswalk(self.entry_enrich, self.indicator_clean, self.noc_iso_map)

    # star
    @cached_property
    def dim_athlete(self) -> DataFrame:
        return star.dim_athlete(self.entry_enrich)

    @cached_property
    def dim_medal(self) -> DataFrame:
        return star.dim_medal(self.spark)

    @cached_property
    def dim_country(self) -> DataFrame:
        return star.dim_country(self.participation_panel)

    @cached_property
    def dim_event(self) -> DataFrame:
        return star.dim_event(self.entry_enrich)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.entry_enrich)

    @cached_property
    def fact_athlete(self) -> DataFrame:
        return star.fact_athlete(
            self.entry_enrich, None, self.dim_country, self.dim_event, self.dim_date, self.dim_medal
        )

    @cached_property
    def fact_world(self) -> DataFrame:
        return star.fact_world(self.participation_panel, self.dim_country, self.dim_date)

    @cached_property
    def star(self) -> star.Star:
        return star.Star(
            self.dim_athlete, self.dim_medal, self.dim_country, self.dim_event, self.dim_date,
            self.fact_athlete, self.fact_world,
        )

    def intermediate_tables(self) -> dict[str, DataFrame]:
        """The six intermediate tables under their export names."""
        return {
            "worldbank_indic": self.indicator_panel,
            "world_clean": self.indicator_clean,
            "nocReg_clean": self.code_clean,
            "athlEvent_clean": self.entry_clean,
            "merge_athl_reg_clean": self.entry_enrich,
            "merged_athwld": self.participation_panel,
        }
