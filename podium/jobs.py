"""Named jobs: each takes a session and the landing folder of the raw tables
and returns the job's result as a DataFrame.

The landing folder holds ``athlete_events``, ``noc_regions``,
``indicator_pages``, ``noc_iso_map`` and ``games_hosts`` as Parquet. Jobs that build a
warehouse table write it and return it as read back; they write under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .domain import INDICATOR_LABELS
from .plans import analysis, careers, crosswalk, entries, indicators, outlook, panel, performance
from .plans.integrity import star_integrity
from .plans.kpis import drill_kpis, slice_kpis
from .plans.warehouse import Warehouse
from .sources import tables as raw
from .sources.responses import read_responses
from .operators.aggregates import profile, unmatched_keys
from .operators.sizing import materialize, save_table


def _wh(spark: SparkSession, base_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, base_dir)


# indicators --------------------------------------------------------------

def indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide country-year panel built from the landed indicator pages."""
    return save_table(indicators.sort_panel(indicators.indicator_panel(raw.read_pages(spark, base_dir))), "worldbank_indic")


def indicator_files_load(spark: SparkSession, responses: str) -> DataFrame:
    """Wide country-year panel built from a folder of landed response files."""
    pages = read_responses(spark, responses, INDICATOR_LABELS)
    return save_table(indicators.sort_panel(indicators.indicator_panel(pages)), "worldbank_indic")


def indicator_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form: one row per record of the used pages of the seven series."""
    return save_table(indicators.indicator_records(raw.read_pages(spark, base_dir)), "indicator_records", partition_by=("indicator",))


def indicator_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renamed panel without code-less rows, four indicators gap-filled per code."""
    return _wh(spark, base_dir).indicator_clean


def indicator_panel_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """First twenty panel rows in country-name then year order."""
    return indicators.indicator_panel_head(_wh(spark, base_dir).indicator_panel)


def indicator_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per indicator and year: panel rows and rows carrying a value."""
    return indicators.indicator_coverage(_wh(spark, base_dir).indicator_panel)


def indicator_imputation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned indicator: gaps before filling, values filled, gaps left."""
    wh = _wh(spark, base_dir)
    return indicators.indicator_imputation_audit(wh.indicator_panel, wh.indicator_clean)


def indicator_pages_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and record count of every landed indicator page."""
    return indicators.pages_audit(raw.read_pages(spark, base_dir))


def indicator_domain_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned indicator rows whose code and whose year each occur in the panel."""
    from .operators.joins import restrict_to_domains

    wh = _wh(spark, base_dir)
    return restrict_to_domains(wh.indicator_clean, wh.participation_panel, ["NOC", "Year"])


# codes and entries -------------------------------------------------------

def code_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committee codes with names backfilled, unknown and refugee codes dropped."""
    return save_table(_wh(spark, base_dir).code_clean, "nocReg_clean")


def code_clean_from_csv(spark: SparkSession, base_dir: str, codes_csv: str) -> DataFrame:
    """``code_clean`` with the code table read from headered CSV, where ``NA`` marks a gap."""
    wh = _wh(spark, base_dir)
    wh.noc_regions = raw.read_codes_csv(spark, codes_csv)
    return save_table(wh.code_clean, "nocReg_clean")


def entry_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned entry lines."""
    return save_table(entries.entry_clean(raw.read_entries(spark, base_dir)), "athlEvent_clean")


def entry_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned entries with their country name."""
    return save_table(_wh(spark, base_dir).entry_rows, "merge_athl_reg_clean")


def entries_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every broken value-domain rule of every landed line."""
    return save_table(entries.entries_validate(raw.read_entries(spark, base_dir)), "quarantine")


def raw_entries_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and each column's type and non-null count of the landed lines."""
    return profile(raw.read_entries(spark, base_dir))


def age_imputation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ages missing, filled per median level and still missing."""
    return entries.age_imputation_audit(raw.read_entries(spark, base_dir))


def duplicate_entry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed code: lines and the repeats the cleaning removes."""
    return entries.duplicate_entry_report(raw.read_entries(spark, base_dir))


def unmatched_region_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes whose enriched entries still lack a country name."""
    return unmatched_keys(_wh(spark, base_dir).entry_rows, "NOC", "region")


def athlete_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person ids seen with more than one name or sex spelling."""
    return analysis.athlete_id_conflicts(_wh(spark, base_dir).entry_rows)


# participation panel -------------------------------------------------------

def participation_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and male entries per code and Games year with that year's indicators."""
    wh = _wh(spark, base_dir)
    return save_table(panel.participation_panel(wh.entry_enrich, wh.indicator_clean), "merged_athwld")


def participation_panel_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participation panel with indicators looked up through the code crosswalk."""
    return _wh(spark, base_dir).participation_panel_crosswalk()


def codes_without_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel codes whose years find no cleaned indicator row."""
    wh = _wh(spark, base_dir)
    return panel.codes_without_indicators(wh.participation_panel, wh.indicator_clean)


def crosswalk_suggest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator source codes for panel codes that it doesn't know, by country name."""
    wh = _wh(spark, base_dir)
    return crosswalk.crosswalk_suggest(wh.participation_panel, wh.indicator_clean, wh.noc_iso_map)


def female_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and male entries and the female share per Games year."""
    return analysis.female_share_by_year(_wh(spark, base_dir).participation_panel)


# star ----------------------------------------------------------------------

def dim_athlete_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person dimension."""
    return save_table(_wh(spark, base_dir).dim_athlete, "dim_athlete")


def dim_medal_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed medal dimension."""
    return save_table(_wh(spark, base_dir).dim_medal, "dim_medal")


def dim_country_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country dimension numbered in code order."""
    return save_table(_wh(spark, base_dir).dim_country, "dim_country")


def dim_event_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event dimension numbered by first appearance."""
    return save_table(_wh(spark, base_dir).dim_event, "dim_event")


def dim_date_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension numbered by first appearance."""
    return save_table(_wh(spark, base_dir).dim_date, "dim_date")


def fact_athlete_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry fact: five keys, medal flag, weighted score."""
    return save_table(_wh(spark, base_dir).fact_athlete, "fact_athlete")


def fact_world_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-year fact: two keys, participation counts, seven indicators."""
    wh = _wh(spark, base_dir)
    wh.keep_entry_columns("Sex", "NOC", "region", "Year", "line_no")
    return save_table(wh.fact_world, "fact_world")


def star_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and repeated primary keys, null and orphan foreign keys of the star."""
    return star_integrity(_wh(spark, base_dir).star)


# KPIs ----------------------------------------------------------------------

def kpi_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per committee code."""
    return slice_kpis(_wh(spark, base_dir).star, ["NOC"])


def kpi_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per Games year."""
    return slice_kpis(_wh(spark, base_dir).star, ["Year"])


def kpi_by_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per code and Games year."""
    return slice_kpis(_wh(spark, base_dir).star, ["NOC", "Year"])


def kpi_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per country name, codes sharing a name pooled."""
    return slice_kpis(_wh(spark, base_dir).star, ["region"])


def kpi_by_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per sport; country-year values over the whole world fact."""
    return slice_kpis(_wh(spark, base_dir).star, ["Sport"])


def kpi_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per season."""
    return slice_kpis(_wh(spark, base_dir).star, ["Season"])


def kpi_by_medal_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per medal type."""
    return slice_kpis(_wh(spark, base_dir).star, ["type_medal"])


def kpi_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per event."""
    return slice_kpis(_wh(spark, base_dir).star, ["Event", "Season", "Sport"])


def kpi_by_country_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per code and sport; country-year values per code."""
    return slice_kpis(_wh(spark, base_dir).star, ["NOC", "Sport"])


def kpi_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs for the whole warehouse."""
    return slice_kpis(_wh(spark, base_dir).star, [])


def kpi_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs in total, per code, per Games year and per code and year."""
    levels = {"total": [], "country": ["NOC"], "year": ["Year"], "country_year": ["NOC", "Year"]}
    return drill_kpis(_wh(spark, base_dir).star, levels)


def kpi_summer_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine KPIs per code over Summer entries; country-year values unfiltered."""
    return slice_kpis(_wh(spark, base_dir).star, ["NOC"], where={"Season": "Summer"})


def kpi_by_athlete_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results per athlete, code and Games year, set against that country's indicators of the year."""
    return slice_kpis(
        _wh(spark, base_dir).star, ["id_athlete", "NOC", "Year"],
        kpis=["total_medals", "weighted_score", "medals_per_urban_share", "medals_per_gdp_growth",
              "medals_per_working_age", "score_per_capita"],
    )


def kpi_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """A dashboard slice: medal KPIs per Summer sport and Games year, medal entries only."""
    return slice_kpis(
        _wh(spark, base_dir).star,
        ["Year", "Sport"],
        where={"Season": "Summer", "type_medal": ["Gold", "Silver", "Bronze"]},
    )


# analyses ------------------------------------------------------------------

def indicator_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of medals, score and participants with each indicator."""
    return analysis.indicator_correlation(_wh(spark, base_dir).star)


def indicator_correlation_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same correlations within each code's country-years."""
    return analysis.indicator_correlation_by_country(_wh(spark, base_dir).star)


def indicator_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each indicator matters: rank correlation, interval of the plain one, and correlation within countries."""
    return analysis.indicator_evidence(_wh(spark, base_dir).star)


def performance_indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One analysis row per country-year: results with the seven indicators."""
    return analysis.performance_indicator_panel(_wh(spark, base_dir).star)


def medal_table_by_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold, silver and bronze counts per code at each Games."""
    return analysis.medal_table_by_games(_wh(spark, base_dir).entry_rows)


def top_countries_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten codes with the highest all-time weighted score."""
    return analysis.top_countries_by_score(_wh(spark, base_dir).star)


def top_countries_by_score_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-scoring codes of each Games year."""
    return analysis.top_countries_by_score_per_year(_wh(spark, base_dir).star)


def athlete_career_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete: entries, Games years, span, medals, golds and score."""
    return analysis.athlete_career_summary(_wh(spark, base_dir).star)


def multi_country_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """People entered under more than one code."""
    return analysis.multi_country_athletes(_wh(spark, base_dir).entry_rows)


def medal_share_by_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each code's share of the medals of a Games year."""
    return analysis.medal_share_by_country_year(_wh(spark, base_dir).star)


def event_lifespan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event: first and last Games year, Games years and entries."""
    return analysis.event_lifespan(_wh(spark, base_dir).star)


def age_profile_by_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age profile per sport and sex of the cleaned entries."""
    return analysis.age_profile_by_sport(entries.entry_clean(raw.read_entries(spark, base_dir)))


def age_quantiles_by_sport_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate age quartiles per sport of the cleaned entries."""
    return analysis.age_quantiles_by_sport_approx(entries.entry_clean(raw.read_entries(spark, base_dir)))


def distinct_athletes_by_year_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct people per Games year."""
    return analysis.distinct_athletes_by_year_approx(_wh(spark, base_dir).entry_rows)


def distinct_athletes_by_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct people and entries per code and Games year."""
    return analysis.distinct_athletes_by_country_year(_wh(spark, base_dir).entry_rows)


def athletes_to_date_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different people per country in, up to and new at each Games year, from stored summaries per code and year."""
    summaries = save_table(analysis.athletes_by_code_year(_wh(spark, base_dir).entry_rows), "athletes_by_code_year")
    return analysis.athletes_to_date_by_region(summaries)


def games_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each Games."""
    return analysis.games_summary(_wh(spark, base_dir).entry_rows)


def female_share_by_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and male entries and the female share per sport and Games year."""
    return analysis.female_share_by_sport(_wh(spark, base_dir).entry_rows)


def medal_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per code, its longest run of wins at consecutive Games of one season."""
    return analysis.medal_streaks(entries.entry_clean(raw.read_entries(spark, base_dir)))


def event_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes, medal winners and concentration of the medals per event and Games."""
    return analysis.event_depth(entries.entry_clean(raw.read_entries(spark, base_dir)))


def medal_at_debut(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of athletes with a medal at their first Games, per sport and sex."""
    return analysis.medal_at_debut(entries.entry_clean(raw.read_entries(spark, base_dir)))


def age_at_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age that wins most medals per sport, sex and decade, and how the mean age moved."""
    return careers.age_at_peak(entries.entry_clean(raw.read_entries(spark, base_dir)))


def team_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of a code's people in a sport who were at its previous Games, beside the medals of both."""
    return careers.team_continuity(entries.entry_clean(raw.read_entries(spark, base_dir)))


def medal_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medals that each code could expect at a season's latest Games, beside the actual and previous ones."""
    wh = _wh(spark, base_dir)
    return outlook.medal_forecast(wh.entry_clean, wh.indicator_clean)


def host_city_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medals per code at each host city's Games beside its average at other Games of the season."""
    return performance.host_city_effect(entries.entry_clean(raw.read_entries(spark, base_dir)), raw.read_hosts(spark, base_dir))


def indicator_change_vs_medals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each indicator between a code's Games beside the change in its medals, then and one Games later."""
    wh = _wh(spark, base_dir)
    return performance.indicator_change_vs_medals(wh.entry_clean, wh.indicator_clean)


def performance_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each indicator adds beside the others to explain the yearly medal score of codes."""
    wh = _wh(spark, base_dir)
    return performance.performance_regression(wh.entry_clean, wh.indicator_clean)


def body_mass_by_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of body-mass index per sport, however many lines a sport has."""
    return analysis.body_mass_by_sport(raw.read_entries(spark, base_dir))


def body_profile_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and quartiles of height, weight and body-mass index per event and sex."""
    lines = raw.read_entries(spark, base_dir)
    return analysis.body_profile_by_event(lines, entries.entry_clean(lines))


# writing jobs ----------------------------------------------------------------

def warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build every warehouse table into a fresh store; row counts read back."""
    from .plans.build import build_warehouse, stored_row_counts
    from .session import work_folder
    from .sources.store import TableStore

    store = TableStore(spark, work_folder(spark, "warehouse"))
    build_warehouse(spark, base_dir, store)
    return stored_row_counts(store)


def csv_warehouse_build(spark: SparkSession, entries_csv: str, codes_csv: str, panel_csv: str) -> DataFrame:
    """Build every warehouse table from landed CSV files into a fresh store; the enriched entries as stored."""
    from .plans.build import build_from_csv
    from .session import work_folder
    from .sources.store import TableStore

    store = TableStore(spark, work_folder(spark, "csv-warehouse"))
    build_from_csv(spark, entries_csv, codes_csv, panel_csv, store)
    return store.read("merge_athl_reg_clean")


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every warehouse table as CSV to a fresh folder; row counts read back."""
    from .plans.publish import export_csv
    from .session import work_folder

    wh = _wh(spark, base_dir)
    wh.entry_clean = materialize(wh.entry_clean, "athlEvent_clean")
    wh.entry_enrich = wh.entry_rows  # looking up names again is cheaper than writing all rows a second time
    tables = dict(wh.intermediate_tables())
    tables["athlEvent_clean"] = wh.entry_clean.drop("line_no")
    tables["merge_athl_reg_clean"] = wh.entry_enrich.drop("line_no")
    tables["worldbank_indic"] = indicators.sort_panel(wh.indicator_panel)
    tables.update(wh.star.tables())
    return export_csv(tables, work_folder(spark, "csv"))


def star_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the seven star tables in the catalog database ``podium_star``."""
    from .plans.publish import publish_star
    from .session import work_folder

    return publish_star(spark, _wh(spark, base_dir).star, "podium_star", work_folder(spark, "catalog"))


# streaming jobs ----------------------------------------------------------------

def _entry_stream(spark: SparkSession, base_dir: str):
    from .streaming.entries import read_entry_stream

    return read_entry_stream(spark, base_dir, "athlete_events.parquet")


def streaming_medal_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medal tally per code over the entry lines read as a stream."""
    from .session import work_folder
    from .streaming.entries import medal_tally

    return medal_tally(spark, _entry_stream(spark, base_dir), work_folder(spark, "medal-tally"))


def streaming_participation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and male line counts per code and year over the entry stream."""
    from .session import work_folder
    from .streaming.entries import participation_counts

    return participation_counts(spark, _entry_stream(spark, base_dir), work_folder(spark, "participation"))


def streaming_entry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken rules of the streamed entry lines, as written to the quarantine table."""
    from .session import work_folder
    from .streaming.entries import quarantine

    return quarantine(spark, _entry_stream(spark, base_dir), work_folder(spark, "quarantine"))


def streaming_dedupe_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct streamed entry line once, as first seen."""
    from .session import work_folder
    from .streaming.entries import first_seen_lines

    return first_seen_lines(spark, _entry_stream(spark, base_dir), work_folder(spark, "dedupe"))


def streaming_indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide indicator panel maintained over the landed pages read as a stream."""
    from .session import work_folder
    from .streaming.indicators import maintain_panel, read_page_stream

    pages = read_page_stream(spark, base_dir, "indicator_pages.parquet")
    return maintain_panel(spark, pages, work_folder(spark, "panel-stream"))
