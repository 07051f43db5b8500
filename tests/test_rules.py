"""Rules that hold whatever the reference SQL says."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import jobs
from podium.operators.sizing import materialize
from podium.plans import  warehouse
from podium.plans.entries import entry_clean
from podium.plans.indicators import indicator_panel
from podium.plans.kpis import slice_kpis
from podium.plans.warehouse import Warehouse
from podium.session import work_folder
from podium.sources import tables as raw
from podium.sources.schemas import RAW_SCHEMAS
from podium.streaming.entries import ALL_BUT_LINE, first_seen_lines, read_entry_stream

from .conftest import tables_dir


class Stopped(Exception):
    """Stands for a run that ends between two writes."""


def test_facts_keep_one_row_per_source_row(spark, data_root):
    wh = Warehouse.from_folder(spark, tables_dir(data_root, "odd"))
    assert wh.dim_country.groupBy("NOC").count().where("count > 1").count() > 0
    assert wh.fact_athlete.count() == wh.entry_enrich.count()
    assert wh.fact_world.count() == wh.participation_panel.count()


def made_up_lines(spark, n: int):
    """Invented entry lines of two sports, each person with one line."""
    line = lambda k: {"ID": k, "Name": f"P {k}", "Sex": "F", "Team": "Aland", "NOC": "AAA", "Games": "2000 Summer", "Year": 2000, "Season": "Summer",
                      "City": "Town", "Sport": f"Sport {k % 2}", "Event": f"Event {k % 2}", "line_no": k}
    return spark.createDataFrame([tuple(line(k).get(c) for c in RAW_SCHEMAS["athlete_events"].names) for k in range(1, n + 1)], RAW_SCHEMAS["athlete_events"])


def test_a_csv_export_writes_the_entries_once_before_their_files(spark, tmp_path, monkeypatch):
    rows = {"noc_regions": [("AAA", "Aland", None)]}
    for name, schema in RAW_SCHEMAS.items():
        table = made_up_lines(spark, 6) if name == "athlete_events" else spark.createDataFrame(rows.get(name, []), schema)
        table.write.parquet(raw.raw_path(str(tmp_path), name))
    written = []
    for module in (jobs, warehouse):
        monkeypatch.setattr(module, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    counts = {r.table_name: r.row_count for r in jobs.csv_export(spark, str(tmp_path)).collect()}
    assert counts["athlEvent_clean"] == counts["merge_athl_reg_clean"] == counts["fact_athlete"] == 6
    assert [name for name in written if "athl" in name.lower() and name != "merged_athwld"] == ["athlEvent_clean"]


def test_the_country_year_fact_writes_only_the_entry_columns_that_it_needs(spark, data_root, monkeypatch):
    written = {}
    monkeypatch.setattr(warehouse, "materialize", lambda df, name: written.update({name: df.columns}) or materialize(df, name))
    jobs.fact_world_build(spark, tables_dir(data_root, "sf0.001"))
    assert written["merge_athl_reg_clean"] == ["Sex", "NOC", "region", "Year", "line_no"]


def test_streaks_count_consecutive_games(spark):
    from podium.plans.analysis import medal_streaks

    # invented entries: AAA wins 3 of 4 Games in a row, BBB misses the middle one
    rows = [("AAA", "Summer", y, "Gold") for y in (2000, 2004, 2012)] + [("BBB", "Summer", y, "gold") for y in (2000, 2012)]
    rows += [("CCC", "Summer", 2000, None)]
    got = {r.NOC: tuple(r)[2:] for r in medal_streaks(spark.createDataFrame(rows, "NOC string, Season string, Year int, Medal string")).collect()}
    assert got == {"AAA": (3, 2000, 2012), "BBB": (1, 2000, 2000)}


def test_named_tables_are_returned_as_written(spark, data_root):
    out = jobs.indicator_records(spark, tables_dir(data_root, "sf0.001"))
    assert "indicator=" in out.select(F.input_file_name()).first()[0]


def test_landed_code_table_in_csv(spark, tmp_path):
    # made-up codes; lines end in a bare carriage return
    path = tmp_path / "codes.csv"
    path.write_bytes('NOC,region,notes\rAAA,"One, ""Two""",NA\rBBB,NA,\rCCC,Ünland,x\r'.encode())
    got = sorted(tuple(r) for r in raw.read_codes_csv(spark, str(path)).collect())
    assert got == [("AAA", 'One, "Two"', None), ("BBB", None, None), ("CCC", "Ünland", "x")]


def test_single_reader_writes_no_entries(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    read = jobs.medal_table_by_games(spark, folder).inputFiles()
    assert any("athlete_events" in f for f in read) and not any("merge_athl_reg_clean" in f for f in read)


def test_slice_of_one_athlete_with_chosen_kpis(spark, data_root):
    wh = Warehouse.from_folder(spark, tables_dir(data_root, "sf0.001"))
    score = F.expr("CASE lower(trim(Medal)) WHEN 'gold' THEN 3 WHEN 'silver' THEN 2 WHEN 'bronze' THEN 1 ELSE 0 END")
    entries = wh.entry_enrich.withColumn("score", score)
    best = entries.groupBy("ID").agg(F.sum("score").alias("s")).orderBy(F.desc("s"), "ID").first()["ID"]
    want = entries.where(F.col("ID") == best).groupBy("Year").agg(F.count_if(F.col("score") > 0), F.sum("score"))
    got = slice_kpis(wh.star, ["Year"], where={"id_athlete": best}, kpis=["total_medals", "weighted_score"])
    assert got.columns == ["Year", "total_medals", "weighted_score"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_streams_go_on_after_a_restart(spark, data_root):
    lines = raw.read_entries(spark, tables_dir(data_root, "sf0.001"))
    landing, root = work_folder(spark, "stream-landing"), work_folder(spark, "stream-restart")
    cut = lines.agg(F.max("line_no") / 2).first()[0]
    parts = [lines.where(F.col("line_no") <= cut), lines.where((F.col("line_no") > cut) | (F.col("line_no") <= 50))]
    for part in parts:  # the second arrival repeats some lines of the first
        part.write.mode("append").parquet(landing)
        seen = first_seen_lines(spark, read_entry_stream(spark, landing, files_per_batch=1), root)
    want = lines.groupBy(*ALL_BUT_LINE).agg(F.min("line_no").alias("line_no"))
    assert sorted(r.line_no for r in seen.collect()) == sorted(r.line_no for r in want.collect())
