"""Shared fixtures: one local session for the whole run and the test tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from podium.session import local_session

RAW_TABLES = ["athlete_events", "noc_regions", "noc_iso_map", "indicator_pages", "games_hosts"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="podium-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row: tuple) -> tuple:
    # exact columns first, then doubles coarsely rounded, so near-equal rows pair up
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple(float(f"{v:.4g}") if isinstance(v, float) else 0.0 for v in row)
    return exact + tuple(str(a) for a in approx)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets; doubles equal within 1e-7 relative or 1e-9 absolute."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} rows in the SQL result"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. result {bad[0][0]} vs SQL {bad[0][1]}"
