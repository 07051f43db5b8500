"""Reference SQL of the jobs, in DuckDB's dialect, over the raw tables as views.

Each ``<query>.sql`` file states what the job of the same name returns. The
shared ``_warehouse.sql`` defines the cleaned tables and the star as CTEs
that the query files build on; ``oracle_queries`` joins them.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "_warehouse.sql"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def compose(body: str) -> str:
    """Complete SQL for one query file's text.

    A file that starts with ``-- uses warehouse`` builds on the shared CTEs:
    its text is either a final SELECT or more CTEs followed by one.
    """
    body = body.strip().rstrip(";")
    if not body.startswith("-- uses warehouse"):
        return body
    prefix = _text(_PREFIX).strip().rstrip(",")
    body = body.split("\n", 1)[1].strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"{prefix}{joiner}{body}"


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    out = {}
    for f in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql") and not f.name.startswith("_"):
            out[f.name[:-4]] = compose(f.read_text(encoding="utf-8"))
    return out
