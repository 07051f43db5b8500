"""podium: a Spark warehouse for multi-sport Games entries and country indicators.

The package turns raw competition entry lines, a committee code table and
landed indicator web pages into cleaned tables, a star schema (five
dimensions, two facts) and a KPI and correlation layer on top of it.

Layers:

* ``sources``   declared schemas, raw-table readers, CSV and JSON page parsing
* ``functions`` column expressions (medal normalisation, scores, safe ratios)
* ``operators`` generic DataFrame operators that know no column names
* ``plans``     table builders, KPIs and analyses that hold the domain rules
* ``streaming`` Structured Streaming versions of the entry and page jobs
* ``jobs``      one function per named query, taking ``(spark, base_dir)``
"""

__all__ = ["domain", "session"]
