"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the named query's result directly from the raw
tables, registered as views under their table names.  Tests run the files with
DuckDB and compare them with the Spark jobs.  Queries whose result carries a
run-time stamp or an approximation have no file.  The files in ``over_silver`` take the
cleaned tables instead, registered under the same names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(folder: str = ".") -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package, or in a folder of it."""
    out = {}
    for entry in sorted(resources.files(__name__).joinpath(folder).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
