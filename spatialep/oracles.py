"""Reference SQL restating what some jobs return, for cross-checking in DuckDB.

Each ``<job>.sql`` beside the job's code (in ``sources`` for readers, in
``plans`` for analyses) is a standalone statement over the input tables
(registered as views under their table names) that yields the job's rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Job name to its reference SQL statement."""
    statements = {}
    for package in ("spatialep.sources", "spatialep.plans"):
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                statements[p.name[:-4]] = p.read_text()
    return statements
