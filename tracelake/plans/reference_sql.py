"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is written for DuckDB over the tables registered
as views under their names, and states what the query of the same name
returns. Tests compare every such query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of one query."""
    return resources.files("tracelake.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Query name -> SQL, for every query that has reference SQL."""
    folder = resources.files("tracelake.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
