"""The retail jobs, composed from the generic operators.

``reference_sql(name)`` returns the DuckDB statement that states, over the
raw tables, what a job computes; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
