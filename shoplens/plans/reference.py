"""Reference SQL of the reports, for checking them against an independent engine.

Each ``sql/<report>.sql`` file states what a report returns as plain DuckDB SQL over
the raw tables (registered as views under their table names), written with joins and
distinct counts rather than the per-visit aggregates the Spark plans use.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("shoplens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return (resources.files("shoplens.plans") / "sql" / f"{name}.sql").read_text()
