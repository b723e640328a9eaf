"""Reports and jobs, each a lazy function of DataFrames (or of a table folder).

Beside the code lie ``<query>.sql`` files: the same result stated in plain SQL
over the input tables (DuckDB dialect), used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The SQL statement of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def query_sql_names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
