"""DuckDB reference SQL for validating query results.

A query's reference SQL is ``sql/<query>.sql`` in its package. For estimates and models, the SQL
computes the exact values instead. Any statement may use the shared CTEs in ``functions/sql``, and
all favour clarity and correctness over performance.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the SQL that reproduces ``query`` from the input tables, or None if there is none."""
    package = query.__module__.rpartition(".")[0]
    try:
        return with_shared_ctes(statement(package, query.__name__)) if package else None
    except FileNotFoundError:
        return None


def statement(package: str, name: str) -> str:
    """Read the named SQL statement from a package's ``sql`` directory."""
    return (files(package) / "sql" / f"{name}.sql").read_text("utf-8")


def with_shared_ctes(sql: str) -> str:
    """Wrap a SQL statement in a subquery and prepend the shared CTEs."""
    return f"{statement('roadledger.functions', 'terms')}SELECT * FROM (\n{sql}\n)"
