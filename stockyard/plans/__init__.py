"""Workloads: each takes and returns DataFrames; ``queries`` binds them to a data folder.

``plans/sql`` holds DuckDB SQL that states, for tests, what several queries
return over the same tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def query_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return (_SQL / f"{name}.sql").read_text()


def query_sql_names() -> list[str]:
    """Queries whose result is stated by SQL."""
    return sorted(p.stem for p in _SQL.glob("*.sql"))
