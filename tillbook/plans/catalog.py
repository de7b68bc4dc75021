"""Discover the named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tillbook.plans import (
    balances,
    estimates,
    feed,
    incremental,
    interest,
    ledger,
    streams,
    versions,
)

AREAS = (ledger, feed, balances, interest, incremental, versions, streams, estimates)

_SQL = resources.files(__package__) / "sql"
_SHARED_TABLES = "shared_tables"


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definitions() -> dict[str, str]:
    """Return reference DuckDB SQL over the input tables for each query with an exact result.

    The SQL favors readability over performance. Tests compare query results against it.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in _SQL.iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name: with_shared_tables(sql_by_name[name])
        for name in sorted(sql_by_name)
        if name != _SHARED_TABLES
    }


def with_shared_tables(query: str) -> str:
    """Prepend the shared table definitions (cleaned feed, history, etc.) to a DuckDB query."""
    shared_sql = (_SQL / f"{_SHARED_TABLES}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
