"""Discover the predefined queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from loadlens.plans import (
    demand,
    downloads,
    forecasts,
    growth,
    loading,
    models,
    quality,
    refreshes,
    steps,
    streams,
)

MODULES = (
    downloads,
    loading,
    quality,
    demand,
    growth,
    forecasts,
    models,
    refreshes,
    streams,
    steps,
)

_SQL_DIR = files("loadlens.plans") / "sql"


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file. Approximate queries and trained models have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB statement that computes the query from the input tables, independently of Spark.

    A SQL file may reference other files by name. These dependencies are prepended as common table expressions.
    """
    statements: dict[str, str] = {}

    def load_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency not in statements and has_sql(dependency):
                load_cte(dependency)
        statements[cte_name] = sql

    load_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
