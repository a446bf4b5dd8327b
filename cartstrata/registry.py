"""Registry of the built-in queries and the reference SQL that defines their expected results.

Each package defines its queries in ``queries.py`` as functions of a session and a data directory.
Its ``sql`` directory holds independent DuckDB implementations that the tests compare against.
A statement declares its dependencies with a line such as ``-- uses: clean_sales``, or
``-- uses: edited_orders AS basket_orders`` to substitute one for an input table.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from cartstrata.sources.lake import DataLocation

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "reports",
    "audits",
    "analytics",
    "mining",
    "models",
    "streaming",
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"cartstrata.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def supports_snapshot(query: Query) -> bool:
    """Return whether a query also accepts a lake snapshot in place of the data directory."""
    return DataLocation in inspect.get_annotations(query).values()


def get_all_sql() -> dict[str, str]:
    """Return a self-contained statement for each query that has reference SQL."""
    return {
        name: build_sql(name)
        for name in get_all_queries()
        if name in _load_statements()
    }


def build_sql(name: str) -> str:
    """Build the SQL statement ``name``, recursively inlining its dependencies as CTEs."""
    statement = _load_statements()[name]
    ctes = []
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for dependency in line.split(", "):
            source, _, alias = dependency.partition(" AS ")
            ctes.append(f"{alias or source} AS (\n{build_sql(source)})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})\n"


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = [
        resources.files(f"cartstrata.{package}") / "sql" for package in PACKAGES
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
