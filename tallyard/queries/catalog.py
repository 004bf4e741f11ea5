"""Discovery of named queries and the DuckDB reference SQL used to cross-check them."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in _import_query_packages()
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def cross_check_sql() -> dict[str, str]:
    """Return the reference SQL for each named query that has a `.sql` file."""
    return {
        name: build_sql_statement(name)
        for name in named_queries()
        if name in _read_sql_files()
    }


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement over the source tables from a `.sql` file.

    A file can select from another file by name. These dependencies are prepended as CTEs.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        table
        for table in _TABLE_NAME_PATTERN.findall(_read_sql_files()[name])
        if table in _read_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for table in deps
                    for cte_name in _resolve_dependencies(table)
                ),
                name,
            ]
        )
    )


@cache
def _read_sql_files() -> dict[str, str]:
    files = [
        file
        for package in _import_query_packages()
        for file in resources.files(package).iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def _import_query_packages() -> list[ModuleType]:
    modules = iter_modules(import_module(__package__).__path__, f"{__package__}.")
    return [import_module(module.name) for module in modules if module.ispkg]
