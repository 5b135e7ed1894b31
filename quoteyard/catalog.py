"""Catalog of named queries and the reference SQL used to cross-check their results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "feed",
    "dividends",
    "tasks",
    "sources",
    "plans",
    "streaming",
    "analytics",
    "models",
)
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the ``queries`` modules' public functions. Each takes a session and a data folder."""
    modules = [import_module(f"quoteyard.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_reference_sql(name: str) -> bool:
    """Return whether a query has reference SQL. HTML, sketch and model queries have none."""
    return name in _find_sql_files()


def load_reference_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which reads views named after the input tables.

    Statements are stored in the ``sql`` folder next to each package's queries. A ``-- uses: a, b``
    line includes other statements as common table expressions.
    """
    sql_files = _find_sql_files()
    ordered_ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        ordered_ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ordered_ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
