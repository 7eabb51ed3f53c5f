"""Look up predefined queries and their SQL definitions by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = tuple(
    f"medlattice.plans.{domain}" for domain in ("trials", "revenue", "streams")
)
_USES_DIRECTIVE = "-- uses:"


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: f
                for name, f in functions
                if f.__module__ == module.name and not name.startswith("_")
            }
    return queries


def sql_definition(name: str) -> str | None:
    """Return the query as one SQL statement over views named after the tables, or ``None`` if it has no SQL file.

    A file can declare dependencies with a ``-- uses: first, second`` line. They are inlined as CTEs.
    """
    sql = _read_sql_file(name)
    if sql is None:
        return None
    ctes = _resolve_sql_dependencies(sql, {})
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str | None:
    candidates = (files(package) / f"{name}.sql" for package in _PACKAGES)
    return next(
        (file.read_text(encoding="utf-8") for file in candidates if file.is_file()),
        None,
    )


def _resolve_sql_dependencies(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add the dependencies of ``sql`` to ``ctes`` in topological order."""
    lines = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    for name in (name.strip() for line in lines for name in line.split(",")):
        if name not in ctes:
            body = _read_sql_file(name)
            _resolve_sql_dependencies(body, ctes)[name] = body
    return ctes
