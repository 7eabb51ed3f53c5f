"""Reference SQL definitions for the corpus queries that can be expressed in SQL."""

from collections.abc import Callable
from importlib.resources import files


def sql_definition_of(query: Callable) -> str | None:
    """Return the query's SQL statement, which reads views named after the tables, or ``None`` if it has none."""
    sql_file = files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
