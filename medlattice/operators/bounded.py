"""Size checks for the small results used to build query plans, such as model nodes, categories and months."""

from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Large enough for every month in the years 1 to 9999.
MAX_DISTINCT_VALUES = 120_000
# Maximum number of IDs to inline in an IN predicate; larger sets use a semi join.
MAX_LISTED_IDS = 5_000


class TooManyRowsError(ValueError):
    """Raised when a result exceeds its row limit. Results are never truncated."""


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``TooManyRowsError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(f"There are more than {limit:,} {description}")
    return collected


def broadcast_if_small(rows: DataFrame, limit: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``limit`` rows; otherwise leave it for a shuffle join."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def collect_distinct_values(rows: DataFrame, column: str) -> list[Any]:
    """Collect the distinct values of a partition column, including null."""
    values = collect_bounded(
        rows.select(column).distinct(), MAX_DISTINCT_VALUES, f"values of {column}"
    )
    return [value for (value,) in values]


def build_id_filter(ids_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the IDs in ``ids_df``, which must have a single integer column.

    Small ID sets become an IN predicate, which is pushed down to the scan and enables data skipping on sorted tables.
    """
    (id_col,) = ids_df.columns
    ids = ids_df.dropna().distinct().limit(MAX_LISTED_IDS + 1).collect()
    if len(ids) > MAX_LISTED_IDS:
        return lambda rows: rows.join(ids_df, id_col, "left_semi")
    id_literals = ", ".join(f"{value:d}L" for (value,) in ids)
    return lambda rows: rows.filter(f"{id_col} IN ({id_literals})" if ids else "false")


def isin_null_safe(column: Column, values: Collection[Any]) -> Column:
    """Like ``isin``, but ``None`` in ``values`` matches null."""
    matches_null = column.isNull() if None in values else F.lit(False)
    return (
        column.isin([_literal(value) for value in values if value is not None])
        | matches_null
    )


def _literal(value: Any) -> Column:
    # PySpark cannot pass dates before the year 1000 as date literals, and a mistyped year can easily produce one.
    return (
        F.lit(value.isoformat()).cast("date") if type(value) is date else F.lit(value)
    )
