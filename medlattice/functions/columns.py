"""General helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def collection_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal, sending the values in one JVM call. ``lit`` makes several calls per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )


def count_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum(
        (is_true(condition).cast("int") for condition in conditions.values()), F.lit(0)
    )


def prevent_filter_pushdown(column: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Spark pushes a filter below a projection by substituting the projected expression for every reference to it.
    It cannot push the filter below a generator, so a single-element ``explode`` ensures one evaluation per row.
    """
    return F.explode(F.array(column))
