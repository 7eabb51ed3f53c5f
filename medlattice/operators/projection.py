"""Derive a column from a transformed DataFrame while preserving the original columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame


def with_derived_column(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], derived: Column
) -> DataFrame:
    """Add a named column evaluated on ``transform(df)``, leaving the original columns unchanged.

    ``transform`` must preserve all rows and pass through unknown columns. The originals are copied as top-level
    columns rather than packed in a struct, so Spark can still prune those that are not used downstream.
    """
    aliases = {f"_original_{index}": name for index, name in enumerate(df.columns)}
    transformed_df = transform(
        df.selectExpr("*", *[f"`{name}` AS {alias}" for alias, name in aliases.items()])
    )
    return transformed_df.select(*aliases, derived).withColumnsRenamed(aliases)
