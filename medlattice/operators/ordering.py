"""Skew-tolerant row numbers, running totals and lag values.

A standard window sorts each group in a single task. These operators first range-partition the rows into roughly
equal partitions, so a large group spans many of them. The window then runs within each partition, and the
contribution of the group's preceding partitions is joined back. Only a partition's first and last group can cross
a partition boundary, so the joined table has at most two rows per partition, regardless of the number of groups.

``order_by`` must define a total order within each group: end it with a unique column as a tiebreaker.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import zero_if_null
from medlattice.functions.columns import ColumnOrName
from medlattice.sources.scratch import materialize

_PARTITION_ID_COLUMN = "_slice"


def running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total as ``running_<name>`` and its group total as ``total_<name>``."""
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(_PARTITION_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partitioned_df = _join_partition_summaries(
        _materialize_partitions(df.repartitionByRange(*group_by, *order_by)),
        group_by,
        per_slice=[F.sum(measure).alias(name) for name, measure in measures.items()],
        across_slices={
            **{
                f"_earlier_{name}": F.sum(name).over(preceding_window)
                for name in measures
            },
            **{f"_whole_{name}": F.sum(name).over(group_window) for name in measures},
        },
    )
    local_window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_by).orderBy(
        *order_by
    )
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_columns = []
    for name, measure in measures.items():
        running_total = zero_if_null(
            F.sum(measure).over(running_window)
        ) + zero_if_null(f"_earlier_{name}")
        group_total = F.coalesce(
            f"_whole_{name}", F.sum(measure).over(unbounded_window), F.lit(0)
        )
        total_columns += [
            running_total.alias(f"running_{name}"),
            group_total.alias(f"total_{name}"),
        ]
    return partitioned_df.select(*df.columns, *total_columns)


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as ``name``, and the group's row count as ``total_<name>``."""
    if group_by:
        return running_totals(
            df, {name: F.lit(1)}, order_by, group_by
        ).withColumnRenamed(f"running_{name}", name)
    # Without groups, rows can be numbered as each partition is written, which avoids the window and its shuffle.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = _materialize_partitions(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    running_count = F.sum("_rows").over(Window.orderBy(_PARTITION_ID_COLUMN))
    offsets_df = (
        partitioned_df.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .withColumns(
            {
                "_offset": running_count - F.col("_last_place"),
                "_total": F.sum("_rows").over(Window.orderBy()),
            }
        )
    )
    return partitioned_df.join(F.broadcast(offsets_df), _PARTITION_ID_COLUMN).select(
        *df.columns,
        (F.col("_place") + F.col("_offset")).alias(name),
        F.col("_total").alias(f"total_{name}"),
    )


def with_lag(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` from the group's preceding row in ascending order, or null for its first row."""
    values = F.struct(*columns)
    partitioned_df = _join_partition_summaries(
        _materialize_partitions(df.repartitionByRange(*group_by, *order_by)),
        group_by,
        per_slice=[F.max_by(values, F.struct(*order_by)).alias("_last")],
        across_slices={
            "_carried": F.lag("_last").over(
                Window.partitionBy(*group_by).orderBy(_PARTITION_ID_COLUMN)
            )
        },
    )
    local_window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_by).orderBy(
        *order_by
    )
    return partitioned_df.withColumn(
        "_previous", F.coalesce(F.lag(values).over(local_window), "_carried")
    ).select(
        *df.columns,
        *[F.col("_previous")[name].alias(f"previous_{name}") for name in columns],
    )


def _materialize_partitions(partitioned_df: DataFrame) -> DataFrame:
    """Materialize each row's partition ID. Range boundaries are sampled, so recomputing could change them."""
    return materialize(
        partitioned_df.withColumn(_PARTITION_ID_COLUMN, F.spark_partition_id()),
        "slices",
    )


def _join_partition_summaries(
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    per_slice: Sequence[Column],
    across_slices: Mapping[str, Column],
) -> DataFrame:
    """Join window results computed over per-partition aggregates. They are null for single-partition groups."""
    key_aliases = {
        key: f"_key_{index}"
        for index, key in enumerate([_PARTITION_ID_COLUMN, *group_by])
    }
    split_groups_df = (
        partitioned_df.groupBy(*key_aliases)
        .agg(*per_slice)
        .withColumns(
            {
                **across_slices,
                "_slices": F.count("*").over(Window.partitionBy(*group_by)),
            }
        )
        .filter(F.col("_slices") > 1)
        .select(
            *[F.col(key).alias(alias) for key, alias in key_aliases.items()],
            *across_slices,
        )
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return partitioned_df.join(F.broadcast(split_groups_df), join_conditions, "left")
