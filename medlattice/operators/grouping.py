"""Aggregation helpers that minimize shuffle size and avoid sending a skewed group to a single task."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import zero_if_null
from medlattice.functions.columns import ColumnOrName

NUM_SALTS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_measures(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Sum pre-aggregated measures by key, preserving their types. Measures default to all non-key columns."""
    dtypes = dict(totals.dtypes)
    measures = measures or [name for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(
        *[zero_if_null(F.sum(name)).cast(dtypes[name]).alias(name) for name in measures]
    )


def subtotals(df: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Roll up pre-aggregated rows to several grains, given as a mapping of grain name to key columns.

    The ``grain`` column distinguishes a subtotal from a group with a null key. A grain without keys always yields
    one row. Unlike ``rollup`` on raw rows, this processes each raw row once rather than once per grain.
    """
    keys = list(
        dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    )
    measures = [name for name in df.columns if name not in keys]
    grain_dfs = (
        sum_measures(df, grains[grain], measures).withColumn("grain", F.lit(grain))
        for grain in grains
    )
    return union_all(grain_dfs).select("grain", *keys, *measures)


def spine(spark: SparkSession, values: Column, name: str) -> DataFrame:
    """Return one row per element of a constant array, so a report can include rows that have no data."""
    return spark.range(1, numPartitions=1).select(F.explode(values).alias(name))


def totals_with_distinct(
    df: DataFrame,
    keys: Sequence[str],
    distinct_count: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return an exact distinct count per group, followed by the other aggregates.

    A single ``agg`` would shuffle every ID with its own partial result for each aggregate. Computing the distinct
    count separately shuffles the IDs without those partial results.
    """
    union_df = union_all(
        [df.groupBy(*keys).agg(distinct_count), df.groupBy(*keys).agg(*aggregates)]
    )
    return union_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in union_df.columns[len(keys) :]]
    )


def overlapping_totals(
    df: DataFrame,
    cell: Column,
    groups_of: Callable[[Column], Column],
    totals: Sequence[Column],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Compute totals and exact distinct counts for overlapping groups, such as those of a cube.

    ``cell`` is a struct of the finest-grain dimensions, and ``groups_of`` maps it to the array of group structs
    that contain it. ``distinct_counts`` maps each output column name to an ID column.

    A cube with a distinct count shuffles every row once per grouping set. This shuffles each ID once, with the set
    of cells it occurs in, which is bounded by the size of the report. IDs with the same set are counted together,
    and only those counts are exploded across the groups.
    """
    cell_totals_df = df.groupBy(cell.alias("_cell")).agg(*totals)
    partial_dfs = [
        cell_totals_df.withColumn("_group", F.explode(groups_of(F.col("_cell")))).drop(
            "_cell"
        )
    ]
    for name, id_column in distinct_counts.items():
        groups = F.array_distinct(
            F.flatten(F.transform("_cells", lambda x: groups_of(x)))
        )
        partial_dfs.append(
            df.filter(F.col(id_column).isNotNull())
            .groupBy(id_column)
            .agg(F.sort_array(F.collect_set(cell)).alias("_cells"))
            .groupBy("_cells")
            .agg(F.count("*").alias(name))
            .select(F.explode(groups).alias("_group"), name)
        )
    return (
        sum_measures(union_all(partial_dfs), ["_group"])
        .select("_group.*", "*")
        .drop("_group")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    facts: Sequence[Column],
    spread_by: str,
    having: Column,
) -> DataFrame:
    """Add the group aggregates in ``facts`` to every row, using a salted join instead of an unordered window.

    Only groups that satisfy ``having`` are joined back; other rows, and those with a null key, get nulls. The salt
    is derived from the ``spread_by`` column, and a group's aggregates are replicated only for the salts it uses,
    so a skewed group is joined across many tasks while a two-row group needs at most two copies.
    """
    salted_df = _with_salt(df, spread_by)
    aggregates_df = (
        salted_df.groupBy(*keys)
        .agg(*facts, F.collect_set("_salt").alias("_salt"))
        .filter(having)
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted_df.join(aggregates_df, [*keys, "_salt"], "left").drop("_salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup table of any size, salting to handle key skew. The lookup must have one row per key."""
    salted_df = _with_salt(df, spread_by)
    salted_keys_df = salted_df.select(*keys, "_salt").distinct()
    return salted_df.join(
        lookup_df.join(salted_keys_df, list(keys)), [*keys, "_salt"], "left"
    ).drop("_salt")


def report_total(measure: ColumnOrName, *within: str) -> Column:
    """Sum a measure over the rows of an aggregated report. Avoid on raw rows: it uses one task per group."""
    return F.sum(measure).over(Window.partitionBy(*within))


def report_rank(*order_by: ColumnOrName, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number in an aggregated report. For raw rows use ``number_rows``."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def report_running_total(
    measure: ColumnOrName, *order_by: ColumnOrName, within: Sequence[str] = ()
) -> Column:
    """Return a measure's running total in an aggregated report. For raw rows use ``running_totals``."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    return F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
