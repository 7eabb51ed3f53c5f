"""Point-in-interval matching that avoids a per-key cross join between dates and periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import zero_if_null
from medlattice.operators.grouping import union_all
from medlattice.operators.ordering import running_totals


def count_covering_periods(
    days_df: DataFrame, periods_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Add a ``periods`` column counting the periods with the same keys that contain each row's ``day``.

    A period runs from ``first_day`` to ``last_day`` inclusive, and is open-ended if ``last_day`` is null. Periods
    with a null start, a null key or an end before their start are ignored, and a null day matches no period. The
    count is a range-partitioned running total over start and end events, so a key may have any number of rows
    and periods.
    """
    start, end = F.col("first_day"), F.col("last_day")
    boundaries = F.stack(
        F.lit(2), start, F.lit(1), F.date_add(end, 1), F.lit(-1)
    ).alias("day", "step")
    deltas_df = (
        periods_df.filter(start <= F.coalesce(end, start))
        .select(*keys, boundaries)
        .dropna()
    )
    events_df = union_all(
        [days_df, deltas_df.groupBy(*keys, "day").agg(F.sum("step").alias("step"))]
    )
    # Boundary events have a null row ID and nulls sort first, so they apply before input rows on the same day.
    counts_df = running_totals(
        events_df,
        {"periods": zero_if_null("step")},
        order_by=["day", row_id],
        group_by=keys,
    )
    return counts_df.filter(F.isnull("step")).select(
        *days_df.columns, F.col("running_periods").alias("periods")
    )
