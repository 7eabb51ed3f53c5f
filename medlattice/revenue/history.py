"""Weekly point-in-time KPI snapshots, rebuilt from the ledger and its change feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import MONEY, ratio
from medlattice.operators.grouping import sum_measures, spine, union_all
from medlattice.revenue import measures
from medlattice.revenue.events import VOIDED, is_event_kind

FIRST_WEEK_END = date(2026, 1, 4)
WEEKS = 27
MAX_WEEKS = 61

_METRIC_COLUMNS = [
    "encounter_id",
    "status",
    "days_in_ar",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
]


def weekly_kpi_history(
    claims: DataFrame,
    events: DataFrame,
    first_week_end: date = FIRST_WEEK_END,
    num_weeks: int = WEEKS,
) -> DataFrame:
    """Compute KPIs as of the end of each week, using event time rather than arrival time.

    To avoid replicating claims per week, each version carries a bitmask of the weeks in which it is valid, with
    bit 0 representing the ledger before any event. Versions are aggregated by bitmask, and only those totals are
    exploded into weeks. An encounter is counted in every week in which any of its claims is valid.
    """
    if not 1 <= num_weeks <= MAX_WEEKS:
        raise ValueError(f"One call covers 1 to {MAX_WEEKS} weeks")

    def build_mask(valid_from: Column, valid_to: Column) -> Column:
        return (
            _bit_mask(F.coalesce(valid_to, F.lit(num_weeks + 1)))
            - _bit_mask(valid_from)
        ).alias("weeks")

    week = F.greatest(
        F.ceil(F.datediff("event_at", F.lit(first_week_end)) / 7).cast("int") + 1,
        F.lit(1),
    )
    changes = events.withColumn("week", week).filter(F.col("week") <= num_weeks)
    latest = F.max_by(
        F.struct(*_METRIC_COLUMNS, "event_kind"), F.struct("event_at", "event_id")
    ).alias("claim")
    next_change = F.lead("week").over(Window.partitionBy("claim_id").orderBy("week"))
    updates = (
        changes.groupBy("claim_id", "week")
        .agg(latest)
        .select("claim.*", build_mask(F.col("week"), next_change))
    )
    first_changes = changes.groupBy("claim_id").agg(F.min("week").alias("week"))
    baseline = claims.join(first_changes, "claim_id", "left").select(
        *_METRIC_COLUMNS, build_mask(F.lit(0), F.col("week"))
    )
    versions = baseline.unionByName(
        updates.filter(~is_event_kind(VOIDED)).drop("event_kind")
    )

    totals = versions.groupBy("weeks").agg(
        measures.claims(),
        measures.denied(),
        measures.billed(),
        measures.allowed(),
        measures.paid(),
        measures.underpayment(),
        F.sum("days_in_ar").alias("days"),
        F.count("days_in_ar").alias("claims_with_days"),
    )
    encounters = (
        versions.filter(F.isnotnull("encounter_id"))
        .groupBy("encounter_id")
        .agg(F.bit_or("weeks").alias("weeks"))
    )
    mask_totals = union_all(
        [totals, encounters.groupBy("weeks").agg(F.count("*").alias("encounters"))]
    )
    week_numbers = F.sequence(F.lit(0), F.lit(num_weeks))
    valid_weeks = F.filter(
        week_numbers,
        lambda week_number: F.col("weeks").bitwiseAND(_bit_mask(week_number)) != 0,
    )
    exploded = mask_totals.withColumn("week", F.explode(valid_weeks)).drop("weeks")
    derived_metrics = {
        "avg_days_in_ar": ratio("days", "claims_with_days"),
        **measures.rates_from_totals(),
        "paid_change": (
            F.col("paid") - F.lag("paid").over(Window.orderBy("week"))
        ).cast(MONEY),
    }
    week_end = F.date_add(F.lit(first_week_end), 7 * (F.col("week") - 1)).alias(
        "week_end"
    )
    return (
        sum_measures(
            union_all([exploded, spine(claims.sparkSession, week_numbers, "week")]),
            ["week"],
        )
        .withColumns(derived_metrics)
        .filter(F.col("week") > 0)
        .select(
            week_end,
            "claims",
            "encounters",
            "billed",
            "allowed",
            "paid",
            "underpayment",
            *derived_metrics,
        )
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
