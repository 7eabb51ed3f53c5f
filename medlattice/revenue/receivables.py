"""Accounts receivable (AR) reports: outstanding balances, aging and deadline compliance."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import MONEY, money_percent, money_sum, percent
from medlattice.functions.dates import REPORTING_PERIOD, Period, add_business_days
from medlattice.operators.grouping import (
    sum_measures,
    report_rank,
    report_running_total,
    report_total,
    spine,
    union_all,
)
from medlattice.revenue import measures, terms

NEXT_STEPS = {
    terms.PENDING: "Follow up",
    terms.DENIED: "Appeal or write off",
    terms.PAID: "Collect underpayment",
}


@dataclass(frozen=True)
class DeadlineRule:
    """A claim that reaches ``at_days`` days past its service date must be decided within ``business_days``."""

    at_days: int = 90
    business_days: int = 10

    def reached_on(self) -> Column:
        return F.date_add("service_date", self.at_days)

    def due_on(self) -> Column:
        return add_business_days(self.reached_on(), self.business_days)

    def is_reached_by(self, as_of: date) -> Column:
        """Check if the claim reaches ``at_days`` by ``as_of``. Compares the raw column to allow predicate pushdown."""
        return F.col("service_date") <= as_of - timedelta(days=self.at_days)


NINETY_DAY_RULE = DeadlineRule()


def ar_aging(
    claims: DataFrame, edges: Sequence[int] = terms.AGE_BUCKET_EDGES
) -> DataFrame:
    """Return open claim counts and unpaid billed and allowed balances per age bucket. Empty buckets show 0."""
    labels = F.lit([*terms.age_bucket_labels(edges), terms.UNKNOWN_AGE_BUCKET])
    bucket_spine = spine(claims.sparkSession, labels, "age_bucket")
    bucket_totals = (
        claims.filter(terms.is_open())
        .groupBy(terms.age_bucket(edges=edges))
        .agg(
            measures.claims().alias("open_claims"),
            measures.balance(),
            money_sum(terms.shortfall()).alias("allowed_balance"),
        )
    )
    return (
        sum_measures(union_all([bucket_totals, bucket_spine]), ["age_bucket"])
        .select(
            F.array_position(labels, F.col("age_bucket"))
            .cast("int")
            .alias("bucket_no"),
            "*",
            report_total("balance").cast(MONEY).alias("total_ar"),
        )
        .withColumn("balance_share", money_percent("balance", "total_ar"))
    )


def daily_ar_aging(
    claims: DataFrame,
    period: Period = REPORTING_PERIOD,
    edges: Sequence[int] = terms.AGE_BUCKET_EDGES,
) -> DataFrame:
    """Return a snapshot of claims awaiting a decision for each day of the period, bucketed by age on that day.

    To avoid exploding claims to one row per day, emit a positive delta when a claim enters a bucket and a
    negative delta when it leaves. A running sum over the date spine then gives the daily totals.
    """
    first_day = F.lit(period.first_day)
    end_exclusive = F.lit(period.last_day + timedelta(days=1))
    pending_intervals = (
        claims.filter(F.col("service_date") <= period.last_day)
        .filter(F.col("decided_date").isNotNull() | terms.is_undecided())
        .groupBy(
            "service_date", F.least("decided_date", end_exclusive).alias("wait_ends")
        )
        .agg(measures.claims(), measures.billed())
    )
    labels = terms.age_bucket_labels(edges)
    bucket_starts = [
        F.date_add("service_date", age) for age in (0, *[edge + 1 for edge in edges])
    ]
    bucket_intervals = [
        F.struct(
            F.lit(label).alias("age_bucket"),
            F.greatest(start, first_day).alias("enters"),
            F.least(next_start, "wait_ends").alias("leaves"),
        )
        for label, start, next_start in zip(
            labels, bucket_starts, [*bucket_starts[1:], end_exclusive]
        )
    ]
    deltas = (
        pending_intervals.select(
            "claims", "billed", F.inline(F.array(*bucket_intervals))
        )
        .filter(F.col("enters") < F.col("leaves"))
        .select(
            "*",
            F.stack(F.lit(2), "enters", F.lit(1), "leaves", F.lit(-1)).alias(
                "report_date", "sign"
            ),
        )
        .filter(period.contains("report_date"))
        .select(
            "report_date",
            "age_bucket",
            *[(F.col("sign") * F.col(c)).alias(c) for c in ("claims", "billed")]
        )
    )
    date_spine = spine(claims.sparkSession, period.starts("day"), "report_date")
    date_bucket_spine = date_spine.withColumn("age_bucket", F.explode(F.lit(labels)))
    return sum_measures(
        union_all([deltas, date_bucket_spine]), ["report_date", "age_bucket"]
    ).select(
        "report_date",
        "age_bucket",
        report_running_total("claims", "report_date", within=["age_bucket"]).alias(
            "waiting_claims"
        ),
        report_running_total("billed", "report_date", within=["age_bucket"])
        .cast(MONEY)
        .alias("billed"),
    )


def stale_claims(
    claims: DataFrame, over_days: int = terms.STALE_AFTER_DAYS
) -> DataFrame:
    """Summarize open claims older than ``over_days`` by status, with the recommended next step."""
    next_steps = [
        F.when(terms.has_status(status), step) for status, step in NEXT_STEPS.items()
    ]
    return (
        claims.filter((F.col("days_in_ar") > over_days) & terms.is_open())
        .groupBy("status")
        .agg(measures.claims(), measures.balance(), measures.paid())
        .withColumn("next_step", F.coalesce(*next_steps, F.lit("Review")))
    )


def underpayments(claims: DataFrame, by: str = "department") -> DataFrame:
    """Rank groups by descending underpayment, with each group's share and cumulative share of the total."""
    sort_order = [F.desc("underpayment"), F.asc_nulls_last(by)]
    grand_total = report_total("underpayment").cast(MONEY)
    running_total = report_running_total("underpayment", *sort_order).cast(MONEY)
    return (
        claims.filter(terms.is_underpaid())
        .groupBy(by)
        .agg(
            measures.claims().alias("underpaid_claims"),
            money_sum(terms.shortfall()).alias("underpayment"),
        )
        .select(
            "*",
            report_rank(*sort_order).alias("rank_no"),
            money_percent("underpayment", grand_total).alias("underpayment_share"),
            money_percent(running_total, grand_total).alias("cumulative_share"),
        )
    )


def deadline_compliance(
    claims: DataFrame,
    as_of: date = REPORTING_PERIOD.last_day,
    rule: DeadlineRule = NINETY_DAY_RULE,
) -> DataFrame:
    """Compute deadline compliance per payer for claims subject to ``rule`` and due before ``as_of``."""
    decided_on = F.col("decided_date")
    due_on = F.col("due_on")
    return (
        claims.filter(
            rule.is_reached_by(as_of)
            & ((decided_on > rule.reached_on()) | terms.is_undecided())
        )
        .withColumn("due_on", rule.due_on())
        .filter(due_on < as_of)
        .groupBy("payer_id")
        .agg(
            F.count("*").alias("reached_90"),
            F.count_if(decided_on <= due_on).alias("on_time"),
            F.count_if(decided_on > due_on).alias("decided_late"),
            F.count_if(decided_on.isNull()).alias("still_pending"),
        )
        .withColumn("compliance_rate", percent("on_time", "reached_90"))
    )
