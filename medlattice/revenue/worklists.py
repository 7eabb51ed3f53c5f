"""Claim-level worklists for the billing office. No row limit is applied."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import MONEY, money_percent, zero_if_null, percent
from medlattice.functions.dates import REPORTING_PERIOD
from medlattice.operators.ordering import number_rows, running_totals
from medlattice.revenue import terms
from medlattice.revenue.receivables import NINETY_DAY_RULE, DeadlineRule
from medlattice.sources.scratch import materialize


def ar_deadline_worklist(
    claims: DataFrame,
    as_of: date = REPORTING_PERIOD.last_day,
    rule: DeadlineRule = NINETY_DAY_RULE,
) -> DataFrame:
    """Return pending claims subject to the deadline rule, with their due dates."""
    return (
        claims.filter(terms.has_status(terms.PENDING) & rule.is_reached_by(as_of))
        .select(
            "claim_id",
            "payer_id",
            "department",
            "billed_amount",
            F.datediff(F.lit(as_of), "service_date").alias("age_days"),
            rule.reached_on().alias("day90"),
            rule.due_on().alias("due_date"),
        )
        .withColumn("is_overdue", F.col("due_date") < as_of)
    )


def underpayment_worklist(claims: DataFrame) -> DataFrame:
    """Rank each payer's underpaid claims by descending shortfall, with the cumulative share of the payer's total."""
    underpaid = claims.filter(terms.is_underpaid()).select(
        "claim_id",
        "payer_id",
        "department",
        terms.shortfall().cast(MONEY).alias("shortfall"),
    )
    ranked = running_totals(
        underpaid,
        {"claims": F.lit(1), "shortfall": F.col("shortfall")},
        order_by=[F.desc("shortfall"), "claim_id"],
        group_by=["payer_id"],
    )
    running_shortfall = F.col("running_shortfall").cast(MONEY)
    total_shortfall = F.col("total_shortfall").cast(MONEY)
    return ranked.select(
        *underpaid.columns,
        F.col("running_claims").alias("priority"),
        running_shortfall.alias("running_shortfall"),
        money_percent(running_shortfall, total_shortfall).alias("cumulative_share"),
    )


def appeal_worklist(
    claims: DataFrame, over_days: int = terms.STALE_AFTER_DAYS
) -> DataFrame:
    """Rank unappealed denials older than ``over_days`` by expected recovery.

    Expected recovery uses the historical win rate of appeals with the same denial reason and payer type.
    """
    join_key = F.struct("denial_reason", "payer_type").alias("similarity")
    appeal_history = (
        claims.filter(terms.is_appealed())
        .groupBy(join_key)
        .agg(
            F.count("*").alias("appeals"),
            F.count_if(terms.is_won_on_appeal()).alias("won"),
        )
    )
    candidates = (
        claims.filter(
            terms.is_denied()
            & (F.col("days_in_ar") > over_days)
            & F.col("appeal_outcome").isNull()
        )
        .select("*", join_key)
        # Materialize so Spark knows the history's size and can broadcast it if small, or else split skewed partitions.
        .join(materialize(appeal_history, "appeal-history"), "similarity", "left")
        .select(
            "claim_id",
            "denial_reason",
            "payer_type",
            F.greatest(terms.shortfall(), F.lit(0)).cast(MONEY).alias("at_stake"),
            zero_if_null("appeals").alias("similar_appeals"),
            percent("won", "appeals").alias("win_rate"),
        )
        .withColumn(
            "expected_recovery",
            F.col("at_stake").cast("double") * F.col("win_rate") / 100,
        )
    )
    sort_order = [F.round("expected_recovery", 6).desc_nulls_last(), "claim_id"]
    return number_rows(candidates, "priority", sort_order).drop("total_priority")
