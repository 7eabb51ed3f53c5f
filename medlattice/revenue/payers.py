"""Payment performance reports by payer and payer type.

Claims are aggregated before joining the payer table to avoid join skew from high-volume payers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions import display
from medlattice.functions.arithmetic import (
    MONEY,
    money_percent,
    money_sum,
    zero_if_null,
    percent,
)
from medlattice.operators.grouping import report_rank, report_total
from medlattice.revenue import measures, terms


def payer_mix(claims: DataFrame) -> DataFrame:
    """Compute each payer type's share of claim volume and collected revenue."""
    return (
        claims.groupBy("payer_type")
        .agg(measures.claims(), measures.paid())
        .select(
            "payer_type",
            "claims",
            percent("claims", report_total("claims")).alias("claim_share"),
            "paid",
            money_percent("paid", report_total("paid").cast(MONEY)).alias(
                "revenue_share"
            ),
        )
    )


def payer_scorecard(claims: DataFrame) -> DataFrame:
    """Return claim volume, amounts, rates and days in AR per payer type, as numbers and formatted strings."""
    metrics = claims.groupBy("payer_type").agg(
        measures.claims(),
        measures.billed(),
        measures.paid(),
        measures.collection_rate(),
        measures.denial_rate(),
        measures.avg_days_in_ar(),
    )
    return metrics.withColumns(
        {
            "claims_text": display.count_text("claims"),
            "billed_text": display.millions_text("billed"),
            "paid_text": display.millions_text("paid"),
            "collection_rate_text": display.percent_text("collection_rate"),
            "denial_rate_text": display.percent_text("denial_rate"),
            "days_text": display.format_integer("avg_days_in_ar"),
        }
    )


def collection_efficiency(
    claims: DataFrame, payers: DataFrame, by: str = "payer_id"
) -> DataFrame:
    """Rank payers, or the values of another claim column, by ascending net collection rate (paid / allowed).

    The top-ranked payers are candidates for renegotiation. ``payer_name`` is included only when grouping by payer.
    """
    totals = claims.groupBy(by).agg(
        measures.billed(), measures.allowed(), measures.paid()
    )
    sort_order = [
        F.round("net_collection_rate", 6).asc_nulls_last(),
        F.asc_nulls_last(by),
    ]
    label_cols = [by]
    if by == "payer_id":
        totals = totals.join(payers, by, "left")
        label_cols = [by, "payer_name"]
    return totals.select(
        *label_cols,
        "billed",
        "allowed",
        "paid",
        (F.col("allowed") - F.col("paid")).cast(MONEY).alias("recovery_gap"),
        money_percent("allowed", "billed").alias("allowed_rate"),
        money_percent("paid", "allowed").alias("net_collection_rate"),
    ).withColumn("rank_no", report_rank(*sort_order))


def contract_renegotiation_effect(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Compare rates on decided claims with service dates before versus on or after each contract renegotiation."""
    contracts = payers.filter(F.col("renegotiated_on").isNotNull()).select(
        "payer_id", "renegotiated_on"
    )
    daily_totals = (
        claims.filter(
            terms.has_status(terms.PAID, terms.DENIED)
            & F.col("service_date").isNotNull()
        )
        .groupBy("payer_id", "service_date")
        .agg(
            measures.claims(),
            measures.denied(),
            measures.billed(),
            measures.allowed(),
            measures.paid(),
        )
    )
    is_before = F.col("service_date") < F.col("renegotiated_on")
    metrics = {}
    for phase, in_phase in {"before": is_before, "after": ~is_before}.items():
        count, denied = (
            zero_if_null(F.sum(F.when(in_phase, F.col(name))))
            for name in ("claims", "denied")
        )
        billed, allowed, paid = (
            money_sum(name, where=in_phase) for name in ("billed", "allowed", "paid")
        )
        metrics[phase] = {
            "claims": count,
            "allowed_rate": money_percent(allowed, billed),
            "collection_rate": money_percent(paid, billed),
            "denial_rate": percent(denied, count),
        }
    return (
        contracts.join(daily_totals, "payer_id", "left")
        .groupBy("payer_id", "renegotiated_on")
        .agg(
            *[
                metrics[phase][name].alias(f"{name}_{phase}")
                for name in metrics["before"]
                for phase in metrics
            ]
        )
        .withColumn(
            "collection_change",
            F.col("collection_rate_after") - F.col("collection_rate_before"),
        )
    )
