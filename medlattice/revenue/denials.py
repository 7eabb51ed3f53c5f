"""Claim denial reports by reason, department and payer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import money_sum, percent, ratio
from medlattice.functions.columns import is_true
from medlattice.operators.grouping import (
    report_rank,
    report_running_total,
    report_total,
    subtotals,
)
from medlattice.revenue import measures, terms

TRAINING_TOPICS = 5


def denial_summary(claims: DataFrame) -> DataFrame:
    """Return one row with the denial count, total and mean denied amount, and counts of appeals filed and won."""
    return claims.filter(terms.is_denied()).agg(
        measures.denied(),
        measures.denied_amount(),
        ratio(measures.denied_amount(), measures.denied()).alias("avg_denied_amount"),
        F.count_if(terms.is_appealed()).alias("appealed"),
        F.count_if(terms.is_won_on_appeal()).alias("appeals_won"),
        measures.appeal_success_rate(),
    )


def denial_rates(claims: DataFrame, by: str) -> DataFrame:
    """Rank the groups in column ``by`` by denial rate, with the percentage-point difference from the overall rate."""
    overall_rate = percent(report_total("denied"), report_total("claims"))
    return (
        claims.groupBy(by)
        .agg(measures.claims(), measures.denied(), measures.denial_rate())
        .select(
            "*",
            (F.col("denial_rate") - overall_rate).alias("gap_points"),
            report_rank(F.desc("denial_rate"), F.asc_nulls_last(by)).alias("rank_no"),
        )
    )


def denials_by_payer(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Rank payers by denial rate within each payer type, alongside that type's overall rate.

    The payer type comes from ``payers`` because the value entered on a claim may be wrong.
    """
    per_payer = claims.groupBy("payer_id").agg(
        measures.claims(), measures.denied(), measures.denial_rate()
    )
    type_rate = percent(
        report_total("denied", "payer_type"), report_total("claims", "payer_type")
    )
    rank = report_rank(
        F.desc("denial_rate"), F.asc_nulls_last("payer_id"), within=["payer_type"]
    )
    return per_payer.join(payers, "payer_id", "left").select(
        "payer_id",
        "payer_name",
        "payer_type",
        "claims",
        "denied",
        "denial_rate",
        type_rate.alias("type_denial_rate"),
        rank.alias("rank_no"),
    )


def denial_reasons(claims: DataFrame) -> DataFrame:
    """Rank denial reasons by count and by amount. Shares exclude denials with a null reason."""
    count_order = [F.desc("denied"), "denial_reason"]
    return _aggregate_by_denial_reason(claims).select(
        "*",
        report_rank(*count_order).alias("count_rank"),
        report_rank(F.desc("denied_amount"), "denial_reason").alias("amount_rank"),
        percent("denied", report_total("denied")).alias("denial_share"),
        percent(
            report_running_total("denied", *count_order), report_total("denied")
        ).alias("cumulative_share"),
    )


def department_denial_patterns(
    claims: DataFrame, top_n: int = TRAINING_TOPICS
) -> DataFrame:
    """Return each department's most frequent denial reasons. A ``lift`` above 1 marks an overrepresented reason."""
    department_share = percent("denied", report_total("denied", "department"))
    overall_share = percent(
        report_total("denied", "denial_reason"), report_total("denied")
    )
    return (
        _aggregate_by_denial_reason(claims, "department")
        .select(
            "department",
            "denial_reason",
            report_rank(F.desc("denied"), "denial_reason", within=["department"]).alias(
                "rank_no"
            ),
            "denied",
            "denied_amount",
            department_share.alias("department_share"),
            overall_share.alias("overall_share"),
        )
        .withColumn("lift", ratio("department_share", "overall_share"))
        .filter(F.col("rank_no") <= top_n)
    )


def denial_reason_by_payer(
    claims: DataFrame, payer_types: Sequence[str] = terms.PAYER_TYPES
) -> DataFrame:
    """Pivot denial counts to one row per reason and one column per listed payer type, plus ``other_payers``."""
    payer_type = F.col("payer_type")
    type_counts = [
        F.count_if(payer_type == name).alias(name.lower().replace("-", "_"))
        for name in payer_types
    ]
    other_count = F.count_if(~is_true(payer_type.isin(*payer_types))).alias(
        "other_payers"
    )
    return (
        claims.filter(terms.is_denied())
        .groupBy("denial_reason")
        .agg(*type_counts, other_count, measures.denied())
    )


def preventable_denials(
    claims: DataFrame,
    reasons: Sequence[str] = terms.PREVENTABLE_REASONS,
    by: str = "department",
) -> DataFrame:
    """Compute the count, amount and share of denials with a preventable reason, per group and overall."""
    is_preventable = F.col("denial_reason").isin(*reasons)
    per_group = (
        claims.filter(terms.is_denied())
        .groupBy(by)
        .agg(
            measures.denied(),
            F.count("denial_reason").alias("with_reason"),
            F.count_if(is_preventable).alias("preventable"),
            money_sum("allowed_amount", where=is_preventable).alias(
                "preventable_amount"
            ),
        )
    )
    report = subtotals(per_group, {by: [by], "total": []})
    return report.withColumn("preventable_share", percent("preventable", "with_reason"))


def _aggregate_by_denial_reason(claims: DataFrame, *by: str) -> DataFrame:
    denials_with_reason = claims.filter(
        terms.is_denied() & F.col("denial_reason").isNotNull()
    )
    return denials_with_reason.groupBy(*by, "denial_reason").agg(
        measures.denied(), measures.denied_amount()
    )
