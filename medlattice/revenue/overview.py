"""Executive reports: headline KPIs, revenue leakage and benchmark comparisons."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import MONEY, money_percent, money_sum
from medlattice.functions.columns import is_true
from medlattice.operators.grouping import subtotals, totals_with_distinct
from medlattice.revenue import measures, terms

# Targets in percent: the industry benchmark collection rate and the denial rate targeted by denial prevention.
COLLECTION_BENCHMARK = 65
DENIAL_TARGET = 7
DENIAL_TARGET_BY_PAYER_TYPE = MappingProxyType({"Self-Pay": 12})


def revenue_kpis(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ten headline KPIs, overall or per group."""
    aggregates = [
        measures.claims(),
        measures.billed(),
        measures.allowed(),
        measures.paid(),
        measures.paid().alias("net_revenue"),
        measures.collection_rate(),
        measures.denial_rate(),
        measures.underpayment(),
        measures.avg_days_in_ar(),
    ]
    return totals_with_distinct(claims, by, measures.encounters(), aggregates)


def revenue_funnel(claims: DataFrame) -> DataFrame:
    """Return billed, approved and collected amounts, each with its share of billed and loss from the prior stage."""
    stages = [
        ("Billed", "billed", None),
        ("Approved", "allowed", "billed"),
        ("Collected", "paid", "allowed"),
    ]
    rows = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(amount_col).alias("amount"),
            money_percent(amount_col, "billed").alias("percent_of_billed"),
            (F.col(previous_col) - F.col(amount_col) if previous_col else F.lit(None))
            .cast(MONEY)
            .alias("loss"),
        )
        for stage_no, (stage, amount_col, previous_col) in enumerate(stages, start=1)
    ]
    return claims.agg(measures.billed(), measures.allowed(), measures.paid()).select(
        F.inline(F.array(*rows))
    )


def revenue_leakage(
    claims: DataFrame, by: Sequence[str] = ("department", "payer_type")
) -> DataFrame:
    """Break down leakage (billed minus paid) into six causes that sum exactly to the total."""
    is_decided = is_true(terms.has_status(terms.PAID, terms.DENIED))
    is_preventable = is_true(F.col("denial_reason").isin(*terms.PREVENTABLE_REASONS))
    balance = terms.balance()
    shortfall = terms.shortfall()
    return claims.groupBy(*by).agg(
        money_sum(balance).alias("leakage"),
        money_sum(balance, where=~is_decided).alias("undecided"),
        money_sum(balance - shortfall, where=is_decided).alias("not_approved"),
        measures.underpayment().alias("underpaid"),
        money_sum(
            shortfall, where=terms.has_status(terms.PAID) & (shortfall < 0)
        ).alias("overpaid"),
        money_sum(shortfall, where=terms.is_denied() & is_preventable).alias(
            "preventable_denied"
        ),
        money_sum(shortfall, where=terms.is_denied() & ~is_preventable).alias(
            "other_denied"
        ),
    )


def service_line_rollup(
    claims: DataFrame, benchmark: float = COLLECTION_BENCHMARK
) -> DataFrame:
    """Roll up rates by service line, department and overall, flagging collection rates below the benchmark."""
    keys = ["department", "service_line"]
    detail = claims.groupBy(*keys).agg(
        measures.claims(), measures.denied(), measures.billed(), measures.paid()
    )
    return (
        subtotals(
            detail, {"service_line": keys, "department": ["department"], "total": []}
        )
        .withColumns(measures.rates_from_totals())
        .withColumn("below_benchmark", F.col("collection_rate") < benchmark)
        .drop("denied")
    )


def benchmark_opportunity(
    claims: DataFrame,
    collection_target: float = COLLECTION_BENCHMARK,
    denial_target: float = DENIAL_TARGET,
    denial_target_by_type: Mapping[str, float] = DENIAL_TARGET_BY_PAYER_TYPE,
    by: str = "payer_type",
) -> DataFrame:
    """Estimate the revenue gain from reaching each target, per ``by`` group and overall; 0 if already met.

    The total row is computed from overall sums, so a group that beats a target offsets one that misses it.
    ``denial_target_by_type`` applies only when grouping by payer type.
    """
    detail = claims.groupBy(by).agg(
        measures.claims(),
        measures.denied(),
        measures.billed(),
        measures.allowed(),
        measures.paid(),
    )
    type_targets = denial_target_by_type if by == "payer_type" else {}
    target_overrides = [
        F.when(F.col(by) == payer_type, rate)
        for payer_type, rate in type_targets.items()
    ]
    uncollected = (F.col("billed") * collection_target - F.col("paid") * 100).cast(
        "double"
    ) / 100
    is_on_target = F.col("collection_rate") >= collection_target
    excess_points = F.greatest(
        F.col("denial_rate") - F.col("denial_target"), F.lit(0.0)
    )
    return (
        subtotals(detail, {by: [by], "total": []})
        .withColumns(measures.rates_from_totals())
        .withColumn(
            "denial_target", F.coalesce(*target_overrides, F.lit(denial_target))
        )
        .withColumn(
            "collection_gain",
            F.when(is_on_target, 0.0).otherwise(F.greatest(uncollected, F.lit(0.0))),
        )
        .withColumn(
            "denial_gain",
            F.greatest(F.col("allowed"), F.lit(0)).cast("double") * excess_points / 100,
        )
        .drop("claims", "denied")
    )
