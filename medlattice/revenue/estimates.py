"""Metrics computed from sketches and histograms to avoid shuffling the full ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import zero_if_null
from medlattice.operators.grouping import (
    report_running_total,
    report_total,
    spine,
    union_all,
)
from medlattice.revenue import measures, terms

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
HLL_LOG2_REGISTERS = 14


def approx_encounter_counts(
    claims: DataFrame, log2_registers: int = HLL_LOG2_REGISTERS
) -> DataFrame:
    """Estimate distinct encounters and patients per department and month, per department, and overall.

    Sketches are built once at the finest grain and merged for subtotals, so an ID seen in several months counts once.
    """
    ids = {"encounters": "encounter_id", "patients": "patient_id"}
    sketches = claims.groupBy("department", terms.service_month()).agg(
        measures.claims(),
        *[
            F.hll_sketch_agg(column, log2_registers).alias(name)
            for name, column in ids.items()
        ],
    )
    aggs = [
        zero_if_null(F.sum("claims")).alias("claims"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in ids],
    ]
    grains = {
        "month": ["department", "service_month"],
        "department": ["department"],
        "total": [],
    }
    rollups = (
        sketches.groupBy(*keys).agg(*aggs).withColumn("grain", F.lit(grain))
        for grain, keys in grains.items()
    )
    return union_all(rollups).select("grain", *sketches.columns)


def approx_ar_percentiles(claims: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles and maximum of days in AR, per payer and overall.

    Percentiles use the nearest-rank method. Both grains are derived from one histogram with one-day bins,
    so no task processes more than one row per payer and day.
    """
    days = F.col("days_in_ar")
    frequency = F.col("count")
    keys = ["grain", "payer_id"]
    per_payer = (
        claims.filter(days.isNotNull())
        .groupBy(F.lit("payer").alias("grain"), "payer_id", days)
        .count()
    )
    overall = per_payer.groupBy(F.lit("total").alias("grain"), days).agg(
        F.sum(frequency).alias("count")
    )
    counts = {
        "so_far": report_running_total(frequency, days, within=keys),
        "all": report_total(frequency, *keys),
    }
    percentile_conditions = {
        f"p{pct}_days": F.col("so_far") * 100 >= F.col("all") * pct
        for pct in (50, 90, 99)
    }
    return (
        union_all(
            [per_payer, overall, spine(claims.sparkSession, F.lit(["total"]), "grain")]
        )
        .withColumns(counts)
        .groupBy(*keys)
        .agg(
            zero_if_null(F.sum(frequency)).alias("claims"),
            *[
                F.min(F.when(condition, days)).alias(name)
                for name, condition in percentile_conditions.items()
            ],
            F.max(days).alias("max_days"),
        )
    )
