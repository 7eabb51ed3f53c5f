"""Performance reports by payer and payer type."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.revenue import estimates, payers
from medlattice.sources.tables import read_table


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer type's share of claims and of collected revenue."""
    return payers.payer_mix(read_table(spark, data_dir, "claims"))


def payer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics by payer type, as numbers and as display text."""
    return payers.payer_scorecard(read_table(spark, data_dir, "claims"))


def collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by the share of the approved amount they pay, lowest first."""
    return payers.collection_efficiency(
        read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "payers")
    )


def contract_renegotiation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each renegotiated contract's rates before and after the new terms took effect."""
    claims_df = read_table(spark, data_dir, "claims")
    return payers.contract_renegotiation_effect(
        claims_df, read_table(spark, data_dir, "payers")
    )


def approx_ar_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of days in AR, per payer and overall."""
    return estimates.approx_ar_percentiles(read_table(spark, data_dir, "claims"))
