"""Revenue cycle trend reports."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.revenue import trends
from medlattice.sources.scratch import create_scratch_dir
from medlattice.sources.store import publish
from medlattice.sources.tables import read_table


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly time series for the trend charts."""
    return trends.monthly_trends(read_table(spark, data_dir, "claims"))


def payer_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly time series by payer type for the trend page's payer filter."""
    return trends.monthly_trends(
        read_table(spark, data_dir, "claims"), by=["payer_type"]
    )


def recent_months_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the report for the latest six months, formatted for display."""
    report_df = trends.recent_months_report(read_table(spark, data_dir, "claims"))
    return publish(report_df, create_scratch_dir(spark, "trends"), "recent_months")


def department_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's monthly denial and collection rates with the hospital-wide rates."""
    return trends.department_trends(read_table(spark, data_dir, "claims"))


def quarter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter change in each headline KPI."""
    return trends.period_deltas(read_table(spark, data_dir, "claims"), unit="quarter")


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change in each trend metric over the reporting period."""
    return trends.trend_summary(read_table(spark, data_dir, "claims"))


def immature_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's share of decided claims and flag months that are too recent to evaluate."""
    return trends.immature_months(read_table(spark, data_dir, "claims"))


def resolution_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days from service to decision by decision month and payer type."""
    return trends.resolution_time_trend(read_table(spark, data_dir, "claims"))
