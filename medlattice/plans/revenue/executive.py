"""Executive summary and dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.jobs import reports
from medlattice.revenue import dashboard, estimates, history, overview
from medlattice.sources.scratch import create_scratch_dir
from medlattice.sources.tables import read_table, table_path


def revenue_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard and return its six published pages."""
    store = reports.refresh_dashboard(
        spark, table_path(data_dir, "claims"), create_scratch_dir(spark, "dashboard")
    )
    return reports.read_dashboard(store)


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten headline KPIs over the full ledger."""
    return overview.revenue_kpis(read_table(spark, data_dir, "claims"))


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten headline KPIs formatted as dashboard tiles."""
    return dashboard.kpi_tiles(read_table(spark, data_dir, "claims"))


def dashboard_tile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline, denial and AR tiles with their deltas, as numbers and as display text."""
    return dashboard.kpi_tiles_with_deltas(read_table(spark, data_dir, "claims"))


def weekly_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the headline KPIs as of the end of each week of the change feed."""
    events_df = read_table(spark, data_dir, "claim_events")
    return history.weekly_kpi_history(read_table(spark, data_dir, "claims"), events_df)


def revenue_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, approved and collected revenue, with the loss at each stage."""
    return overview.revenue_funnel(read_table(spark, data_dir, "claims"))


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the gap between billed and collected revenue by cause, department and payer type."""
    return overview.revenue_leakage(read_table(spark, data_dir, "claims"))


def service_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute collection and denial rates by department and service line, with subtotals."""
    return overview.service_line_rollup(read_table(spark, data_dir, "claims"))


def benchmark_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue gain from reaching the collection and denial targets."""
    return overview.benchmark_opportunity(read_table(spark, data_dir, "claims"))


def department_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's revenue gain from reaching the collection and denial targets."""
    return overview.benchmark_opportunity(
        read_table(spark, data_dir, "claims"), by="department"
    )


def dashboard_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every combination of the department, payer type and month filters."""
    return dashboard.dashboard_drilldown(read_table(spark, data_dir, "claims"))


def approx_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct encounter and patient counts by department and month, with subtotals."""
    return estimates.approx_encounter_counts(read_table(spark, data_dir, "claims"))
