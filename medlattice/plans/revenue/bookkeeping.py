"""Claim ledger ingestion, validation and maintenance queries."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.jobs import exchange, ledger, reports
from medlattice.revenue import integrity
from medlattice.sources.scratch import create_scratch_dir
from medlattice.sources.store import Store
from medlattice.sources.tables import split_by_arrival_time, read_table, table_path


def claim_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed claims from raw CSV lines, keeping the latest valid line for each claim."""
    claims = ledger.load_claim_files(
        spark,
        table_path(data_dir, "claim_exports"),
        create_scratch_dir(spark, "claims"),
    )
    return claims.read().drop("service_month")


def claim_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lines of every claim file by load outcome, with a billed control total."""
    return ledger.reconcile_claim_files(read_table(spark, data_dir, "claim_exports"))


def claim_file_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV, JSON and Parquet, and read it back."""
    return exchange.export_files(
        read_table(spark, data_dir, "claims"), create_scratch_dir(spark, "exchange")
    )


def claim_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and dollar amount of claims that violate each data quality rule."""
    claims_df = read_table(spark, data_dir, "claims")
    payers_df = read_table(spark, data_dir, "payers")
    return ledger.validate_ledger(
        claims_df, payers_df, create_scratch_dir(spark, "quality")
    ).read("summary")


def claim_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the ledger batch by batch and return the current claims."""
    ledger_table = ledger.claim_ledger(spark, create_scratch_dir(spark, "ledger"))
    batches = split_by_arrival_time(read_table(spark, data_dir, "claim_events"))
    ledger.update_ledger(ledger_table, read_table(spark, data_dir, "claims"), batches)
    return ledger.current_claims(ledger_table)


def monthly_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly report before and after restating it from the change feed."""
    store = Store(spark, create_scratch_dir(spark, "monthly"))
    events_df = read_table(spark, data_dir, "claim_events")
    reports.restate_monthly_report(
        store, read_table(spark, data_dir, "claims"), [events_df]
    )
    return reports.read_restatement(store)


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claims for the same service and flag duplicate payments."""
    return integrity.duplicate_claims(read_table(spark, data_dir, "claims"))


def encounter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbilled encounters, claims with no matching encounter, and claims with a mismatched patient."""
    encounters_df = read_table(spark, data_dir, "encounters")
    return integrity.encounter_reconciliation(
        encounters_df, read_table(spark, data_dir, "claims")
    )
