"""Accounts receivable (AR) reports and claim follow-up worklists."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.revenue import receivables, worklists
from medlattice.sources.tables import read_table


def ar_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open claims and their balance by aging bucket."""
    return receivables.ar_aging(read_table(spark, data_dir, "claims"))


def daily_ar_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims awaiting a decision by aging bucket for each day of the reporting period."""
    return receivables.daily_ar_aging(read_table(spark, data_dir, "claims"))


def stale_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open claims older than 120 days by status, with the next action for each."""
    return receivables.stale_claims(read_table(spark, data_dir, "claims"))


def underpayments_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by underpayment relative to the approved amount."""
    return receivables.underpayments(
        read_table(spark, data_dir, "claims"), by="department"
    )


def deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per payer, the share of claims reaching 90 days that were decided within ten business days."""
    return receivables.deadline_compliance(read_table(spark, data_dir, "claims"))


def ar_deadline_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending claims aged 90 days or more, with their due dates."""
    return worklists.ar_deadline_worklist(read_table(spark, data_dir, "claims"))


def underpayment_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all underpaid claims, prioritized for payer follow-up."""
    return worklists.underpayment_worklist(read_table(spark, data_dir, "claims"))


def appeal_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List aged, unappealed denials, ranked by expected recovery on appeal."""
    return worklists.appeal_worklist(read_table(spark, data_dir, "claims"))
