"""Jobs that ingest claims into stored tables and update them incrementally."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import money_sum
from medlattice.functions.dates import REPORTING_PERIOD, Period
from medlattice.operators.grouping import sum_measures, union_all
from medlattice.operators.versions import latest_per_key
from medlattice.revenue import integrity, terms
from medlattice.revenue.events import (
    CLAIM_VERSION,
    events_to_versions,
    ledger_to_versions,
)
from medlattice.sources import claim_lines, schemas
from medlattice.sources.keyed_table import KeyedTable
from medlattice.sources.scratch import materialize
from medlattice.sources.store import Store
from medlattice.sources.tables import read_parquet


def loaded_claims(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of claims ingested from external offices' files, partitioned by service month."""
    return KeyedTable(
        Store(spark, location),
        "claims",
        "claim_id",
        version=("line_id",),
        partition_by="service_month",
    )


def load_claim_files(spark: SparkSession, source: str, location: str) -> KeyedTable:
    """Upsert raw CSV lines into ``claims``, partitioned by service month, and append malformed ones to ``quarantine``.

    For each claim, the valid line with the highest ``line_id`` across all loads is kept, so reloading a file is
    idempotent. Subsequent loads write only the claims they contain.
    """
    is_rejected = F.col("verdict").isin(*claim_lines.REJECTION_REASONS)
    parsed = claim_lines.parse_claim_lines(
        read_parquet(spark, source, schemas.CLAIM_EXPORTS)
    )
    parsed = materialize(
        parsed.withColumn("line_text", F.when(is_rejected, F.col("line_text"))),
        "claim-lines",
    )
    valid_lines = parsed.filter(F.col("verdict") == claim_lines.GOOD)
    rejected_lines = parsed.filter(is_rejected).select(
        *schemas.CLAIM_EXPORTS, "verdict"
    )
    claims = loaded_claims(spark, location)
    with claims.store.transaction() as store:
        claims.upsert(
            valid_lines.select(*schemas.CLAIMS, "line_id", terms.service_month())
        )
        if "quarantine" in store:
            rejected_lines = rejected_lines.join(
                store.read("quarantine"), "line_id", "left_anti"
            )
        store.append("quarantine", rejected_lines)
    return claims


def reconcile_claim_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by load outcome and the total billed amount of its loaded lines."""
    status = F.col("verdict")
    parsed = claim_lines.parse_claim_lines(lines).select(
        "file_name", "line_id", "verdict", "claim_id", "billed_amount"
    )
    parsed = materialize(parsed, "claim-lines")
    excluded_statuses = (claim_lines.SKIPPED, *claim_lines.REJECTION_REASONS)
    status_counts = parsed.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        *[
            F.count_if(status == name).alias(name)
            for name in (*excluded_statuses, claim_lines.GOOD)
        ],
    )
    loaded_totals = (
        latest_per_key(
            parsed.filter(status == claim_lines.GOOD).drop("verdict"),
            "claim_id",
            ["line_id"],
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("loaded"),
            money_sum("billed_amount").alias("loaded_billed"),
        )
    )
    superseded = (F.col(claim_lines.GOOD) - F.col("loaded")).alias("superseded")
    totals = sum_measures(union_all([status_counts, loaded_totals]), ["file_name"])
    return totals.select(
        "file_name",
        "line_count",
        *excluded_statuses,
        superseded,
        "loaded",
        "loaded_billed",
    )


def validate_ledger(
    claims: DataFrame, payers: DataFrame, output: str, period: Period = REPORTING_PERIOD
) -> Store:
    """Publish ``failures`` (invalid claims and the rules they violate) and a per-rule ``summary``."""
    with Store(claims.sparkSession, output).transaction() as store:
        store.replace("failures", integrity.find_invalid_claims(claims, payers, period))
        store.replace(
            "summary",
            integrity.summarize_rule_violations(store.read("failures"), claims.count()),
        )
    return store


def claim_ledger(spark: SparkSession, location: str) -> KeyedTable:
    """Return the ledger, partitioned by service month. Voided claims remain as tombstones to supersede late events."""
    return KeyedTable(
        Store(spark, location),
        "ledger",
        "claim_id",
        CLAIM_VERSION,
        partition_by="service_month",
    )


def update_ledger(
    ledger: KeyedTable, claims: DataFrame, event_batches: Iterable[DataFrame]
) -> None:
    """Initialize the ledger from ``claims`` if it does not exist, then upsert each batch of change events.

    Each batch is committed separately without rewriting existing files, so the ledger stays readable throughout.
    Events do not include the biller's note, so each claim's existing note is preserved.
    """
    if not ledger.exists():
        ledger.create(ledger_to_versions(claims).select("*", terms.service_month()))
    for events in event_batches:
        ledger.upsert(events_to_versions(events).select("*", terms.service_month()))


def current_claims(ledger: KeyedTable) -> DataFrame:
    """Return non-voided claims, each with the ID of the last event that updated it, if any."""
    return (
        ledger.read()
        .filter(~F.col("is_voided"))
        .select(*schemas.CLAIMS, "last_event_id")
    )
