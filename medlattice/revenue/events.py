"""Helpers for the billing system's change data capture (CDC) feed, where each event holds the full updated claim."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import ColumnOrName
from medlattice.operators.grouping import sum_measures
from medlattice.sources.keyed_table import KeyedTable
from medlattice.sources.schemas import CLAIM_STATE
from medlattice.sources.store import Store

OPENED = "opened"
DECIDED = "decided"
VOIDED = "voided"

# Ordering columns for claim versions: the greatest takes precedence. Ledger rows have nulls, so they sort first.
CLAIM_VERSION = ("last_event_at", "last_event_id")


def is_event_kind(*kinds: str) -> Column:
    return F.col("event_kind").isin(*kinds)


def first_event_value(kind: str, value: Column) -> Column:
    """Return an aggregate that selects ``value`` from the earliest event of this kind, ordered by time then ID."""
    return F.min_by(
        value, F.when(is_event_kind(kind), F.struct("event_at", "event_id"))
    )


def ledger_to_versions(claims: DataFrame) -> DataFrame:
    """Convert ledger rows to baseline claim versions that any event supersedes."""
    return claims.select(
        "*",
        F.lit(None).cast("timestamp_ntz").alias("last_event_at"),
        F.lit(None).cast("bigint").alias("last_event_id"),
        F.lit(False).alias("is_voided"),
    )


def events_to_versions(
    events: DataFrame, columns: Sequence[str] = tuple(CLAIM_STATE)
) -> DataFrame:
    """Convert events to claim versions with the given columns.

    Voids are kept as tombstones, so a late-arriving older event cannot restore the claim.
    """
    return events.select(
        "claim_id",
        *[name for name in columns if name != "claim_id"],
        F.col("event_at").alias("last_event_at"),
        F.col("event_id").alias("last_event_id"),
        is_event_kind(VOIDED).alias("is_voided"),
    )


def applied_versions(store: Store) -> KeyedTable:
    """Return the state table that tracks the latest version of each claim applied to the store's aggregates."""
    return KeyedTable(
        store, "applied_versions", "claim_id", CLAIM_VERSION, sorted_by="claim_id"
    )


def build_claim_changelog(state_table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Build a changelog with ``sign`` -1 for each superseded claim version and +1 for its replacement.

    ``state_table`` holds the versions already included in the aggregates. Applying the changelog to the aggregates
    matches a full rebuild from the updated ledger. Duplicate and stale versions produce no rows.
    """
    existing = state_table.lookup(incoming.select("claim_id"))
    versions = existing.withColumn("is_known", F.lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    claim = F.struct(*incoming.columns)
    version_key = F.struct(*CLAIM_VERSION)
    return (
        versions.groupBy("claim_id")
        .agg(
            F.max_by(claim, F.when(F.col("is_known"), version_key)).alias("before"),
            F.max_by(claim, version_key).alias("after"),
        )
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            F.stack(F.lit(2), F.lit(-1), "before", F.lit(1), "after").alias(
                "sign", "claim"
            )
        )
        .select("sign", "claim.*")
        .filter(~F.col("is_voided"))
    )


def aggregate_net_changes(
    changelog: DataFrame, keys: Sequence[ColumnOrName], aggs: Sequence[Column]
) -> DataFrame:
    """Compute the net change in each additive aggregate per group from a signed changelog."""
    per_sign = changelog.groupBy("sign", *keys).agg(*aggs)
    key_names = per_sign.columns[1 : 1 + len(keys)]
    measure_names = per_sign.columns[1 + len(keys) :]
    signed = {
        name: F.when(F.col("sign") < 0, -F.col(name)).otherwise(F.col(name))
        for name in measure_names
    }
    return sum_measures(per_sign.withColumns(signed), key_names, measure_names)
