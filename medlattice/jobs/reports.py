"""Jobs that publish revenue reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import MONEY
from medlattice.operators.bounded import collect_distinct_values, isin_null_safe
from medlattice.operators.grouping import sum_measures, union_all
from medlattice.revenue import measures, terms
from medlattice.revenue.dashboard import PAGES, dashboard_pages
from medlattice.revenue.events import (
    applied_versions,
    build_claim_changelog,
    events_to_versions,
    ledger_to_versions,
    aggregate_net_changes,
)
from medlattice.sources.scratch import materialize
from medlattice.sources.store import Store
from medlattice.sources.tables import read_claims

_MONTHLY_KEYS = ["service_month", "payer_type"]
_REPORT_COLUMNS = [
    "claim_id",
    "service_date",
    "payer_type",
    "status",
    "billed_amount",
    "paid_amount",
]


def refresh_dashboard(
    spark: SparkSession,
    ledger_source: str,
    output: str,
    file_format: str = "parquet",
    **read_options,
) -> Store:
    """Publish one table per dashboard page. ``read_options`` is passed to ``read_claims``.

    All pages are computed by one query over the same files and committed atomically, so they are always consistent.
    """
    pages = materialize(
        dashboard_pages(read_claims(spark, ledger_source, file_format, **read_options)),
        "pages",
    )
    with Store(spark, output).transaction() as store:
        for page in PAGES:
            store.replace(page, pages.filter(F.col("page") == page))
    return store


def read_dashboard(store: Store) -> DataFrame:
    """Return the union of all published dashboard pages."""
    return union_all(store.read(page) for page in PAGES)


def restate_monthly_report(
    store: Store, claims: DataFrame, event_batches: Iterable[DataFrame]
) -> None:
    """Incrementally update ``monthly_report`` with changes made after the ``claims`` ledger was closed.

    The first run also saves an ``as_closed`` snapshot of the report and the claims' reporting columns, sorted by
    claim ID, so later runs never read the ledger. Each batch looks up only its own claims and applies the net
    changes to the affected month partitions, leaving the others untouched. Replaying applied events is a no-op.
    """
    if "monthly_report" not in store:
        with store.transaction():
            store.replace(
                "as_closed",
                claims.groupBy(terms.service_month(), "payer_type").agg(
                    *_monthly_totals()
                ),
            )
            store.replace(
                "monthly_report", store.read("as_closed"), partition_by="service_month"
            )
            applied_versions(store).create(
                ledger_to_versions(claims.select(*_REPORT_COLUMNS))
            )
    for events in event_batches:
        _apply_restatement_batch(store, events)


def read_restatement(store: Store) -> DataFrame:
    """Return totals per month and payer type, at ledger close (``_before``) and as restated (``_after``)."""
    reports = {"before": store.read("as_closed"), "after": store.read("monthly_report")}
    total_cols = [
        name for name in reports["before"].columns if name not in _MONTHLY_KEYS
    ]
    combined = union_all(
        df.withColumnsRenamed({name: f"{name}_{suffix}" for name in total_cols})
        for suffix, df in reports.items()
    )
    totals = sum_measures(
        combined,
        _MONTHLY_KEYS,
        [f"{name}_{suffix}" for name in total_cols for suffix in reports],
    )
    return totals.withColumn(
        "paid_change", (F.col("paid_after") - F.col("paid_before")).cast(MONEY)
    )


def _apply_restatement_batch(store: Store, events: DataFrame) -> None:
    versions_table = applied_versions(store)
    incoming_versions = events_to_versions(events, _REPORT_COLUMNS)
    changelog = build_claim_changelog(versions_table, incoming_versions)
    net_changes = materialize(
        aggregate_net_changes(
            changelog, [terms.service_month(), "payer_type"], _monthly_totals()
        ),
        "changes",
    )
    affected_months = collect_distinct_values(net_changes, "service_month")
    affected_rows = store.read("monthly_report").filter(
        isin_null_safe(F.col("service_month"), affected_months)
    )
    restated = sum_measures(
        affected_rows.unionByName(net_changes), _MONTHLY_KEYS
    ).filter(F.col("claims") > 0)
    with store.transaction():
        store.replace_partitions("monthly_report", affected_months, restated)
        versions_table.upsert(incoming_versions)


def _monthly_totals() -> list[Column]:
    return [measures.claims(), measures.denied(), measures.billed(), measures.paid()]
