"""Streaming revenue-cycle metrics and alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medlattice.functions.columns import is_true
from medlattice.operators.grouping import sum_measures
from medlattice.operators.versions import deduplicate_by_key
from medlattice.revenue import measures, terms
from medlattice.revenue.events import (
    DECIDED,
    OPENED,
    VOIDED,
    applied_versions,
    build_claim_changelog,
    events_to_versions,
    is_event_kind,
    ledger_to_versions,
    aggregate_net_changes,
)
from medlattice.sources.keyed_table import KeyedTable
from medlattice.sources.store import Store
from medlattice.streaming.alerts import read_active_alerts, update_alerts
from medlattice.streaming.sinks import (
    batch_no,
    start_transactional_sink,
    start_overwrite_sink,
)

MONTHLY_KPIS = "monthly_kpis"
DAILY_DENIALS = "daily_denials"
AR_AGING = "ar_aging"

# Ten days ahead of the 90-day limit for claims in AR.
WARN_AFTER_DAYS = 80

_LATEST_EVENT_TIME_KEY = "latest_event_at"


def start_monthly_kpis(
    claims: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_kpis`` from an append-only stream of claims. The state is one row per month."""
    kpis = claims.groupBy(terms.service_month()).agg(
        measures.claims(),
        measures.billed(),
        measures.paid().alias("amount_collected"),
        measures.underpayment(),
        measures.collection_rate(),
        measures.denial_rate(),
        measures.avg_days_in_ar(),
    )
    return start_overwrite_sink(kpis, output, MONTHLY_KPIS, interval)


def start_daily_denials(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_denials``: decision and denial metrics by decision date and department."""
    decisions = events.filter(is_event_kind(DECIDED)).select(
        "event_id",
        F.to_date("event_at").alias("decision_day"),
        "department",
        "status",
        "allowed_amount",
    )
    denials = (
        deduplicate_by_key(decisions, "event_id")
        .groupBy("decision_day", "department")
        .agg(
            F.count("*").alias("decisions"),
            measures.denied(),
            measures.denied_amount(),
            measures.denial_rate(),
        )
    )
    return start_overwrite_sink(denials, output, DAILY_DENIALS, interval)


def start_ar_aging(
    claims: DataFrame, events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``ar_aging`` by payer type and age bucket from a ledger snapshot and its change stream.

    The ledger is read only on the first run, to initialize state with the required columns of its open claims.
    Later updates are incremental: each changed claim's previous version is retracted and its new version added.
    """
    columns = [
        "claim_id",
        "payer_type",
        "days_in_ar",
        "status",
        "billed_amount",
        "allowed_amount",
        "paid_amount",
    ]
    store = Store(claims.sparkSession, output)
    if AR_AGING not in store:
        with store.transaction():
            applied_versions(store).create(
                ledger_to_versions(claims.filter(terms.is_open()).select(*columns))
            )
            store.replace(
                AR_AGING,
                applied_versions(store)
                .read()
                .groupBy(*_aging_keys())
                .agg(*_aging_totals()),
            )
    return start_transactional_sink(
        events_to_versions(events, columns), _update_aging, output, interval
    )


def start_ar_alerts(
    events: DataFrame,
    output: str,
    interval: str | None = None,
    warn_after_days: int = WARN_AFTER_DAYS,
) -> StreamingQuery:
    """Raise an alert for each claim that is neither decided nor voided within ``warn_after_days`` of opening.

    Deadlines are compared with the maximum event time seen. An alert is retracted if a late event shows that the
    claim was closed by its deadline.
    """
    opened_event = F.when(
        is_event_kind(OPENED),
        F.struct("event_at", "event_id", "payer_id", "billed_amount"),
    )
    alert_at = F.col("opening.event_at") + F.make_dt_interval(F.lit(warn_after_days))
    timelines = (
        events.groupBy("claim_id")
        .agg(
            F.min(opened_event).alias("opening"),
            F.min(F.when(is_event_kind(DECIDED, VOIDED), F.col("event_at"))).alias(
                "closed_at"
            ),
            F.max("event_at").alias(_LATEST_EVENT_TIME_KEY),
        )
        .select(
            "claim_id",
            "opening.payer_id",
            "opening.billed_amount",
            F.col("opening.event_at").alias("opened_at"),
            alert_at.alias("alert_at"),
            (~is_true(F.col("closed_at") <= alert_at)).alias("stands"),
            _LATEST_EVENT_TIME_KEY,
        )
    )
    return start_transactional_sink(
        timelines, _update_ar_alerts, output, interval, output_mode="update"
    )


def read_ar_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the AR alerts that have been raised and not retracted."""
    return read_active_alerts(Store(spark, output), "claim_id")


def _aging_keys() -> list[Column]:
    return [F.col("payer_type"), terms.age_bucket()]


def _aging_totals() -> list[Column]:
    return [measures.claims().alias("open_claims"), measures.balance()]


def _update_aging(store: Store, arriving: DataFrame) -> None:
    versions_table = applied_versions(store)
    changelog = build_claim_changelog(versions_table, arriving).filter(terms.is_open())
    net_changes = aggregate_net_changes(changelog, _aging_keys(), _aging_totals())
    aging = sum_measures(
        store.read(AR_AGING).unionByName(net_changes), ["payer_type", "age_bucket"]
    )
    store.replace(AR_AGING, aging.filter(F.col("open_claims") > 0))
    versions_table.upsert(arriving)


def _update_ar_alerts(store: Store, changed: DataFrame) -> None:
    """Update alerts for changed claims and for pending claims that became due without a new event of their own.

    Pending claims are stored in a separate table sorted by alert date, so a batch scans only the dates between the
    previous and current maximum event time, then rechecks those claims against their latest timelines.
    """
    previous_time = _timestamp_literal(store.notes.get(_LATEST_EVENT_TIME_KEY))
    store.notes[_LATEST_EVENT_TIME_KEY] = changed.agg(
        F.greatest(F.max(_LATEST_EVENT_TIME_KEY), previous_time).cast("string")
    ).first()[0]
    alert_at = F.col("alert_at")
    is_eligible = F.col("stands")
    latest_time = _timestamp_literal(store.notes[_LATEST_EVENT_TIME_KEY])

    timelines = KeyedTable(
        store, "timelines", "claim_id", ("batch_no",), sorted_by="claim_id"
    )
    pending = KeyedTable(
        store, "waiting", "claim_id", ("batch_no",), sorted_by="alert_day"
    )
    claims = changed = changed.drop(_LATEST_EVENT_TIME_KEY).withColumn(
        "batch_no", batch_no(store)
    )
    if pending.exists():
        candidates = pending.stored_versions().filter(
            F.col("alert_day").between(
                previous_time.cast("date"), latest_time.cast("date")
            )
        )
        newly_due = candidates.filter(
            (alert_at > previous_time) & (alert_at <= latest_time)
        ).join(changed, "claim_id", "left_anti")
        claims = changed.unionByName(timelines.lookup(newly_due.select("claim_id")))
    should_raise = is_eligible & (alert_at <= latest_time)
    may_retract = ~is_eligible & (alert_at <= previous_time)
    update_alerts(store, "claim_id", claims.filter(should_raise | may_retract))
    timelines.upsert(changed)
    alert_day = alert_at.cast("date").alias("alert_day")
    pending.upsert(
        changed.filter(is_eligible & (alert_at > latest_time)).select(
            "claim_id", alert_day, alert_at, "batch_no"
        )
    )


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")
