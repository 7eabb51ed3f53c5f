"""Streaming dropout scoring, alerts and model monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medlattice.functions.risk import (
    CONFUSION_COUNTS,
    HIGH,
    confusion_counts,
    confusion_rates,
)
from medlattice.model.definition import DropoutModel
from medlattice.model.explanations import driver_names, top_drivers
from medlattice.model.scoring import score
from medlattice.operators.grouping import sum_measures, union_all
from medlattice.operators.ordering import with_lag
from medlattice.sources.forms import accepted_forms
from medlattice.sources.keyed_table import KeyedTable
from medlattice.sources.store import Store
from medlattice.streaming.alerts import read_active_alerts, update_alerts
from medlattice.streaming.sinks import (
    batch_no,
    start_append_sink,
    start_transactional_sink,
)
from medlattice.trials.cohorts import labelled

SCORES = "scores"
MONTHLY_PERFORMANCE = "monthly_performance"


def start_scoring(
    deliveries: DataFrame, model: DropoutModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each accepted form's score and top drivers to ``scores``, ignoring duplicate deliveries."""
    scores = score(accepted_forms(deliveries), model, explain=True).select(
        "form_id",
        "participant_id",
        "probability",
        "prediction",
        "risk_bucket",
        driver_names(top_drivers(model)).alias("top_drivers"),
    )
    return start_append_sink(scores, output, SCORES, interval)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/{SCORES}")


def start_escalation_alerts(
    deliveries: DataFrame, model: DropoutModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Raise an alert for each high-risk form unless the participant's previous form was also high risk.

    Forms are ordered by submission time, so a late-arriving form can add, update or retract an alert. Only
    participants with a form in the current batch are re-evaluated.
    """
    forms = accepted_forms(deliveries.filter(F.col("participant_id").isNotNull()))
    scored = score(forms, model).select(
        "form_id", "participant_id", "submitted_at", "probability", "risk_bucket"
    )
    return start_transactional_sink(scored, _update_escalations, output, interval)


def read_escalation_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the active escalation alerts, each with the previous form's ID and risk bucket, if any."""
    return read_active_alerts(Store(spark, output), "form_id")


def start_outcome_monitor(
    participants: DataFrame,
    outcomes: DataFrame,
    model: DropoutModel,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``monthly_performance``: confusion counts, recall and accuracy by outcome month.

    The stream-stream join has no watermark, so state on both sides is retained indefinitely. Participants are
    scored before the join, so their state holds only an ID and a prediction.
    """
    predictions = score(participants, model).select("participant_id", "prediction")
    matches = labelled(predictions, outcomes).select(
        "recorded_on", "prediction", "dropout"
    )
    return start_transactional_sink(
        matches, _update_monthly_performance, output, interval
    )


def _update_escalations(store: Store, forms: DataFrame) -> None:
    batch_id = batch_no(store)
    history = KeyedTable(
        store, "history", "form_id", version=("batch_no",), sorted_by="participant_id"
    )
    history.upsert(forms.withColumn("batch_no", batch_id))
    lagged_history = with_lag(
        history.lookup(forms.select("participant_id")),
        ["form_id", "risk_bucket", "batch_no"],
        order_by=["submitted_at", "form_id"],
        group_by=["participant_id"],
    )
    is_affected_by_batch = F.greatest("batch_no", "previous_batch_no") == batch_id
    alert_updates = lagged_history.filter(
        (F.col("risk_bucket") == HIGH) & is_affected_by_batch
    ).select(
        "form_id",
        "participant_id",
        "probability",
        "previous_form_id",
        F.col("previous_risk_bucket").alias("previous_bucket"),
        (~F.col("previous_risk_bucket").eqNullSafe(HIGH)).alias("stands"),
    )
    update_alerts(store, "form_id", alert_updates)


def _update_monthly_performance(store: Store, matches: DataFrame) -> None:
    counts = matches.groupBy(
        F.trunc("recorded_on", "month").alias("outcome_month")
    ).agg(*confusion_counts())
    if MONTHLY_PERFORMANCE in store:
        counts = sum_measures(
            union_all([counts, store.read(MONTHLY_PERFORMANCE)]),
            ["outcome_month"],
            CONFUSION_COUNTS,
        )
    store.replace(
        MONTHLY_PERFORMANCE, counts.select("*", *confusion_rates("recall", "accuracy"))
    )
