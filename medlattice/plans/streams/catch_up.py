"""Run each streaming query until it has processed all available input in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.model.storage import load_deployed_model
from medlattice.sources.scratch import create_scratch_dir
from medlattice.sources.store import Store
from medlattice.sources.tables import read_table, stream_table
from medlattice.streaming import revenue, trials


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and top drivers for each accepted form, appended as forms arrive."""
    output_dir = create_scratch_dir(spark, "stream")
    forms_df = stream_table(spark, data_dir, "participant_forms")
    trials.start_scoring(
        forms_df, load_deployed_model(spark, data_dir), output_dir
    ).awaitTermination()
    return trials.read_scores(spark, output_dir)


def risk_escalation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each form that escalates its participant to high risk."""
    output_dir = create_scratch_dir(spark, "stream")
    forms_df = stream_table(spark, data_dir, "participant_forms")
    trials.start_escalation_alerts(
        forms_df, load_deployed_model(spark, data_dir), output_dir
    ).awaitTermination()
    return trials.read_escalation_alerts(spark, output_dir)


def outcome_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's monthly recall and accuracy from the participant and outcome streams."""
    output_dir = create_scratch_dir(spark, "stream")
    participants_df, outcomes_df = (
        stream_table(spark, data_dir, name)
        for name in ("participants", "trial_outcomes")
    )
    model = load_deployed_model(spark, data_dir)
    trials.start_outcome_monitor(
        participants_df, outcomes_df, model, output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(trials.MONTHLY_PERFORMANCE)


def kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue KPIs, updated as claims are appended."""
    output_dir = create_scratch_dir(spark, "stream")
    revenue.start_monthly_kpis(
        stream_table(spark, data_dir, "claims"), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(revenue.MONTHLY_KPIS)


def daily_denial_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's daily denial rate, updated as decisions arrive."""
    output_dir = create_scratch_dir(spark, "stream")
    revenue.start_daily_denials(
        stream_table(spark, data_dir, "claim_events"), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(revenue.DAILY_DENIALS)


def ar_aging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AR aging by payer type, updated as claims are opened, decided, adjusted and voided."""
    output_dir = create_scratch_dir(spark, "stream")
    claims_df = read_table(spark, data_dir, "claims")
    events_df = stream_table(spark, data_dir, "claim_events")
    revenue.start_ar_aging(claims_df, events_df, output_dir).awaitTermination()
    return Store(spark, output_dir).read(revenue.AR_AGING)


def ar_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each claim that is still undecided 80 days after it was opened."""
    output_dir = create_scratch_dir(spark, "stream")
    revenue.start_ar_alerts(
        stream_table(spark, data_dir, "claim_events"), output_dir
    ).awaitTermination()
    return revenue.read_ar_alerts(spark, output_dir)
