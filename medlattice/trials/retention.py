"""Dropout forecasts and retention intervention metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import zero_if_null, percent
from medlattice.functions.risk import HIGH, LOW, MODERATE
from medlattice.operators.grouping import report_total, subtotals
from medlattice.trials.cohorts import with_phase

ARMS = ("intervention", "control")


def dropout_forecast(
    scored: DataFrame, trials: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Forecast each trial's risk distribution, expected dropouts and required extra recruits.

    ``extra_recruits`` is the number needed for expected completers to match current enrollment. New recruits can
    also drop out, so it is ``n / (1 - mean probability) - n`` rather than the expected dropout count.
    ``by`` lists additional participant columns to group by.
    """
    participant_count = F.count("*")
    per_trial = scored.groupBy("trial_id", *by).agg(
        participant_count.alias("participants"),
        *[
            F.count_if(F.col("risk_bucket") == level).alias(f"{level.lower()}_risk")
            for level in (LOW, MODERATE, HIGH)
        ],
        F.sum("probability").alias("expected_dropouts"),
        percent(F.sum("probability"), participant_count).alias("forecast_rate"),
        (
            F.ceil(F.try_divide(participant_count, 1 - F.avg("probability")))
            - participant_count
        ).alias("extra_recruits"),
    )
    return with_phase(per_trial, trials).select(
        "trial_id", "trial_phase", *per_trial.columns[1:]
    )


def outreach_coverage(scored: DataFrame, interventions: DataFrame) -> DataFrame:
    """Compute contact coverage and share of the trial's contacts for each trial and risk bucket."""
    contact_counts = interventions.groupBy("participant_id").agg(
        F.count_distinct("contact_id").alias("own_contacts")
    )
    return (
        scored.join(contact_counts, "participant_id", "left")
        .groupBy("trial_id", "risk_bucket")
        .agg(
            F.count("*").alias("participants"),
            zero_if_null(F.sum("own_contacts")).alias("contacts"),
            F.count("own_contacts").alias("contacted"),
            F.count_if(F.isnull("own_contacts")).alias("not_contacted"),
        )
        .withColumn("coverage_rate", percent("contacted", "participants"))
        .withColumn(
            "contact_share", percent("contacts", report_total("contacts", "trial_id"))
        )
    )


def intervention_lift(
    labelled: DataFrame, by: str = "trial_id", grain: str = "trial"
) -> DataFrame:
    """Compare retention between the intervention and control arms, per group and overall."""
    arm = F.col("retention_arm")
    arm_counts = (
        labelled.filter(arm.isin(*ARMS))
        .groupBy(by)
        .agg(
            *[F.count_if(arm == name).alias(f"{name}_size") for name in ARMS],
            *[
                F.count_if((arm == name) & _stayed()).alias(f"{name}_stayed")
                for name in ARMS
            ],
        )
    )
    return (
        subtotals(arm_counts, {grain: [by], "total": []})
        .withColumns(
            {
                f"{name}_retention": percent(f"{name}_stayed", f"{name}_size")
                for name in ARMS
            }
        )
        .withColumn(
            "lift_points", F.col("intervention_retention") - F.col("control_retention")
        )
        .drop(*[f"{name}_stayed" for name in ARMS])
    )


def intervention_success(
    scored_labelled: DataFrame, interventions: DataFrame
) -> DataFrame:
    """Compare retention for each contact kind against uncontacted participants in the same risk bucket.

    Only contacts made before the outcome are counted. Contacts are not randomized, so the result shows
    association, not causation.
    """
    first_contacts = interventions.groupBy(
        F.col("participant_id").alias("contacted_id"), "contact_kind"
    ).agg(F.min("contacted_at").cast("date").alias("first_contact_on"))
    join_cond = (F.col("participant_id") == F.col("contacted_id")) & (
        F.col("first_contact_on") < F.col("recorded_on")
    )
    retention_counts = (
        scored_labelled.join(first_contacts, join_cond, "left")
        .groupBy(
            "risk_bucket",
            F.col("contacted_id").isNotNull().alias("was_contacted"),
            "contact_kind",
        )
        .agg(F.count("*").alias("participants"), F.count_if(_stayed()).alias("stayed"))
    )

    def uncontacted_total(count_col: str) -> Column:
        return zero_if_null(
            report_total(
                F.when(~F.col("was_contacted"), F.col(count_col)), "risk_bucket"
            )
        )

    return (
        retention_counts.select(
            "was_contacted",
            "risk_bucket",
            "contact_kind",
            F.col("participants").alias("contacted"),
            uncontacted_total("participants").alias("uncontacted"),
            percent("stayed", "participants").alias("contacted_retention"),
            percent(
                uncontacted_total("stayed"), uncontacted_total("participants")
            ).alias("uncontacted_retention"),
        )
        .filter("was_contacted")
        .drop("was_contacted")
        .withColumn(
            "lift_points", F.col("contacted_retention") - F.col("uncontacted_retention")
        )
    )


def _stayed() -> Column:
    return F.col("dropout") == 0
