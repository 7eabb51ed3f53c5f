"""Jobs that train dropout models and save them for the scoring jobs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.risk import risk_bucket, threshold_classify
from medlattice.model.definition import DropoutModel
from medlattice.model.explanations import base_value, input_contributions
from medlattice.model.scoring import score
from medlattice.model.storage import is_saved, load_model, save_model
from medlattice.model.training import (
    BoostedTrees,
    Learner,
    fit_concurrently,
    train_classifier,
)
from medlattice.model.upkeep import refresh_leaves, build_refresh_report
from medlattice.operators.grouping import union_all
from medlattice.sources.inputs import INPUT_NAMES
from medlattice.sources.schemas import TRIAL_OUTCOMES
from medlattice.sources.scratch import materialize
from medlattice.sources.store import Store
from medlattice.sources.tables import read_parquet, read_participants
from medlattice.trials import cohorts
from medlattice.trials.evaluation import (
    RECALL_TARGET,
    confusion_metrics,
    threshold_sweep,
)

DEFAULT_LEARNER = BoostedTrees()
EXPORT_TOLERANCE = 1e-9
HOLDOUT_METRICS = "holdout_metrics"
CUTOFF_METRICS = "cutoff_metrics"


def train_dropout_model(
    spark: SparkSession,
    participants_source: str,
    outcomes_source: str,
    model_location: str,
    learner: Learner = DEFAULT_LEARNER,
    balance_classes: bool = True,
) -> DataFrame:
    """Train on a stratified 80/20 split and save the model with its ``holdout_metrics`` on the test set.

    Returns every participant with label and subset, scored by the model reloaded from storage.
    """
    cohort = cohorts.stratified_split(
        _read_cohort(spark, participants_source, outcomes_source)
    )
    fit = train_classifier(
        cohort.filter(F.col("subset") == cohorts.TRAIN), learner, balance_classes
    )
    metrics = confusion_metrics(
        score(cohort.filter(F.col("subset") == cohorts.TEST), fit.model)
    )
    save_model(spark, fit.model, model_location, reports={HOLDOUT_METRICS: metrics})
    scored = score(cohort, load_model(spark, model_location))
    return scored.select(
        "participant_id", "dropout", "subset", "probability", "prediction"
    )


def retrain_and_explain(
    spark: SparkSession,
    participants_source: str,
    outcomes_source: str,
    model_location: str,
    learner: BoostedTrees = DEFAULT_LEARNER,
) -> DataFrame:
    """Train on all labelled rows, save the model, and attribute each participant's log-odds to the 15 inputs.

    The model is saved only if the exported trees reproduce the fitted model's probability for every participant.
    """
    cohort = _read_cohort(spark, participants_source, outcomes_source)
    fit = train_classifier(cohort.filter(F.col("dropout").isNotNull()), learner)
    if (error := fit.export_error(cohort)) > EXPORT_TOLERANCE:
        raise ArithmeticError(
            f"The exported trees differ from the fitted model by up to {error}"
        )
    save_model(spark, fit.model, model_location)
    model = load_model(spark, model_location)
    contributions = input_contributions(model)
    return (
        score(cohort, model, explain=True)
        .withColumns(contributions)
        .unpivot(
            ["participant_id", "probability"],
            list(contributions),
            "input_name",
            "contribution",
        )
        .select(
            "participant_id",
            "input_name",
            "contribution",
            F.lit(base_value(model)).alias("base_value"),
            "probability",
        )
    )


def retrain_quarterly(
    spark: SparkSession,
    participants_source: str,
    outcomes_source: str,
    models_root: str,
    quarters: Sequence[date],
    learner: Learner = DEFAULT_LEARNER,
) -> DataFrame:
    """Score each quarter's new participants with a model trained on the outcomes recorded before that quarter.

    ``quarters`` holds quarter start dates, and each model is saved under ``<models_root>/<start date>``. Existing
    models are reused, so a rerun only trains the missing ones. If a quarter's training data lacks a class, no model
    is trained and its participants get null scores.
    """
    if invalid_dates := [day for day in quarters if day.day != 1 or day.month % 3 != 1]:
        raise ValueError(f"{invalid_dates[0]} is not the first day of a quarter")
    cohort = _read_cohort(spark, participants_source, outcomes_source)

    def train_and_score(quarter_start: date) -> DataFrame:
        location = f"{models_root}/{quarter_start}"
        enrolled = cohort.filter(F.trunc("enrolled_on", "quarter") == quarter_start)
        if not is_saved(spark, location):
            history = cohort.filter(F.col("recorded_on") < quarter_start)
            class_counts = cohorts.class_sizes(history)
            if len(class_counts) < len(cohorts.CLASSES):
                return _score_quarter(
                    enrolled, quarter_start, sum(class_counts.values()), model=None
                )
            save_model(spark, train_classifier(history, learner).model, location)
        model = load_model(spark, location)
        return _score_quarter(enrolled, quarter_start, model.training["rows"], model)

    return union_all(fit_concurrently(spark, train_and_score, quarters))


def refresh_model(
    spark: SparkSession,
    participants_source: str,
    outcomes_source: str,
    model_location: str,
    output: str,
) -> DataFrame:
    """Refit a model's leaves on all labelled rows, save it with a ``leaf_changes`` report, and return the report."""
    model = load_model(spark, model_location)
    outcomes = read_parquet(spark, outcomes_source, TRIAL_OUTCOMES)
    refresh = refresh_leaves(
        cohorts.labelled(read_participants(spark, participants_source), outcomes), model
    )
    changes = build_refresh_report(spark, model, refresh)
    save_model(spark, refresh.model, output, reports={"leaf_changes": changes})
    return Store(spark, output).read("leaf_changes")


def deploy_cutoff(
    spark: SparkSession,
    participants_source: str,
    outcomes_source: str,
    model_location: str,
    output: str,
    min_recall: float = RECALL_TARGET,
) -> DataFrame:
    """Save a copy of a model with the highest whole-percent cut-off that achieves ``min_recall`` % dropout recall.

    The cut-off is unchanged if none qualifies or there are no dropouts. The ``cutoff_metrics`` on the labelled rows
    are saved with the model. Returns all participants scored by the saved copy, along with their ``previous_bucket``.
    """
    previous_model = load_model(spark, model_location)
    participants = read_participants(spark, participants_source)
    outcomes = read_parquet(spark, outcomes_source, TRIAL_OUTCOMES)
    labelled = cohorts.labelled(score(participants, previous_model), outcomes).select(
        "probability", "dropout"
    )
    labelled = materialize(labelled, "known-outcomes")
    chosen = threshold_sweep(labelled, min_recall).filter("is_chosen").first()
    cutoff = chosen.cutoff_percent / 100 if chosen else previous_model.cutoff
    metrics = confusion_metrics(
        labelled.withColumn("prediction", threshold_classify("probability", cutoff))
    )
    save_model(
        spark,
        replace(previous_model, cutoff=cutoff),
        output,
        reports={CUTOFF_METRICS: metrics},
    )

    deployed_model = load_model(spark, output)
    return cohorts.with_labels(score(participants, deployed_model), outcomes).select(
        "participant_id",
        "dropout",
        "probability",
        F.lit(round(deployed_model.cutoff * 100)).alias("cutoff_percent"),
        "prediction",
        "risk_bucket",
        risk_bucket("probability", previous_model.cutoff).alias("previous_bucket"),
    )


def _score_quarter(
    enrolled: DataFrame,
    start_date: date,
    training_rows: int,
    model: DropoutModel | None,
) -> DataFrame:
    null_scores = {
        "probability": F.lit(None).cast("double"),
        "prediction": F.lit(None).cast("int"),
    }
    return (
        score(enrolled, model) if model else enrolled.withColumns(null_scores)
    ).select(
        "participant_id",
        F.lit(start_date).alias("quarter_start"),
        F.lit(training_rows).cast("bigint").alias("training_rows"),
        "dropout",
        "probability",
        "prediction",
    )


def _read_cohort(
    spark: SparkSession, participants_source: str, outcomes_source: str
) -> DataFrame:
    """Join participants to their labels and materialize the result, since training scans it many times."""
    participants = read_participants(spark, participants_source).select(
        "participant_id", "enrolled_on", *INPUT_NAMES
    )
    outcomes = read_parquet(spark, outcomes_source, TRIAL_OUTCOMES)
    return materialize(cohorts.with_labels(participants, outcomes), "cohort")
