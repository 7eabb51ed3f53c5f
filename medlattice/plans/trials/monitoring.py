"""Monitoring of the deployed model and the retention programme against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.model import recalibration, upkeep
from medlattice.model.scoring import score
from medlattice.model.storage import load_deployed_model
from medlattice.sources.tables import read_table
from medlattice.trials import evaluation, retention
from medlattice.trials.cohorts import labelled, with_labels


def dropout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's risk distribution, expected dropouts and additional recruitment needs."""
    return retention.dropout_forecast(
        _load_scored_participants(spark, data_dir),
        read_table(spark, data_dir, "trials"),
    )


def outreach_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retention outreach coverage per trial and risk level."""
    return retention.outreach_coverage(
        _load_scored_participants(spark, data_dir),
        read_table(spark, data_dir, "interventions"),
    )


def intervention_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention in the intervention and control arms, per trial and overall."""
    return retention.intervention_lift(
        _join_outcome_labels(read_table(spark, data_dir, "participants"), data_dir)
    )


def intervention_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention for each contact type with that of uncontacted participants at the same risk level."""
    interventions = read_table(spark, data_dir, "interventions")
    return retention.intervention_success(
        _join_outcome_labels(_load_scored_participants(spark, data_dir), data_dir),
        interventions,
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and rates at the model's threshold, overall and by sex and race."""
    return evaluation.confusion_by_segment(
        _join_outcome_labels(_load_scored_participants(spark, data_dir), data_dir)
    )


def auc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's exact ROC-AUC and average precision, per trial and overall."""
    return evaluation.auc_by_trial(
        _join_outcome_labels(_load_scored_participants(spark, data_dir), data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion metrics per threshold and find the highest threshold with at least 90% recall."""
    return evaluation.threshold_sweep(
        _join_outcome_labels(_load_scored_participants(spark, data_dir), data_dir)
    )


def validate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions with observed outcomes per trial phase, and report participants with pending outcomes."""
    cohort = with_labels(
        _load_scored_participants(spark, data_dir),
        read_table(spark, data_dir, "trial_outcomes"),
    )
    return evaluation.validate_outcomes(cohort, read_table(spark, data_dir, "trials"))


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed dropout per risk decile."""
    return evaluation.risk_calibration(
        _join_outcome_labels(_load_scored_participants(spark, data_dir), data_dir)
    )


def trial_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's log-odds correction, with expected dropouts before and after recalibration."""
    return recalibration.recalibrate(
        _join_outcome_labels(_load_scored_participants(spark, data_dir), data_dir)
    )


def model_population_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of participants on each decision path between the current and training populations."""
    return upkeep.population_shift(
        read_table(spark, data_dir, "participants"),
        load_deployed_model(spark, data_dir),
    )


def _load_scored_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score participants before any join, so joins shuffle one probability instead of 15 inputs."""
    return score(
        read_table(spark, data_dir, "participants"),
        load_deployed_model(spark, data_dir),
    )


def _join_outcome_labels(participants: DataFrame, data_dir: str) -> DataFrame:
    return labelled(
        participants, read_table(participants.sparkSession, data_dir, "trial_outcomes")
    )
