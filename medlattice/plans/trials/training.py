"""Training set preparation and model training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.dates import REPORTING_PERIOD
from medlattice.jobs import training
from medlattice.model.training import RandomForest
from medlattice.model.tuning import tune_hyperparameters
from medlattice.sources.inputs import INPUT_NAMES
from medlattice.sources.scratch import materialize, create_scratch_dir
from medlattice.sources.store import publish
from medlattice.sources.tables import read_table, table_path
from medlattice.trials import cohorts


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participants, known outcomes and dropouts per trial, per phase and overall."""
    return cohorts.cohort_summary(
        _load_cohort(spark, data_dir), read_table(spark, data_dir, "trials")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled participant to a split, holding out exactly 20% of each class."""
    labels = materialize(
        _load_labelled_cohort(spark, data_dir).select("participant_id", "dropout"),
        "labels",
    )
    return cohorts.stratified_split(labels)


def stable_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each participant to a deterministic split based only on their ID."""
    return cohorts.stable_holdout(
        _load_cohort(spark, data_dir).select("participant_id", "dropout")
    )


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an oversampled training set and return each labelled participant's class weight and copy count."""
    records = materialize(
        _load_labelled_cohort(spark, data_dir).select(
            "participant_id", "dropout", *INPUT_NAMES
        ),
        "training",
    )
    oversampled = cohorts.oversample(cohorts.rebalance_classes(records))
    published = publish(
        oversampled, create_scratch_dir(spark, "rebalanced"), "oversampled"
    )
    return published.filter(F.col("copy_no") == 1).select(
        "participant_id", "dropout", "class_weight", "copies"
    )


def dropout_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every participant scored by boosted trees that were trained, with class weights, on four fifths."""
    return training.train_dropout_model(
        spark, *_source_paths(data_dir), create_scratch_dir(spark, "model")
    )


def dropout_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 80% of the labelled cohort and score all participants."""
    model_dir = create_scratch_dir(spark, "model")
    return training.train_dropout_model(
        spark,
        *_source_paths(data_dir),
        model_dir,
        RandomForest(),
        balance_classes=False
    )


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two tree depths and two tree counts by cross-validated ROC-AUC, flagging the best combination."""
    return tune_hyperparameters(_load_labelled_cohort(spark, data_dir))


def quarterly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each participant enrolled in the last reporting year with the model trained before their quarter."""
    quarters = [
        date(REPORTING_PERIOD.last_day.year, month, 1) for month in (1, 4, 7, 10)
    ]
    return training.retrain_quarterly(
        spark, *_source_paths(data_dir), create_scratch_dir(spark, "models"), quarters
    )


def retrained_model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model and return each input's contribution to each participant's score."""
    return training.retrain_and_explain(
        spark, *_source_paths(data_dir), create_scratch_dir(spark, "model")
    )


def leaf_value_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the deployed model's leaves on known outcomes and return the old and new leaf values."""
    model_path = table_path(data_dir, "model_nodes")
    return training.refresh_model(
        spark, *_source_paths(data_dir), model_path, create_scratch_dir(spark, "model")
    )


def cutoff_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed model with the highest threshold that reaches 90% recall and rescore all participants."""
    model_path = table_path(data_dir, "model_nodes")
    return training.deploy_cutoff(
        spark, *_source_paths(data_dir), model_path, create_scratch_dir(spark, "model")
    )


def _source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "participants"), table_path(data_dir, "trial_outcomes")


def _load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    participants = read_table(spark, data_dir, "participants")
    return cohorts.with_labels(
        participants, read_table(spark, data_dir, "trial_outcomes")
    )


def _load_labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_cohort(spark, data_dir).filter(F.col("dropout").isNotNull())
