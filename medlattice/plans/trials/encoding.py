"""Feature engineering for all participants, with statistics fitted only on those with a known outcome."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.sources.inputs import INPUT_NAMES, NUMERIC_INPUTS
from medlattice.sources.scratch import cached
from medlattice.sources.tables import read_table
from medlattice.trials import features, stages
from medlattice.trials.cohorts import labelled
from medlattice.trials.preparation import STANDARD_PREPARATION


def impute_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the prepared inputs with the exact training median or most frequent category."""
    prepared_df, training_df = _load_prepared_and_training(spark, data_dir)
    with cached(training_df.select(*INPUT_NAMES)) as inputs_df:
        fill_values = features.fit_imputation_values(inputs_df)
    return features.impute(prepared_df, fill_values).select(
        "participant_id", *INPUT_NAMES, "imputed"
    )


def scale_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric inputs using their training mean and standard deviation."""
    prepared_df, training_df = _load_prepared_and_training(spark, data_dir)
    scaled_df = features.standard_scale(
        prepared_df, features.fit_scaling_params(training_df)
    )
    return scaled_df.select(
        "participant_id", *[f"{name}_scaled" for name in NUMERIC_INPUTS]
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode sex and race using the categories seen in training."""
    prepared_df, training_df = _load_prepared_and_training(spark, data_dir)
    return features.one_hot_encode(
        prepared_df, features.count_categories(training_df), keys=["participant_id"]
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense feature vectors after rules, flags, imputation, scaling and encoding, one row per element."""
    participants_df = read_table(spark, data_dir, "participants")
    model = stages.feature_stages().fit(
        labelled(participants_df, read_table(spark, data_dir, "trial_outcomes"))
    )
    return stages.feature_matrix(model, participants_df, keys=["participant_id"])


def approx_input_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training statistics for each numeric input, with approximate medians."""
    _, training_df = _load_prepared_and_training(spark, data_dir)
    return features.input_statistics(training_df)


def _load_prepared_and_training(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    prepared_df = STANDARD_PREPARATION.apply(
        read_table(spark, data_dir, "participants")
    )
    return prepared_df, labelled(
        prepared_df, read_table(spark, data_dir, "trial_outcomes")
    )
