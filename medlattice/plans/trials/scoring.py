"""Scores and explanations from the deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.jobs import dropout
from medlattice.model import explanations
from medlattice.model.scoring import evaluate_trees, score
from medlattice.model.storage import load_deployed_model, load_model, save_model
from medlattice.sources.scratch import create_scratch_dir
from medlattice.sources.tables import split_by_arrival_time, read_table, table_path
from medlattice.trials import insights


def dropout_score_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's dropout probability, predicted class, risk level and top drivers."""
    store = dropout.score_participants(
        spark,
        source=table_path(data_dir, "participants"),
        model_location=table_path(data_dir, "model_nodes"),
        output=create_scratch_dir(spark, "scores"),
    )
    return store.read("scores").drop("drivers")


def form_submit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted forms and return the result screen data, with one row per form and top driver."""
    store = dropout.score_forms(
        spark,
        source=table_path(data_dir, "participant_forms"),
        model_location=table_path(data_dir, "model_nodes"),
        output=create_scratch_dir(spark, "answers"),
    )
    display_columns = [
        "participant_id",
        "probability",
        "probability_text",
        "risk_bucket",
        "predicted_class",
    ]
    drivers = explanations.explode_drivers(
        store.read("results"), F.col("drivers"), keys=["form_id", *display_columns]
    )
    return drivers.select(
        "form_id",
        "driver_rank",
        *display_columns,
        "feature",
        "shap_value",
        "raises_risk"
    )


def model_save_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the deployed model, then score all participants with the reloaded copy."""
    model_dir = create_scratch_dir(spark, "model")
    save_model(spark, load_deployed_model(spark, data_dir), model_dir)
    scored = score(
        read_table(spark, data_dir, "participants"), load_model(spark, model_dir)
    )
    return scored.select(
        "participant_id", "margin", "probability", "prediction", "risk_bucket"
    )


def risk_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert submitted forms into the risk register in batches and return each participant's current risk."""
    register = dropout.risk_register(spark, create_scratch_dir(spark, "register"))
    dropout.update_risk_register(
        register,
        load_deployed_model(spark, data_dir),
        read_table(spark, data_dir, "participants"),
        split_by_arrival_time(read_table(spark, data_dir, "participant_forms")),
    )
    return register.read().drop("submitted_at")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values per participant and feature, in dropout log-odds."""
    model = load_deployed_model(spark, data_dir)
    explained = evaluate_trees(
        read_table(spark, data_dir, "participants"), model, "shap"
    )
    return explanations.explode_shap_values(explained, model, keys=["participant_id"])


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's ten most influential features, with their ranks and signed SHAP values."""
    model = load_deployed_model(spark, data_dir)
    explained = evaluate_trees(
        read_table(spark, data_dir, "participants"), model, "shap", "ranking"
    )
    return explanations.explode_drivers(
        explained, explanations.top_drivers(model), keys=["participant_id"]
    )


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model inputs by importance within each trial phase."""
    participants = read_table(spark, data_dir, "participants")
    trials = read_table(spark, data_dir, "trials")
    return insights.input_importance(
        participants, trials, load_deployed_model(spark, data_dir)
    )


def importance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each feature's importance and rank between consecutive enrolment quarters."""
    return insights.importance_drift(
        read_table(spark, data_dir, "participants"),
        load_deployed_model(spark, data_dir),
    )


def high_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all high-risk participants by outreach priority, each with their main risk driver."""
    participants = read_table(spark, data_dir, "participants")
    return insights.high_risk_worklist(
        participants, load_deployed_model(spark, data_dir)
    )
