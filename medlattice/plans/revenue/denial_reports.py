"""Claim denial analysis and prevention queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.jobs.approval import score_new_claims, train_approval_model
from medlattice.revenue import approval, denials, submission
from medlattice.sources.scratch import create_scratch_dir
from medlattice.sources.tables import read_table, table_path


def denial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denied claims: count, total and mean amount, and the share overturned on appeal."""
    return denials.denial_summary(read_table(spark, data_dir, "claims"))


def denials_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by denial rate, with the difference from the overall rate."""
    return denials.denial_rates(read_table(spark, data_dir, "claims"), by="department")


def denials_by_payer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payer types by denial rate, with the difference from the overall rate."""
    return denials.denial_rates(read_table(spark, data_dir, "claims"), by="payer_type")


def denials_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payer's denial rate with that of its payer type."""
    return denials.denials_by_payer(
        read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "payers")
    )


def denial_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank denial reasons by volume and by value, with their cumulative share."""
    return denials.denial_reasons(read_table(spark, data_dir, "claims"))


def denial_reason_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a crosstab of denials by reason and payer type."""
    return denials.denial_reason_by_payer(read_table(spark, data_dir, "claims"))


def department_denial_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's top five denial reasons with the hospital-wide distribution."""
    return denials.department_denial_patterns(read_table(spark, data_dir, "claims"))


def preventable_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denials for documentation, missing pre-authorization or late filing, per department and overall."""
    return denials.preventable_denials(read_table(spark, data_dir, "claims"))


def pre_submission_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hold, review or release decision for each newly opened claim, with the reasons."""
    tables = ("claim_events", "payers", "authorizations", "coverage")
    return submission.pre_submission_check(
        *[read_table(spark, data_dir, table) for table in tables]
    )


def claim_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every claim's approval probability with a model trained on the earlier decisions."""
    claims_df = approval.label_claims(read_table(spark, data_dir, "claims"))
    model = approval.fit_approval_model(claims_df.filter(F.col("subset") == "train"))
    return model.score(claims_df).select(
        "claim_id", "approved", "subset", "probability"
    )


def new_claim_approval_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each newly opened claim's approval probability with a saved model trained on the ledger."""
    model_dir = create_scratch_dir(spark, "model")
    output_dir = create_scratch_dir(spark, "scores")
    train_approval_model(spark, table_path(data_dir, "claims"), model_dir)
    return score_new_claims(
        spark, table_path(data_dir, "claim_events"), model_dir, output_dir
    ).read("scores")
