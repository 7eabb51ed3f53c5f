"""Ingestion, validation and cleaning of participant records."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.jobs import dropout, exchange
from medlattice.operators.grouping import union_all
from medlattice.sources.inputs import INPUT_NAMES, NUMERIC_INPUTS
from medlattice.sources.scratch import create_scratch_dir
from medlattice.sources.tables import read_table, table_path
from medlattice.trials import preparation, quality
from medlattice.trials.preparation import MISSING_SUFFIX, STANDARD_PREPARATION


def form_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each submitted form, with typed inputs for accepted forms."""
    store = dropout.ingest_forms(
        spark,
        table_path(data_dir, "participant_forms"),
        create_scratch_dir(spark, "intake"),
    )
    forms = union_all([store.read("accepted"), store.read("quarantine")])
    return forms.select(
        "form_id",
        "participant_id",
        "verdict",
        "violations",
        "defaults_used",
        *INPUT_NAMES
    )


def participant_file_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export participants to CSV, JSON and Parquet and return the round-tripped records."""
    return exchange.export_files(
        read_table(spark, data_dir, "participants"),
        create_scratch_dir(spark, "exchange"),
    )


def participant_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each participant's inputs against the entry form's constraints and list the violations."""
    validated = quality.validate_domain(read_table(spark, data_dir, "participants"))
    return validated.select(
        "participant_id", "trial_id", "violations", "violation_count", "is_valid"
    )


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, out-of-range and corrected values per trial and input."""
    return quality.input_quality_profile(read_table(spark, data_dir, "participants"))


def clinical_consistency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's cleaned model inputs, with flags for the rules that changed them."""
    cleaned = STANDARD_PREPARATION.audit(read_table(spark, data_dir, "participants"))
    return cleaned.select(
        "participant_id", *INPUT_NAMES, "age_clamped", "visit2_cleared"
    )


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's missing-value indicators, computed after applying the clinical rules."""
    flagged = preparation.missing_indicators(
        STANDARD_PREPARATION.apply(read_table(spark, data_dir, "participants"))
    )
    return flagged.select(
        "participant_id", *[name + MISSING_SUFFIX for name in NUMERIC_INPUTS]
    )
