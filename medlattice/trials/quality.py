"""Data quality checks for bulk-loaded participant records, which bypass entry form validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import percent
from medlattice.functions.columns import count_true_conditions, matching_condition_names
from medlattice.sources.inputs import INPUT_NAMES, INPUTS, InputField
from medlattice.trials.preparation import clamp_age, mask_dependent_visit, nan_to_null


def validate_domain(df: DataFrame, fields: Sequence[InputField] = INPUTS) -> DataFrame:
    """Check the entry form's constraints, adding ``violations``, ``violation_count`` and ``is_valid``.

    Missing values pass validation, and fields absent from the schema are skipped.
    """
    column_names = {name.lower() for name in df.columns}
    violations = {
        field.name: ~field.allows(F.col(field.name))
        for field in fields
        if field.name in column_names
    }
    validated = nan_to_null(df).withColumns(
        {
            "violations": matching_condition_names(violations),
            "violation_count": count_true_conditions(violations),
        }
    )
    return validated.withColumn("is_valid", F.col("violation_count") == 0)


def input_quality_profile(df: DataFrame, by: str = "trial_id") -> DataFrame:
    """Count values that are missing, violate form constraints or are changed by cleaning, per group and input.

    All inputs are profiled in a single aggregation, and only the result is unpivoted to one row per input.
    """
    cleaned = mask_dependent_visit(
        clamp_age(nan_to_null(df).withColumn("raw", F.struct(*INPUT_NAMES)))
    )
    profiles = []
    for field in INPUTS:
        raw = F.col("raw")[field.name]
        profiles.append(
            F.struct(
                F.lit(field.name).alias("input_name"),
                F.count_if(raw.isNull()).alias("missing"),
                F.count_if(~field.allows(raw)).alias("out_of_limits"),
                F.count_if(~raw.eqNullSafe(F.col(field.name))).alias("repaired"),
            )
        )
    return (
        cleaned.groupBy(by)
        .agg(F.count("*").alias("participants"), F.array(*profiles).alias("profiles"))
        .select(by, "participants", F.inline("profiles"))
        .withColumn("missing_rate", percent("missing", "participants"))
        .select(
            by,
            "input_name",
            "participants",
            "missing",
            "missing_rate",
            "out_of_limits",
            "repaired",
        )
    )
