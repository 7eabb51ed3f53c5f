"""Rule-based preprocessing of participant records into the model's input format.

Every rule preserves all rows, treats NaN as null, and skips columns that are absent from the schema.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import is_true
from medlattice.sources.inputs import (
    NUMERIC_INPUTS,
    PERCENT_INPUTS,
    VISIT1_INPUTS,
    VISIT2_INPUTS,
)

MIN_AGE, MAX_AGE = 18, 90
MISSING_SUFFIX = "_missing"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above all numbers, so it would otherwise compare as a large value."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in float_columns})


def percent_to_proportion(
    df: DataFrame, columns: Sequence[str] = PERCENT_INPUTS
) -> DataFrame:
    """Divide values by 100 regardless of magnitude. Unlike the other rules, this is not idempotent: run it once."""
    return df.withColumns(
        {name: F.col(name) / 100.0 for name in _existing_columns(df, columns)}
    )


def clamp_age(
    df: DataFrame,
    age_column: str = "age",
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Clamp ages to ``[min_age, max_age]`` and flag changed rows in ``age_clamped``. Missing ages are unchanged."""
    if not _existing_columns(df, [age_column]):
        return df.withColumn("age_clamped", F.lit(False))
    age = F.col(age_column)
    below_min = age < min_age
    above_max = (age > max_age) & ~F.isnan(age)
    clamped = F.when(below_min, min_age).when(above_max, max_age).otherwise(age)
    return df.withColumns(
        {age_column: clamped, "age_clamped": is_true(below_min | above_max)}
    )


def mask_dependent_visit(
    df: DataFrame,
    visit1_columns: Sequence[str] = (),
    visit2_columns: Sequence[str] = (),
) -> DataFrame:
    """Set visit 2 values to null when all visit 1 values are missing, since a second visit requires a first.

    ``visit2_cleared`` flags rows where a value was removed. An empty list selects the default columns, and the
    rule applies only if the schema has at least one column for each visit.
    """
    visit1_missing = _missing(df, visit1_columns or VISIT1_INPUTS)
    visit2_missing = _missing(df, visit2_columns or VISIT2_INPUTS)
    if not visit1_missing or not visit2_missing:
        return df.withColumn("visit2_cleared", F.lit(False))
    has_visit1, has_visit2 = (
        ~F.least(F.lit(True), *flags.values())
        for flags in (visit1_missing, visit2_missing)
    )
    masked = {name: F.when(has_visit1, F.col(name)) for name in visit2_missing}
    return df.withColumns({**masked, "visit2_cleared": has_visit2 & ~has_visit1})


def missing_indicators(
    df: DataFrame, columns: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Add 0/1 ``<column>_missing`` indicators, because missingness is itself predictive of dropout."""
    missing = _missing(df, columns)
    return df.withColumns(
        {name + MISSING_SUFFIX: flag.cast("int") for name, flag in missing.items()}
    )


@dataclass(frozen=True)
class Preparation:
    """Preprocessing settings, stored with the model to prevent training-serving skew."""

    age_column: str = "age"
    min_age: int = MIN_AGE
    max_age: int = MAX_AGE
    visit1_columns: Sequence[str] = VISIT1_INPUTS
    visit2_columns: Sequence[str] = VISIT2_INPUTS
    percent_columns: Sequence[str] = PERCENT_INPUTS

    def audit(self, df: DataFrame) -> DataFrame:
        """Preprocess the records, adding the audit columns ``age_clamped`` and ``visit2_cleared``."""
        df = percent_to_proportion(nan_to_null(df), self.percent_columns)
        df = clamp_age(df, self.age_column, self.min_age, self.max_age)
        return mask_dependent_visit(df, self.visit1_columns, self.visit2_columns)

    def apply(self, df: DataFrame) -> DataFrame:
        """Preprocess the records without adding audit columns."""
        return self.audit(df).drop("age_clamped", "visit2_cleared")


STANDARD_PREPARATION = Preparation()


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    existing = {name.lower() for name in df.columns}
    return [name for name in columns if name.lower() in existing]


def _missing(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a null-or-NaN predicate for each of ``columns`` that exists in ``df``."""
    float_columns = {
        name.lower()
        for name, data_type in df.dtypes
        if data_type in ("double", "float")
    }
    return {
        name: (
            F.isnull(name) | F.isnan(name)
            if name.lower() in float_columns
            else F.isnull(name)
        )
        for name in _existing_columns(df, columns)
    }
