"""Derive a record's top drivers, main concern and per-input contributions from its ``shap`` and ``ranking`` columns.

Ties are broken by feature name in code-point order. All operations are row-wise and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import collection_literal
from medlattice.model.definition import DropoutModel, get_source_input
from medlattice.model.kernels import COMPARISON_SCALE
from medlattice.sources.inputs import INPUT_NAMES

TOP_DRIVERS = 10
DRIVERS_TYPE = "array<struct<feature string, shap_value double>>"


def base_value(model: DropoutModel) -> float:
    """Return the model's expected margin. Adding a record's SHAP values to it gives that record's margin."""
    return sum(
        path[-1].leaf_value * path[-1].cover / path[0].cover
        for path in model.trees.paths()
    )


def explode_shap_values(
    shap_df: DataFrame, model: DropoutModel, keys: Sequence[str]
) -> DataFrame:
    """Return one row per record and model feature, with ``shap_value`` and ``base_value``."""
    exploded_df = shap_df.select(
        *keys, F.posexplode("shap").alias("position", "shap_value")
    )
    feature = _feature_names(model)[F.col("position")].alias("feature")
    return exploded_df.select(
        *keys, feature, "shap_value", F.lit(base_value(model)).alias("base_value")
    )


def top_drivers(model: DropoutModel, count: int = TOP_DRIVERS) -> Column:
    """Return an array of ``feature`` and signed ``shap_value`` for the top features by absolute SHAP value."""
    names = _feature_names(model)
    indices = [
        F.col("ranking")[rank] for rank in range(min(count, len(model.features)))
    ]
    return F.array(*[_driver(names, index) for index in indices]).cast(DRIVERS_TYPE)


def driver_names(drivers: Column) -> Column:
    """Return the feature names in a ``top_drivers`` array as a comma-separated string."""
    return F.array_join(drivers["feature"], ",")


def explode_drivers(df: DataFrame, drivers: Column, keys: Sequence[str]) -> DataFrame:
    """Return one row per entry of a ``top_drivers`` array, with a 1-based ``driver_rank`` and ``raises_risk`` flag."""
    return df.select(*keys, F.posexplode(drivers).alias("position", "entry")).select(
        *keys,
        (F.col("position") + 1).alias("driver_rank"),
        "entry.*",
        _raises_risk(F.col("entry.shap_value")).alias("raises_risk"),
    )


def main_concern(model: DropoutModel) -> Column:
    """Return the ``feature`` that increases risk the most and its ``shap_value``. Both are null if there is none."""
    top_risk_index = F.get(
        F.filter("ranking", lambda index: _raises_risk(F.col("shap")[index])), 0
    )
    return _driver(_feature_names(model), top_risk_index)


def input_contributions(model: DropoutModel) -> dict[str, Column]:
    """For each of the 15 inputs, sum the signed SHAP values of its derived features. Unused inputs contribute 0."""
    contributions = dict.fromkeys(INPUT_NAMES, F.lit(0.0))
    for index, feature in enumerate(model.features):
        contributions[get_source_input(feature)] += F.col("shap")[index]
    return contributions


def _feature_names(model: DropoutModel) -> Column:
    return collection_literal(model.features, "array<string>")


def _driver(names: Column, index: Column) -> Column:
    return F.struct(
        F.get(names, index).alias("feature"), F.get("shap", index).alias("shap_value")
    )


def _raises_risk(shap_value: Column) -> Column:
    return F.rint(shap_value * COMPARISON_SCALE) > 0
