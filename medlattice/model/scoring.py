"""Score raw participant records in batch or streaming DataFrames.

Spark prepares the inputs and derives the features; only tree traversal runs in NumPy, on Arrow batches. As a
single SQL expression, an ensemble compiles to a method too large for the JVM to optimize, and a deep tree would
fail to parse. Scoring requires no shuffle and leaves the input columns unchanged.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import prevent_filter_pushdown
from medlattice.functions.risk import class_label, risk_bucket, threshold_classify
from medlattice.model import kernels
from medlattice.model.definition import DropoutModel, feature_value
from medlattice.model.kernels import EnsembleEvaluator
from medlattice.operators.projection import with_derived_column

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)

_OUTPUT_TYPES = {
    "margin": "double",
    "leaves": "array<int>",
    "shap": "array<double>",
    "ranking": "array<int>",
}


def evaluate_trees(df: DataFrame, model: DropoutModel, *outputs: str) -> DataFrame:
    """Add the requested output columns using a single Arrow UDF:

    - ``margin``: the sum of the values of the leaves reached;
    - ``leaves``: the node index of the leaf reached in each tree;
    - ``shap``: the exact SHAP value of each feature in ``model.features``;
    - ``ranking``: indices into ``shap``, sorted by descending absolute value.
    """
    trees = model.trees.as_arrays()

    @F.arrow_udf(", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs))
    def walk_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evaluator = EnsembleEvaluator(trees)
        for features in batches:
            yield evaluator.evaluate(features, outputs)

    # A model with no splits still needs a placeholder column so the UDF can determine the batch size.
    feature_cols = [feature_value(name) for name in model.features] or [F.lit(0.0)]
    result_col = prevent_filter_pushdown(walk_trees(F.struct(*feature_cols))).alias(
        "_result"
    )
    evaluated_df = with_derived_column(
        df.drop(*outputs), model.preparation.apply, result_col
    )
    return evaluated_df.select("*", "_result.*").drop("_result")


def score(df: DataFrame, model: DropoutModel, explain: bool = False) -> DataFrame:
    """Add ``margin``, ``probability``, ``prediction``, ``predicted_class`` and ``risk_bucket``.

    If ``explain`` is set, also add the ``shap`` and ``ranking`` columns used by ``medlattice.model.explanations``.
    """
    probability = F.col("probability")
    prediction = threshold_classify(probability, model.cutoff)
    return (
        evaluate_trees(df, model, "margin", *(["shap", "ranking"] if explain else []))
        .withColumn("probability", model.probability(F.col("margin")))
        .withColumns(
            {
                "prediction": prediction,
                "predicted_class": class_label(prediction),
                "risk_bucket": risk_bucket(probability, model.cutoff),
            }
        )
    )
