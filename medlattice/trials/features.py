"""Imputation, scaling and categorical encoding, fitted on training data and applied to any records.

Fitting returns a few statistics per column. Applying them is a projection, so it also supports streaming input.
All functions expect preprocessed records, with missing values represented as null.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import collection_literal, count_true_conditions
from medlattice.operators.bounded import collect_bounded
from medlattice.operators.selection import approximate_medians, exact_medians
from medlattice.sources.inputs import CATEGORY_INPUTS, NUMERIC_INPUTS
from medlattice.sources.scratch import cached, materialize

MAX_CATEGORIES = 100_000
# Maximum rank error of an approximate median, as a fraction of the number of values.
MEDIAN_RELATIVE_ERROR = 0.001

CategoryCounts = Mapping[str, Mapping[str, int]]


class ScalingParams(NamedTuple):
    """Mean and standard deviation used to standardize a column."""

    mean: float | None
    deviation: float


def count_categories(
    train_df: DataFrame,
    columns: Sequence[str] = CATEGORY_INPUTS,
    max_categories: int = MAX_CATEGORIES,
) -> CategoryCounts:
    """Return each column's non-null value counts, with values sorted in code-point order.

    Each category adds a feature vector dimension, so exceeding ``max_categories`` in total raises an error.
    """
    counts = sorted(
        collect_bounded(_count_values(train_df, columns), max_categories, "categories")
    )
    return {
        name: {value: count for column, value, count in counts if column == name}
        for name in columns
    }


def most_frequent(categories: CategoryCounts) -> dict[str, str | None]:
    """Return each column's mode, resolving ties to the first value in code-point order."""
    return {
        name: max(sorted(counts), key=counts.get, default=None)
        for name, counts in categories.items()
    }


def fit_imputation_values(
    train_df: DataFrame,
    numeric: Sequence[str] = NUMERIC_INPUTS,
    categorical: Sequence[str] = CATEGORY_INPUTS,
) -> dict[str, float | str | None]:
    """Compute the exact median of each numeric column and the mode of each categorical column.

    Ties are broken as in ``most_frequent``. There is no limit on column cardinality.
    """
    mode = F.min_by("value", F.struct(-F.col("count"), "value"))
    modes = dict(
        _count_values(train_df, categorical).groupBy("column").agg(mode).collect()
    )
    return exact_medians(train_df, numeric) | {
        name: modes.get(name) for name in categorical
    }


def impute(df: DataFrame, fill_values: Mapping[str, float | str | None]) -> DataFrame:
    """Fill missing values, casting numeric columns to double, and count each row's filled values in ``imputed``."""
    dtypes = dict(df.dtypes)
    imputed_columns = {
        name: F.coalesce(name, F.lit(value)).cast(
            "string" if dtypes[name] == "string" else "double"
        )
        for name, value in fill_values.items()
    }
    imputed_flags = {
        name: F.isnull(name) for name, value in fill_values.items() if value is not None
    }
    return df.withColumns(
        {**imputed_columns, "imputed": count_true_conditions(imputed_flags)}
    )


def fit_scaling_params(
    train_df: DataFrame, columns: Sequence[str] = NUMERIC_INPUTS
) -> dict[str, ScalingParams]:
    """Compute each column's mean and population standard deviation, ignoring nulls. Constant columns get scale 1."""
    agg_exprs = []
    for name in columns:
        # Detect constant columns by their range, since floating-point error can give them a tiny nonzero stddev.
        has_variance = F.min(name) < F.max(name)
        mean = F.when(has_variance, F.avg(name)).otherwise(F.min(name))
        agg_exprs.append(
            F.struct(mean, F.when(has_variance, F.stddev_pop(name)).otherwise(1.0))
        )
    return {
        name: ScalingParams(*stats)
        for name, stats in zip(columns, train_df.agg(*agg_exprs).first())
    }


def standard_scale(
    df: DataFrame, params: Mapping[str, ScalingParams], suffix: str = "_scaled"
) -> DataFrame:
    """Add z-scores as ``<column><suffix>``; null for missing values and for columns with no training values."""
    return df.withColumns(
        {
            name + suffix: (F.col(name) - F.lit(mean)) / stddev
            for name, (mean, stddev) in params.items()
        }
    )


def indicator_names(categories: CategoryCounts) -> list[str]:
    """Return the ``<column>_<value>`` name of each element of the ``one_hot`` array."""
    return [
        f"{name}_{value}" for name, values in categories.items() for value in values
    ]


def one_hot(categories: CategoryCounts) -> Column:
    """Build an array with a 0/1 indicator per category. A null or unseen value encodes as all zeros for its column."""

    def encode_column(name: str, values: Sequence[str]) -> Column:
        return F.transform(
            collection_literal(values, "array<string>"),
            lambda value: F.col(name).eqNullSafe(value).cast("int"),
        )

    return F.concat(
        F.array(),
        *[encode_column(name, list(values)) for name, values in categories.items()],
    )


def one_hot_encode(
    df: DataFrame, categories: CategoryCounts, keys: Sequence[str]
) -> DataFrame:
    """Return one row per record and category, with ``feature_no``, ``feature`` and the 0/1 ``feature_value``."""
    return feature_rows(df, keys, one_hot(categories), indicator_names(categories))


def assemble_features(
    values: Sequence[Column],
    names: Sequence[str],
    categories: CategoryCounts | None = None,
) -> Column:
    """Assemble ``values``, followed by any one-hot indicators, into a dense ``features`` vector with MLlib metadata.

    If ``names`` and ``values`` differ in length, fall back to ``x0``, ``x1``, etc. to avoid mislabelling features.
    """
    if len(names) != len(values):
        names = [f"x{index}" for index in range(len(values))]
    vector = array_to_vector(F.concat(F.array(*values), one_hot(categories or {})))
    return vector.alias(
        "features",
        metadata=_feature_metadata([*names, *indicator_names(categories or {})]),
    )


def with_sparse_indicators(
    assembled: DataFrame, categories: CategoryCounts
) -> DataFrame:
    """Append one-hot indicators to ``features``, using sparse encoding to support high-cardinality columns."""
    vocab = {name: list(values) for name, values in categories.items() if values}
    if not vocab:
        return assembled

    def index_column(name: str, values: Sequence[str]) -> Column:
        """Map categories to indices. Unseen values get the last index, which the encoder maps to all zeros."""
        position = F.array_position(
            collection_literal(values, "array<string>"), F.col(name)
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
        return (
            F.when(position > 0, position - 1)
            .otherwise(len(values))
            .alias(f"_{name}_index", metadata=metadata)
        )

    indexed = assembled.withColumnRenamed("features", "_dense").select(
        "*", *map(index_column, vocab, vocab.values())
    )
    index_cols, vector_cols = (
        [f"_{name}_{suffix}" for name in vocab] for suffix in ("index", "block")
    )
    encoded = (
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols)
        .fit(indexed)
        .transform(indexed)
    )
    extended = VectorAssembler(
        inputCols=["_dense", *vector_cols], outputCol="features"
    ).transform(encoded)
    names = [*feature_names(assembled), *indicator_names(categories)]
    return extended.select(*assembled.columns).withMetadata(
        "features", _feature_metadata(names)
    )


def feature_names(assembled: DataFrame) -> list[str]:
    """Return the feature names from the ``features`` column metadata, in vector order."""
    return [
        attribute["name"]
        for attribute in assembled.schema["features"].metadata["ml_attr"]["attrs"][
            "numeric"
        ]
    ]


def feature_rows(
    df: DataFrame, keys: Sequence[str], values: Column, names: Sequence[str]
) -> DataFrame:
    """Explode a feature array into one row per element, with ``feature_no``, ``feature`` and ``feature_value``."""
    exploded = df.select(
        *keys, F.posexplode(values).alias("feature_no", "feature_value")
    )
    feature = collection_literal(names, "array<string>")[F.col("feature_no")].alias(
        "feature"
    )
    return exploded.select(*keys, "feature_no", feature, "feature_value")


def input_statistics(
    train_df: DataFrame,
    columns: Sequence[str] = NUMERIC_INPUTS,
    relative_error: float = MEDIAN_RELATIVE_ERROR,
) -> DataFrame:
    """Compute non-null and null counts, exact mean and standard deviation, and an approximate median per column."""
    with cached(train_df.select(*columns)) as df:
        medians = approximate_medians(df, columns, relative_error)
        statistics = [
            F.struct(
                F.lit(name).alias("input_name"),
                F.count(name).alias("present"),
                F.count_if(F.isnull(name)).alias("missing"),
                F.avg(name).alias("mean_value"),
                F.stddev_pop(name).alias("deviation"),
                F.lit(medians[name]).cast("double").alias("median_value"),
            )
            for name in columns
        ]
        return materialize(
            df.agg(F.array(*statistics).alias("all")).select(F.inline("all")),
            "statistics",
        )


def _count_values(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = (
        train_df.select(*columns).unpivot([], list(columns), "column", "value").dropna()
    )
    return values.groupBy("column", "value").count()


def _feature_metadata(names: Sequence[str]) -> dict:
    attributes = [{"idx": index, "name": name} for index, name in enumerate(names)]
    return {"ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(names)}}
