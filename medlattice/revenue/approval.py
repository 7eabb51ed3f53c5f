"""Claim approval probability model, trained on historical payer decisions."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import zero_if_null, sigmoid
from medlattice.operators.bounded import TooManyRowsError
from medlattice.revenue import terms
from medlattice.sources.scratch import materialize

TEST_START_DATE = date(2025, 7, 1)
MAX_CATEGORIES = 1_000_000

_AMOUNT_BINS_PER_DOUBLING = 4
# L2 regularization strength, as an equivalent number of claims. Shrinks rare payers towards the average.
_PRIOR_CLAIMS = 10.0


@dataclass(frozen=True)
class ApprovalModel:
    """Logistic approval model with an intercept, a weight for log2 of the billed amount, and per-category weights.

    Category keys have the form ``payer_id=17``, or just the column name for a null value.
    """

    intercept: float
    size_weight: float
    category_weights: Mapping[str, float]
    size_bands: int = _AMOUNT_BINS_PER_DOUBLING

    def weights_table(self, spark: SparkSession) -> DataFrame:
        weights = self.category_weights
        return spark.createDataFrame(
            pa.table({"category": list(weights), "weight": list(weights.values())})
        )

    def score(self, claims: DataFrame) -> DataFrame:
        """Add a non-null ``probability`` column. Categories unseen in training get a weight of 0."""
        weights = self.weights_table(claims.sparkSession)
        scored = claims
        log_odds = self.intercept + self.size_weight * zero_if_null(
            _binned_log_billed_amount(self.size_bands)
        )
        for name, category in _categories().items():
            weight_lookup = F.broadcast(
                weights.toDF(f"_{name}_category", f"_{name}_weight")
            )
            scored = scored.join(
                weight_lookup, category == F.col(f"_{name}_category"), "left"
            )
            log_odds += zero_if_null(f"_{name}_weight")
        return scored.select(*claims.columns, sigmoid(log_odds).alias("probability"))


def is_approved() -> Column:
    """Return 1 for paid claims, 0 for denied claims and null otherwise."""
    return F.when(terms.has_status(terms.PAID), 1).when(terms.is_denied(), 0)


def label_claims(claims: DataFrame, test_start: date = TEST_START_DATE) -> DataFrame:
    """Add ``approved`` and ``subset``. The split is by decision date because the model scores future claims."""
    approved = is_approved()
    subset = (
        F.when(approved.isNull(), "unlabelled")
        .when(F.col("decided_date") < test_start, "train")
        .otherwise("test")
    )
    return claims.withColumns({"approved": approved, "subset": subset})


def fit_approval_model(
    train_df: DataFrame, max_categories: int = MAX_CATEGORIES
) -> ApprovalModel:
    """Fit a logistic regression of ``approved`` on department, payer, payer type and billed amount.

    Claims are pre-aggregated by features and label, so the ledger is scanned once and the optimizer
    iterates over far fewer, weighted rows. Every category gets its own weight. Because the weights are broadcast,
    exceeding ``max_categories`` raises ``TooManyRowsError``.
    """
    categories = _categories()
    keys = [category.alias(name) for name, category in categories.items()]
    log_amount = zero_if_null(
        _binned_log_billed_amount(_AMOUNT_BINS_PER_DOUBLING)
    ).alias("size")
    grouped = materialize(
        train_df.groupBy(*keys, log_amount, "approved").agg(
            F.count("*").alias("claims")
        ),
        "approvals",
    )
    claim_count, *cardinalities = grouped.agg(
        F.sum("claims"), *map(F.count_distinct, categories)
    ).first()
    if not claim_count:
        raise ValueError("There are no decided claims to learn from")
    if sum(cardinalities) > max_categories:
        raise TooManyRowsError(f"There are more than {max_categories:,} categories")

    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categories]
        for suffix in ("index", "indicators")
    )
    stages = [
        StringIndexer(
            inputCols=list(categories), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=["size", *one_hot_cols], outputCol="features"),
        LogisticRegression(
            labelCol="approved",
            weightCol="claims",
            family="binomial",
            regParam=_PRIOR_CLAIMS / claim_count,
            standardization=False,
        ),
    ]
    indexer, *_, regression = Pipeline(stages=stages).fit(grouped).stages
    size_weight, *weights = regression.coefficients.toArray().tolist()
    category_names = [category for labels in indexer.labelsArray for category in labels]
    return ApprovalModel(
        regression.intercept,
        size_weight,
        dict(zip(category_names, weights, strict=True)),
    )


def _binned_log_billed_amount(bins_per_doubling: int) -> Column:
    """Return log2 of the billed amount rounded to the nearest bin, or null unless the amount is positive."""
    return F.rint(F.log2("billed_amount") * bins_per_doubling) / bins_per_doubling


def _categories() -> dict[str, Column]:
    values = {name: F.col(name) for name in ("department", "payer_id", "payer_type")}
    values["has_bill"] = zero_if_null("billed_amount") > 0
    return {
        name: F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in values.items()
    }
