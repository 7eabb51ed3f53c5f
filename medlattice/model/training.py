"""Train dropout models with distributed tree learners: gradient boosting on packed rows and MLlib's random forest."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.model.boosting import Booster, Boosting
from medlattice.model.definition import DropoutModel, feature_value
from medlattice.model.ensemble import TreeEnsemble
from medlattice.model.export import FittedTrees, export_trees
from medlattice.model.scoring import score
from medlattice.operators.projection import with_derived_column
from medlattice.operators.sampling import SEED, exact_sample
from medlattice.operators.selection import approximate_medians
from medlattice.sources.inputs import INPUT_NAMES, NUMERIC_INPUTS
from medlattice.sources.scratch import cached, get_checkpoint_dir
from medlattice.trials import features
from medlattice.trials.cohorts import CLASSES, class_sizes, class_weight
from medlattice.trials.preparation import (
    MISSING_SUFFIX,
    STANDARD_PREPARATION,
    Preparation,
)

CONCURRENT_FITS = 6

# A fill value only determines which branch a missing value follows, so a single-pass approximate median is enough.
_IMPUTATION_SLACK = 1.0
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}


@dataclass(frozen=True, kw_only=True)
class TrainingLimits:
    """Limits shared by all learners.

    If ``max_training_rows`` is set, training uses a stratified sample of about that many rows, selected by hashing
    ``participant_id``. More than ``max_categories`` distinct values of sex and race raise an error, because each
    becomes a feature and a random forest holds one value per row and feature in memory.
    """

    max_training_rows: int | None = None
    max_categories: int = 10_000


@dataclass(frozen=True)
class BoostedTrees(TrainingLimits):
    """Gradient boosting hyperparameters. Each level of each tree requires one pass over the training data."""

    leaf_scale: ClassVar[str] = "log_odds"

    tree_count: int = 20
    max_depth: int = 3
    learning_rate: float = 0.3
    min_leaf_rows: int = 10
    seed: int = SEED

    def fit(
        self,
        df: DataFrame,
        space: "FeatureSpace",
        class_counts: Mapping[int, int],
        balance_classes: bool,
    ) -> tuple[Booster, TreeEnsemble]:
        """Fit the model and return it with its exported trees."""
        counts = [class_counts.get(label, 0) for label in CLASSES]
        weights = [
            sum(counts) / (2.0 * count) if balance_classes and count else 1.0
            for count in counts
        ]
        boosting = Boosting(
            space.preparation.apply(df),
            space.fills,
            space.categories,
            counts,
            weights,
            self.seed,
        )
        fitted = boosting.fit(
            self.tree_count, self.max_depth, self.learning_rate, self.min_leaf_rows
        )
        return fitted, fitted.export()


@dataclass(frozen=True)
class RandomForest(TrainingLimits):
    """Random forest hyperparameters. Trees are trained in parallel, requiring far fewer passes than boosting."""

    leaf_scale: ClassVar[str] = "probability"

    tree_count: int = 40
    max_depth: int = 7
    min_leaf_rows: int = 10
    seed: int = SEED

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.tree_count,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )

    def fit(
        self,
        df: DataFrame,
        space: "FeatureSpace",
        class_counts: Mapping[int, int],
        balance_classes: bool,
    ) -> tuple[FittedTrees, TreeEnsemble]:
        """Fit the model and return it with its exported trees."""
        train_df = space.assemble(df).select(
            "features",
            F.col("dropout").cast("double").alias("label", metadata=_LABEL_METADATA),
            (class_weight(class_counts) if balance_classes else F.lit(1.0)).alias(
                "weight"
            ),
        )
        fitted = self.estimator().setWeightCol("weight").fit(train_df)
        return fitted, export_trees(df.sparkSession, fitted, space.names, space.fills)


Learner = BoostedTrees | RandomForest


@dataclass(frozen=True)
class FeatureSpace:
    """The features available to a learner: numeric inputs, their missing-value indicators and observed categories.

    MLlib does not accept missing values, so they are imputed with medians. Tree models need no feature scaling.
    """

    preparation: Preparation
    fills: Mapping[str, float]
    categories: features.CategoryCounts

    @classmethod
    def fit(
        cls, train_df: DataFrame, preparation: Preparation, max_categories: int
    ) -> "FeatureSpace":
        prepared_df = preparation.apply(train_df)
        medians = approximate_medians(prepared_df, NUMERIC_INPUTS, _IMPUTATION_SLACK)
        fills = {
            name: medians.get(name) or 0.0
            for name in (*medians, *[name + MISSING_SUFFIX for name in medians])
        }
        return cls(
            preparation,
            fills,
            features.count_categories(prepared_df, max_categories=max_categories),
        )

    @property
    def names(self) -> list[str]:
        return [*self.fills, *features.indicator_names(self.categories)]

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to raw records."""
        values = [
            F.coalesce(feature_value(name), F.lit(fill_value))
            for name, fill_value in self.fills.items()
        ]
        dense_df = with_derived_column(
            df,
            self.preparation.apply,
            features.assemble_features(values, list(self.fills)),
        )
        return features.with_sparse_indicators(dense_df, self.categories)


@dataclass(frozen=True)
class FitResult:
    """The result of training: the exported model used for scoring and the learner's native model."""

    model: DropoutModel
    fitted: Booster | FittedTrees
    space: FeatureSpace

    def export_error(self, df: DataFrame) -> float:
        """Return the maximum absolute difference between the exported and native models' probabilities on ``df``."""
        scored_df = score(
            self._with_fitted_probability(df.select(*INPUT_NAMES)), self.model
        )
        return (
            scored_df.agg(
                F.max(F.abs(F.col("_fitted") - F.col("probability")))
            ).first()[0]
            or 0.0
        )

    def _with_fitted_probability(self, df: DataFrame) -> DataFrame:
        if isinstance(self.fitted, Booster):
            return with_derived_column(
                df,
                self.space.preparation.apply,
                self.fitted.probability().alias("_fitted"),
            )
        fitted = (
            self.fitted.copy()
            .setPredictionCol("")
            .setRawPredictionCol("")
            .setProbabilityCol("_fitted")
        )
        return fitted.transform(self.space.assemble(df)).withColumn(
            "_fitted", vector_to_array("_fitted")[1]
        )


def train_classifier(
    train_df: DataFrame,
    learner: Learner,
    balance_classes: bool = False,
    preparation: Preparation = STANDARD_PREPARATION,
) -> FitResult:
    """Fit a model on raw records with the label ``dropout``, using only these rows and their 15 input columns.

    If ``balance_classes`` is set, both classes get the same total weight. This improves dropout recall at a given
    cutoff, but the predicted probabilities overestimate the dropout rate.
    """
    spark = train_df.sparkSession
    # Long boosting runs need a checkpoint directory to truncate their lineage.
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    with cached(
        _sample_training_rows(train_df, learner).select(*INPUT_NAMES, "dropout")
    ) as sample_df:
        class_counts = class_sizes(sample_df)
        if not class_counts:
            raise ValueError("There are no labelled participants to learn from")
        space = FeatureSpace.fit(sample_df, preparation, learner.max_categories)
        fitted, trees = learner.fit(sample_df, space, class_counts, balance_classes)
    model = DropoutModel(
        trees,
        preparation,
        leaf_scale=learner.leaf_scale,
        training={
            "learner": type(learner).__name__,
            "settings": asdict(learner),
            "balance_classes": balance_classes,
            "rows": sum(class_counts.values()),
            "feature_names": space.names,
        },
    )
    return FitResult(model, fitted, space)


def _sample_training_rows(train_df: DataFrame, learner: Learner) -> DataFrame:
    if learner.max_training_rows is None:
        return train_df
    class_counts = class_sizes(train_df)
    total = max(sum(class_counts.values()), learner.max_training_rows)
    sample_sizes = {
        label: math.ceil(size * learner.max_training_rows / total)
        for label, size in class_counts.items()
    }
    return train_df.filter(
        exact_sample(
            train_df, "participant_id", "dropout", sample_sizes, learner.seed + 1
        )
    )


def fit_concurrently[Task, Result](
    spark: SparkSession, fit: Callable[[Task], Result], tasks: Iterable[Task]
) -> list[Result]:
    """Run independent fits concurrently, since a single fit leaves the cluster idle between its many short passes."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), task) for task in tasks
        ]
        return [future.result() for future in futures]
