"""Tune the depth and tree count of a boosted model with cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.model.definition import DropoutModel
from medlattice.model.scoring import score
from medlattice.model.training import BoostedTrees, fit_concurrently, train_classifier
from medlattice.operators.grouping import report_rank, union_all
from medlattice.sources.inputs import INPUT_NAMES
from medlattice.sources.scratch import materialize
from medlattice.trials.cohorts import stratified_folds
from medlattice.trials.evaluation import auc_metrics


def tune_hyperparameters(
    labelled_df: DataFrame,
    max_depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (10, 30),
    folds: int = 3,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Return the validation ROC-AUC for each depth and tree count, flagging the best. Ties go to the smaller model.

    All combinations use the same stratified folds, and the validation fold is excluded from all fitting, including
    median imputation. Boosting only appends trees, so one fit per depth and fold covers every tree count.
    ``max_training_rows`` limits the size of each fit; validation always uses all participants.
    """
    df = stratified_folds(
        materialize(
            labelled_df.select("participant_id", "dropout", *INPUT_NAMES), "folds"
        ),
        folds,
    )

    def fit_and_score_fold(task: tuple[int, int]) -> DataFrame:
        max_depth, fold = task
        learner = BoostedTrees(
            tree_count=max(tree_counts),
            max_depth=max_depth,
            max_training_rows=max_training_rows,
        )
        model = train_classifier(df.filter(F.col("fold") != fold), learner).model
        return union_all(
            score(
                df.filter(F.col("fold") == fold), _truncate_ensemble(model, count)
            ).select(
                F.lit(max_depth).alias("max_depth"),
                F.lit(count).alias("tree_count"),
                "fold",
                "probability",
                "dropout",
            )
            for count in tree_counts
        )

    scored_df = union_all(
        fit_concurrently(
            df.sparkSession, fit_and_score_fold, product(max_depths, range(folds))
        )
    )
    return (
        auc_metrics(scored_df, by=["max_depth", "tree_count", "fold"])
        .groupBy("max_depth", "tree_count")
        .agg(
            F.sum(F.col("dropouts") + F.col("completers")).alias("validated"),
            F.avg("roc_auc").alias("mean_auc"),
            F.min("roc_auc").alias("min_auc"),
            F.max("roc_auc").alias("max_auc"),
        )
        .withColumn(
            "is_best", report_rank(F.desc("mean_auc"), "max_depth", "tree_count") == 1
        )
    )


def _truncate_ensemble(model: DropoutModel, tree_count: int) -> DropoutModel:
    return replace(model, trees=model.trees.first(tree_count))
