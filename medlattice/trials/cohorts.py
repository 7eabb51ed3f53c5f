"""Cohort labelling, train/test splitting and class balancing."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import percent
from medlattice.operators.grouping import subtotals
from medlattice.operators.sampling import SEED, exact_sample, stable_sample
from medlattice.operators.versions import deduplicate_by_key

TEST_FRACTION = 0.2
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
CLASSES = (0, 1)


def known_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one row per participant who dropped out (1) or completed (0). Supports streaming input."""
    return deduplicate_by_key(
        outcomes.filter(F.col("dropout").isin(*CLASSES)), "participant_id"
    )


def labelled(participants: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner join participants to known outcomes, adding ``dropout`` and ``recorded_on``."""
    return participants.join(known_outcomes(outcomes), "participant_id")


def with_labels(participants: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join participants to known outcomes; ``dropout`` and ``recorded_on`` are null for unmatched rows."""
    return participants.join(known_outcomes(outcomes), "participant_id", "left")


def with_phase(per_trial: DataFrame, trials: DataFrame) -> DataFrame:
    """Add ``trial_phase``, which is null for unmatched trials. Aggregate by trial first to avoid join skew."""
    return per_trial.join(trials.select("trial_id", "trial_phase"), "trial_id", "left")


def cohort_summary(
    cohort: DataFrame, trials: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize participant counts, outcome counts and the dropout rate per trial, per phase and overall.

    The rate covers labelled participants only. Participant columns in ``by`` are extra grouping keys at each grain.
    """
    per_trial = cohort.groupBy("trial_id", *by).agg(
        F.count("*").alias("participants"),
        F.count("dropout").alias("labelled"),
        F.count_if(F.col("dropout") == 1).alias("dropouts"),
    )
    grains = {
        "trial": ["trial_phase", "trial_id", *by],
        "phase": ["trial_phase", *by],
        "total": by,
    }
    return subtotals(with_phase(per_trial, trials), grains).withColumn(
        "dropout_rate", percent("dropouts", "labelled")
    )


def class_sizes(cohort: DataFrame) -> dict[int, int]:
    """Count participants per class, omitting empty classes."""
    counts = cohort.agg(
        *[F.count_if(F.col("dropout") == label) for label in CLASSES]
    ).first()
    return {label: count for label, count in zip(CLASSES, counts) if count}


def stratified_split(
    cohort: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``subset``, holding out exactly ``test_fraction`` of each class, rounded to the nearest participant."""
    test_sizes = {
        label: math.floor(size * test_fraction + 0.5)
        for label, size in class_sizes(cohort).items()
    }
    is_held_out = exact_sample(cohort, "participant_id", "dropout", test_sizes, seed)
    subset = (
        F.when(F.col("dropout").isNull(), UNLABELLED)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )
    return cohort.withColumn("subset", subset)


def stable_holdout(
    cohort: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``subset``, holding out about ``test_fraction`` of participants. Assignments are stable as the cohort grows."""
    is_held_out = stable_sample("participant_id", test_fraction, seed)
    return cohort.withColumn("subset", F.when(is_held_out, TEST).otherwise(TRAIN))


def stratified_folds(
    train_df: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, from 0. Within each class, the folds differ in size by at most one participant."""
    sizes = class_sizes(train_df)
    fold = F.lit(0)
    for boundary in range(1, num_folds):
        cumulative_sizes = {
            label: size * boundary // num_folds for label, size in sizes.items()
        }
        fold += (
            ~exact_sample(train_df, "participant_id", "dropout", cumulative_sizes, seed)
        ).cast("int")
    return train_df.withColumn("fold", fold)


def class_weight(sizes: Mapping[int, int]) -> Column:
    """Return balanced class weights: both classes have equal total weight and the mean row weight is 1."""
    return sum(sizes.values()) / (2.0 * _lookup_by_class(sizes))


def rebalance_classes(train_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add two alternative corrections for class imbalance: ``class_weight`` and the oversampling count ``copies``.

    The minority class is replicated in full as many times as fit within the majority class size, and a random
    sample of it makes up the remainder.
    """
    sizes = class_sizes(train_df)
    majority_size = max(sizes.values(), default=0)
    repeats = _lookup_by_class(
        {label: majority_size // size for label, size in sizes.items()}
    )
    remainders = {label: majority_size % size for label, size in sizes.items()}
    is_sampled = exact_sample(train_df, "participant_id", "dropout", remainders, seed)
    return train_df.withColumns(
        {
            "class_weight": class_weight(sizes),
            "copies": repeats + is_sampled.cast("bigint"),
        }
    )


def oversample(rebalanced: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, adding a one-based ``copy_no``."""
    return rebalanced.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))


def _lookup_by_class(counts: Mapping[int, int]) -> Column:
    cases = [
        F.when(F.col("dropout") == label, count) for label, count in counts.items()
    ]
    return F.coalesce(*cases, F.lit(None)).cast("bigint")
