"""Model evaluation metrics. Inputs have ``probability``, ``prediction`` and the label column ``dropout``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import percent, ratio
from medlattice.functions.columns import is_true
from medlattice.functions.risk import (
    CONFUSION_COUNTS,
    confusion_counts,
    confusion_rates,
)
from medlattice.operators.grouping import (
    sum_measures,
    report_running_total,
    report_total,
    spine,
    subtotals,
    union_all,
)
from medlattice.operators.ordering import number_rows, running_totals
from medlattice.trials.cohorts import with_phase

RECALL_TARGET = 90


def confusion_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, recall, precision, accuracy and F1, overall or per group."""
    return scored.groupBy(*by).agg(*confusion_counts()).select("*", *confusion_rates())


def confusion_by_segment(
    scored: DataFrame, attributes: Sequence[str] = ("sex", "race")
) -> DataFrame:
    """Compute confusion metrics overall and per attribute value to find segments where the model underperforms."""
    base_counts = scored.groupBy(*attributes).agg(*confusion_counts())
    counts = subtotals(
        base_counts, {"total": [], **{name: [name] for name in attributes}}
    )
    segment = F.coalesce(*attributes).alias("segment")
    return counts.select(
        "grain", segment, *base_counts.columns[len(attributes) :], *confusion_rates()
    )


def validate_outcomes(
    scored: DataFrame, trials: DataFrame, by: Sequence[str] = ("trial_phase",)
) -> DataFrame:
    """Evaluate predictions against outcomes and count unlabelled participants per group.

    ``by`` may include ``trial_phase`` and any participant column.
    """
    per_trial = scored.groupBy(
        "trial_id", *[name for name in by if name not in ("trial_id", "trial_phase")]
    ).agg(
        F.count("*").alias("participants"),
        F.count_if(F.isnull("dropout")).alias("awaiting"),
        *confusion_counts()
    )
    per_group = sum_measures(
        with_phase(per_trial, trials),
        by,
        ["participants", "awaiting", *CONFUSION_COUNTS],
    )
    return per_group.select(
        "*", *confusion_rates("recall", "precision_rate", "accuracy")
    )


def auc_metrics(
    scored: DataFrame, by: Sequence[str] = (), label_col: str = "dropout"
) -> DataFrame:
    """Compute exact ROC-AUC and average precision, overall or per group, without binning.

    Equal probabilities are treated as ties. Cumulative class counts per distinct probability avoid a pairwise join.
    """
    score_counts = scored.groupBy(*by, "probability").agg(
        F.count_if(F.col(label_col) == 1).alias("dropouts"),
        F.count_if(F.col(label_col) == 0).alias("completers"),
    )
    dropouts = F.col("dropouts")
    completers = F.col("completers")
    ranked = running_totals(
        score_counts,
        {"dropouts": dropouts, "completers": completers},
        [F.desc("probability")],
        by,
    )
    tp = F.col("running_dropouts")
    fp = F.col("running_completers")
    concordant_pairs = F.sum(completers * (tp - dropouts / 2))
    weighted_precision_sum = F.sum(dropouts * ratio(tp, tp + fp))
    return ranked.groupBy(*by).agg(
        F.sum(dropouts).alias("dropouts"),
        F.sum(completers).alias("completers"),
        ratio(
            concordant_pairs, F.sum(dropouts).cast("double") * F.sum(completers)
        ).alias("roc_auc"),
        ratio(weighted_precision_sum, F.sum(dropouts)).alias("pr_auc"),
    )


def auc_by_trial(scored: DataFrame) -> DataFrame:
    """Compute ROC-AUC and average precision per trial and pooled across all trials."""
    grains = F.stack(
        F.lit(2), F.lit("trial"), "trial_id", F.lit("total"), F.lit(None)
    ).alias("grain", "trial_id")
    total = spine(scored.sparkSession, F.lit(["total"]), "grain")
    return auc_metrics(
        union_all([scored.select(grains, "probability", "dropout"), total]),
        by=["grain", "trial_id"],
    )


def threshold_sweep(scored: DataFrame, min_recall: float = RECALL_TARGET) -> DataFrame:
    """Compute confusion metrics at each cutoff from 1% to 99%, flagging the highest that meets ``min_recall``.

    Participants are bucketed by the highest cutoff they meet, so each is counted once rather than once per cutoff.
    """
    nearest_cutoff = F.rint(F.col("probability") * 100).cast("int")
    cutoff_bucket = F.when(
        F.col("probability") >= nearest_cutoff / 100, nearest_cutoff
    ).otherwise(nearest_cutoff - 1)
    bucket_counts = scored.groupBy(cutoff_bucket.alias("cutoff_percent")).agg(
        F.count_if(F.col("dropout") == 1).alias("dropouts"),
        F.count_if(F.col("dropout") == 0).alias("completers"),
    )
    cutoff = F.col("cutoff_percent")
    grid = spine(scored.sparkSession, F.sequence(F.lit(1), F.lit(99)), "cutoff_percent")
    tp, fp = (
        report_running_total(name, cutoff.desc()) for name in ("dropouts", "completers")
    )
    best_cutoff = F.max(F.when(F.col("recall") >= min_recall, cutoff)).over(
        Window.partitionBy()
    )
    return (
        sum_measures(union_all([bucket_counts, grid]), ["cutoff_percent"])
        .select(
            cutoff,
            tp.alias("tp"),
            fp.alias("fp"),
            (report_total("dropouts") - tp).alias("fn"),
            (report_total("completers") - fp).alias("tn"),
        )
        .filter(cutoff.between(1, 99))
        .select("*", *confusion_rates())
        .withColumn("is_chosen", is_true(cutoff == best_cutoff))
    )


def risk_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed dropout rates by risk decile, where decile 1 is the highest risk."""
    scores = scored.select("participant_id", "probability", "dropout")
    ranked = number_rows(
        scores, "place", order_by=[F.desc("probability"), "participant_id"]
    )
    decile = F.expr("cast(10 * (place - 1) div total_place + 1 as int)").alias("decile")
    return (
        ranked.groupBy(decile)
        .agg(
            F.count("*").alias("participants"),
            F.count_if(F.col("dropout") == 1).alias("dropouts"),
            (F.avg("probability") * 100).alias("predicted_rate"),
        )
        .withColumn("observed_rate", percent("dropouts", "participants"))
        .withColumn(
            "cumulative_recall",
            percent(
                report_running_total("dropouts", "decile"), report_total("dropouts")
            ),
        )
    )
