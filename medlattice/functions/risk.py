"""Column expressions for dropout classification, risk buckets and confusion matrix metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import percent
from medlattice.functions.columns import ColumnOrName, as_column

# A false negative (missed dropout) costs more than a false positive (unneeded call), so the cutoff is well below 0.5.
DROPOUT_CUTOFF = 0.30
MODERATE_RISK_THRESHOLD = 0.15

LOW, MODERATE, HIGH = "Low", "Moderate", "High"
CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")


def threshold_classify(
    probability: ColumnOrName, cutoff: float = DROPOUT_CUTOFF
) -> Column:
    """Return 1 (dropout) if ``probability >= cutoff``, otherwise 0. Null or NaN input returns null."""
    return (_nan_to_null(probability) >= cutoff).cast("int")


def class_label(prediction: ColumnOrName) -> Column:
    prediction = as_column(prediction)
    return F.when(prediction == 1, "Dropout (1)").when(prediction == 0, "Completer (0)")


def risk_bucket(
    probability: ColumnOrName,
    cutoff: float = DROPOUT_CUTOFF,
    moderate_from: float = MODERATE_RISK_THRESHOLD,
) -> Column:
    """Return Low below ``moderate_from``, Moderate below ``cutoff``, otherwise High. Null or NaN input returns null."""
    probability = _nan_to_null(probability)
    return (
        F.when(probability < moderate_from, LOW)
        .when(probability < cutoff, MODERATE)
        .when(probability.isNotNull(), HIGH)
    )


def confusion_counts(
    prediction: str = "prediction", label: str = "dropout"
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``. Unlabeled rows are excluded."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return [
        F.count_if((F.col(prediction) == predicted) & (F.col(label) == actual)).alias(
            name
        )
        for name, (predicted, actual) in cells.items()
    ]


def confusion_rates(*metric_names: str) -> list[Column]:
    """Compute the requested metrics (all four by default) as percentages from the confusion matrix counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    metrics = {
        "recall": percent(tp, tp + fn),
        "precision_rate": percent(tp, tp + fp),
        "accuracy": percent(tp + tn, tp + fp + fn + tn),
        "f1": percent(2 * tp, 2 * tp + fp + fn),
    }
    return [metrics[name].alias(name) for name in metric_names or metrics]


def _nan_to_null(probability: ColumnOrName) -> Column:
    """Replace NaN with null before comparisons, because Spark treats NaN as greater than any number."""
    return F.nanvl(probability, F.lit(None))
