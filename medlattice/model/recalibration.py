"""Recalibrate a model's predicted probabilities for each trial."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import sigmoid
from medlattice.sources.scratch import materialize

TOLERANCE = 1e-10
MAX_PASSES = 200

# Steps shrink rapidly near the minimum. A step below this size that stops shrinking is floating-point noise.
_NOISE_FLOOR = 1e-7


def recalibrate(scored_labelled_df: DataFrame, by: str = "trial_id") -> DataFrame:
    """Fit a per-group ``intercept`` and ``slope`` that map ``margin`` to calibrated log-odds.

    The coefficients minimize the group's log loss plus an L2 penalty of half their squared distance from (0, 1).
    This keeps small groups close to the uncalibrated model and coefficients finite for single-class groups. The
    result also includes the expected dropouts before and after calibration.

    Each Newton iteration updates all groups in one aggregation, so no group is ever collected into a single task.
    Coefficients are materialized after each iteration, which truncates the lineage and lets Spark determine
    whether they are small enough to broadcast.
    """
    margins_df = materialize(
        scored_labelled_df.select(by, "margin", "dropout"), "margins"
    )
    fit_df, largest_step = _evaluate(
        margins_df.withColumns({"intercept": F.lit(0.0), "slope": F.lit(1.0)}), by
    )
    previous_step = math.inf
    for _ in range(MAX_PASSES):
        if largest_step < TOLERANCE or previous_step <= largest_step < _NOISE_FLOOR:
            return fit_df.select(
                by,
                "labelled",
                "dropouts",
                "intercept",
                "slope",
                "expected_before",
                "expected_after",
            )
        previous_step = largest_step
        updated_df = fit_df.select(
            by,
            *[(F.col(n) + F.col(f"{n}_step")).alias(n) for n in ("intercept", "slope")],
        )
        fit_df, largest_step = _evaluate(margins_df.join(updated_df, by), by)
    raise ArithmeticError(f"Recalibration did not converge in {MAX_PASSES} passes")


def _evaluate(margins_df: DataFrame, by: str) -> tuple[DataFrame, float]:
    """Return each group's statistics and next Newton step at its current coefficients, and the largest step size."""
    margin = F.col("margin")
    probability = F.col("chance")
    intercept = F.col("intercept")
    slope = F.col("slope")
    error = probability - F.col("dropout")
    curvature = probability * (1 - probability)
    stats_df = (
        margins_df.withColumn("chance", sigmoid(intercept + slope * margin))
        .groupBy(by, "intercept", "slope")
        .agg(
            F.count("*").alias("labelled"),
            F.sum("dropout").alias("dropouts"),
            F.sum(sigmoid(margin)).alias("expected_before"),
            F.sum(probability).alias("expected_after"),
            F.max(F.abs(margin)).alias("largest_margin"),
            (F.sum(error) + intercept).alias("g0"),
            (F.sum(error * margin) + slope - 1).alias("g1"),
            (F.sum(curvature) + 1).alias("h00"),
            F.sum(curvature * margin).alias("h01"),
            (F.sum(curvature * margin * margin) + 1).alias("h11"),
        )
    )
    fit_df = materialize(stats_df.withColumns(_newton_step()), "coefficients")
    return (
        fit_df,
        fit_df.agg(F.max(F.abs("intercept_step") + F.abs("slope_step"))).first()[0]
        or 0.0,
    )


def _newton_step() -> dict[str, Column]:
    """Compute the Newton step from gradient ``g`` and Hessian ``h``, damped where a full step could overshoot.

    If a step changes every log-odds by at most r, the curvature of the loss changes by at most a factor of e^r
    (Bach, "Self-concordant analysis for logistic regression", 2010). A full step therefore reduces the loss for
    r <= 1, and a step scaled by log(1 + r) / r does so for any r. This avoids the extra passes of a line search.
    """
    g0, g1, h00, h01, h11 = map(F.col, ("g0", "g1", "h00", "h01", "h11"))
    determinant = h00 * h11 - h01 * h01
    intercept_step = (h01 * g1 - h11 * g0) / determinant
    slope_step = (h01 * g0 - h00 * g1) / determinant
    max_change = F.abs(intercept_step) + F.abs(slope_step) * F.col("largest_margin")
    damping = F.when(max_change > 1, F.log1p(max_change) / max_change).otherwise(1.0)
    return {
        "intercept_step": damping * intercept_step,
        "slope_step": damping * slope_step,
    }
