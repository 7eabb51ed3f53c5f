"""Cohort-level SHAP reports: feature importance, importance drift and a prioritized outreach worklist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import percent
from medlattice.model.definition import DropoutModel
from medlattice.model.explanations import input_contributions, main_concern
from medlattice.model.scoring import evaluate_trees, score
from medlattice.operators.grouping import sum_measures, report_rank, report_total
from medlattice.operators.ordering import number_rows
from medlattice.sources.scratch import materialize, scratch_scope
from medlattice.trials.cohorts import with_phase

_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def input_importance(
    participants: DataFrame, trials: DataFrame, model: DropoutModel
) -> DataFrame:
    """Rank the 15 inputs by mean absolute SHAP contribution within each trial phase."""
    contributions = input_contributions(model)
    per_trial = (
        evaluate_trees(participants, model, "shap")
        .groupBy("trial_id")
        .agg(
            F.count("*").alias("participants"),
            *[F.sum(F.abs(c)).alias(name) for name, c in contributions.items()],
        )
    )
    return (
        sum_measures(with_phase(per_trial, trials).drop("trial_id"), ["trial_phase"])
        .unpivot(
            ["trial_phase", "participants"], list(contributions), "input_name", "total"
        )
        .select("trial_phase", "input_name", "participants", _importance())
        .withColumns(
            {
                "importance_share": percent(
                    "importance", report_total("importance", "trial_phase")
                ),
                "rank_no": _importance_rank("input_name", within="trial_phase"),
            }
        )
    )


def importance_drift(
    participants: DataFrame, model: DropoutModel, period: str = "quarter"
) -> DataFrame:
    """Compute feature importance and rank by enrolment month, quarter or year, with period-over-period changes.

    The changes are null if the preceding period had no enrolments.
    """
    period_col = f"{period}_start"
    months = _MONTHS_PER_PERIOD[period]
    enrolled = participants.filter(F.col("enrolled_on").isNotNull())
    abs_shap_sums = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.sum(F.abs(F.col("shap")[index])).alias("total"),
        )
        for index, feature in enumerate(model.features)
    ]
    ranked = (
        evaluate_trees(enrolled, model, "shap")
        .groupBy(F.trunc("enrolled_on", period).alias(period_col))
        .agg(
            F.count("*").alias("participants"),
            F.array(*abs_shap_sums)
            .cast("array<struct<feature string, total double>>")
            .alias("totals"),
        )
        .select(period_col, "participants", F.inline("totals"))
        .select(period_col, "feature", "participants", _importance())
        .withColumn("rank_no", _importance_rank("feature", within=period_col))
    )
    window = Window.partitionBy("feature").orderBy(period_col)
    is_consecutive = F.lag(period_col).over(window) == F.add_months(period_col, -months)
    changes = {"importance_change": "importance", "rank_change": "rank_no"}
    return ranked.withColumns(
        {
            change: F.when(is_consecutive, F.col(name) - F.lag(name).over(window))
            for change, name in changes.items()
        }
    )


def high_risk_worklist(participants: DataFrame, model: DropoutModel) -> DataFrame:
    """Rank high-risk participants by dropout probability, overall and per trial, with each one's main concern.

    SHAP values cost more to compute than scores, so they are computed only for high-risk participants.
    """
    high_risk = score(participants, model).filter(F.col("prediction") == 1)
    worklist = evaluate_trees(high_risk, model, "shap", "ranking").select(
        "participant_id",
        "trial_id",
        "probability",
        main_concern(model).alias("main_concern"),
    )
    priority_order = [F.desc("probability"), "participant_id"]
    with scratch_scope(keep_last=True):
        worklist = number_rows(
            materialize(worklist, "calls"), "priority", priority_order
        ).drop("total_priority")
        worklist = number_rows(
            worklist, "trial_priority", priority_order, group_by=["trial_id"]
        )
    return worklist.select(
        "participant_id",
        "trial_id",
        "probability",
        "priority",
        "trial_priority",
        F.col("main_concern.feature").alias("concern"),
        F.col("main_concern.shap_value").alias("concern_shap"),
    )


def _importance() -> Column:
    return (F.col("total") / F.col("participants")).alias("importance")


def _importance_rank(tiebreaker_col: str, within: str) -> Column:
    return report_rank(F.round("importance", 9).desc(), tiebreaker_col, within=[within])
