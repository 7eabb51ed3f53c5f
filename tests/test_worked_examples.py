"""Test queries on a small dataset against hand-calculated expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medlattice.jobs.training import CUTOFF_METRICS, deploy_cutoff
from medlattice.model.scoring import score
from medlattice.model.storage import load_model
from medlattice.plans.catalog import all_queries
from medlattice.revenue import denials, payers
from medlattice.sources.store import Store
from medlattice.sources.tables import read_table, table_path
from medlattice.trials import cohorts, evaluation, insights, retention
from tests.support import (
    append_parquet_files,
    assert_same_rows,
    claim,
    make_event,
    collect_by_key,
    leaf,
    make_model,
    node_rows,
    make_outcome,
    make_participant,
    split,
)

# Probabilities of 0.125, 0.255 and 0.5 for 0, 1 and 2+ missed appointments, respectively.
LOW = math.log(0.125 / 0.875)
MODERATE = math.log(0.255 / 0.745)
MODEL = make_model(
    split(
        "missed_appointments",
        1,
        leaf(LOW),
        split("missed_appointments", 2, leaf(MODERATE), leaf(0.0)),
    )
)
HIGH_SHAP = -(LOW + MODERATE) / 3
LOW_SHAP = LOW + HIGH_SHAP
WINTER = date(2025, 1, 1)
SPRING = date(2025, 4, 1)
AUTUMN = date(2025, 10, 1)
FEATURE = "missed_appointments"

EXPECTED_ROWS = {
    "participant_domain_check": [
        (1, 1, "age,sex", 2, False),
        *[(n, 1, "", 0, True) for n in (2, 3, 4)],
        (5, 2, "race", 1, False),
        (6, 9, "", 0, True),
    ],
    "cohort_summary": [
        ("trial", "II", 1, 4, 4, 2, 50.0),
        ("trial", None, 2, 1, 1, 0, 0.0),
        ("trial", None, 9, 1, 0, 0, None),
        ("phase", "II", None, 4, 4, 2, 50.0),
        ("phase", None, None, 2, 1, 0, 0.0),
        ("total", None, None, 6, 5, 2, 40.0),
    ],
    "auc_metrics": [
        ("trial", 1, 2, 2, 2.5 / 4, (1 / 2 + 2 / 3) / 2),
        ("trial", 2, 0, 1, None, None),
        ("total", None, 2, 3, 4.5 / 6, (1 / 2 + 2 / 3) / 2),
    ],
    "high_risk_worklist": [
        (1, 1, 0.5, 1, 1, FEATURE, HIGH_SHAP),
        (2, 1, 0.5, 2, 2, FEATURE, HIGH_SHAP),
        (6, 9, 0.5, 3, 1, FEATURE, HIGH_SHAP),
    ],
    "dropout_forecast": [
        (1, "II", 4, 1, 1, 2, 1.38, 34.5, 3),
        (2, None, 1, 1, 0, 0, 0.125, 12.5, 1),
        (9, None, 1, 0, 0, 1, 0.5, 50.0, 1),
    ],
    "validate_outcomes": [
        ("II", 4, 0, 1, 1, 1, 1, 50.0, 50.0, 50.0),
        (None, 2, 1, 0, 0, 0, 1, None, None, 100.0),
    ],
    "threshold_sweep": [
        *[(n, 2, 3, 0, 0, 100.0, 40.0, 40.0, 400 / 7, False) for n in range(1, 13)],
        *[(n, 2, 1, 0, 2, 100.0, 200 / 3, 80.0, 80.0, n == 25) for n in range(13, 26)],
        *[(n, 1, 1, 1, 2, 50.0, 50.0, 60.0, 50.0, False) for n in range(26, 51)],
        *[(n, 0, 0, 2, 3, 0.0, None, 60.0, 0.0, False) for n in range(51, 100)],
    ],
    "importance_drift": [
        (WINTER, FEATURE, 2, HIGH_SHAP, 1, None, None),
        (SPRING, FEATURE, 2, -LOW_SHAP, 1, -LOW_SHAP - HIGH_SHAP, 0),
        (AUTUMN, FEATURE, 1, HIGH_SHAP, 1, None, None),
    ],
    "intervention_lift": [
        ("trial", 1, 2, 1, 50.0, 0.0, 50.0),
        ("trial", 2, 0, 1, None, 100.0, None),
        ("total", None, 2, 2, 50.0, 50.0, 0.0),
    ],
    "denials_by_department": [
        ("ICU", 2, 1, 50.0, 0.0, 2),
        ("icu", 2, 0, 0.0, -50.0, 3),
        (None, 2, 2, 100.0, 50.0, 1),
    ],
    "denials_by_payer": [
        (1, "Same", "Medicare", 2, 1, 50.0, 50.0, 1),
        (2, "Same", "Medicare", 2, 1, 50.0, 50.0, 2),
        (7, None, None, 1, 0, 0.0, 50.0, 2),
        (None, None, None, 1, 1, 100.0, 50.0, 1),
    ],
    "denial_reasons": [
        ("Coding Error", 1, 0, 1, 2, 50.0, 50.0),
        ("Timely Filing", 1, 50, 2, 1, 50.0, 100.0),
    ],
    "denial_reason_by_payer": [
        ("Timely Filing", 0, 1, 0, 0, 0, 1),
        ("Coding Error", 0, 0, 0, 1, 0, 1),
        (None, 0, 0, 0, 0, 1, 1),
    ],
    "service_line_rollup": [
        ("service_line", "ICU", "Outpatient", 1, 100, 70, 70.0, 0.0, False),
        ("service_line", "ICU", None, 1, 100, 0, 0.0, 100.0, True),
        ("service_line", "icu", "Outpatient", 2, 200, 130, 65.0, 0.0, False),
        ("service_line", None, "Outpatient", 2, 0, 0, None, 100.0, None),
        ("department", "ICU", None, 2, 200, 70, 35.0, 50.0, True),
        ("department", "icu", None, 2, 200, 130, 65.0, 0.0, False),
        ("department", None, None, 2, 0, 0, None, 100.0, None),
        ("total", None, None, 6, 400, 200, 50.0, 50.0, True),
    ],
    "payer_mix": [
        ("Medicare", 2, 100 / 3, 70, 35.0),
        ("Self-Pay", 3, 50.0, 130, 65.0),
        (None, 1, 100 / 6, 0, 0.0),
    ],
    "collection_efficiency": [
        (1, "Same", 200, 130, 70, 60, 65.0, 700 / 13, 1),
        (7, None, 100, 80, 50, 30, 80.0, 62.5, 2),
        (2, "Same", 100, 40, 80, -40, 40.0, 200.0, 3),
        (None, None, 0, 0, 0, 0, None, None, 4),
    ],
    "stale_claims": [
        ("Paid", 1, 30, 70, "Collect underpayment"),
        ("Denied", 1, 100, 0, "Appeal or write off"),
    ],
    "underpayments_by_department": [
        ("icu", 1, 30, 1, 75.0, 75.0),
        ("ICU", 1, 10, 2, 25.0, 100.0),
    ],
    "benchmark_opportunity": [
        ("payer_type", "Medicare", 200, 130, 70, 35.0, 50.0, 7, 60.0, 130 * 0.43),
        (
            "payer_type",
            "Self-Pay",
            200,
            120,
            130,
            65.0,
            100 / 3,
            12,
            0.0,
            40 - 120 * 0.12,
        ),
        ("payer_type", None, 0, 0, 0, None, 100.0, 7, 0.0, 0.0),
        ("total", None, 400, 250, 200, 50.0, 50.0, 7, 60.0, 250 * 0.43),
    ],
    "dashboard_tile_changes": [
        ("Avg Days in AR", 147.0, -204.0, "147 days", "-204 days"),
        ("Collection Rate", 50.0, 0.0, "50%", "+0%"),
        ("Denial Rate", 50.0, 100 / 3, "50%", "+33%"),
        ("Total Denied Claims", 3.0, 100.0, "3", "+100%"),
        ("Total Denied $", 50.0, None, "$0.0M", None),
        ("Avg Denial Amount", 50 / 3, None, "$17", None),
        ("Successfully Appealed", 100 / 3, -100.0, "33%", "-100%"),
        ("Total AR", 180.0, None, "$0.0M", None),
        ("120+ Days", 130.0, -1300 / 18, "$0.0M", "-72% Critical"),
        ("0-30 Days", 0.0, 0.0, "$0.0M", "+0% Healthy"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def participant_row(participant_id, missed, arm, enrolled_on, **overrides):
        return make_participant(
            participant_id,
            missed_appointments=missed,
            retention_arm=arm,
            enrolled_on=enrolled_on,
            **overrides,
        )

    late_filing = {
        "status": "Denied",
        "denial_reason": "Timely Filing",
        "appeal_outcome": "Won",
    }
    null_department = {"department": None, "status": "Denied", "service_date": AUTUMN}
    self_pay = {"department": "icu", "payer_type": "Self-Pay"}
    return append_parquet_files(
        tmp_path_factory.mktemp("worked"),
        model_nodes=node_rows(MODEL),
        trials=[
            {"trial_id": 1, "trial_code": "A", "trial_phase": "II"},
            {"trial_id": 2, "trial_code": "B"},
        ],
        participants=[
            participant_row(1, 2, "intervention", WINTER, age=91, sex="male"),
            participant_row(
                2, 20, "intervention", date(2025, 3, 31), age=90, bmi=math.nan
            ),
            participant_row(3, 1, "control", None, sex=None),
            participant_row(4, 0, "Control", SPRING),
            participant_row(5, 0, "control", SPRING, trial_id=2, race=""),
            participant_row(6, 2, "control", AUTUMN, trial_id=9),
        ],
        trial_outcomes=[
            make_outcome(n, label) for n, label in enumerate([1, 1, 0, 1, 0, 0, None])
        ]
        * 2,
        payers=[
            {"payer_id": n, "payer_name": "Same", "payer_type": "Medicare"}
            for n in (1, 2, 3)
        ],
        claims=[
            claim(
                1,
                100,
                80,
                70,
                department="ICU",
                days_in_ar=121,
                decided_date=date(2025, 8, 14),
            ),
            claim(
                2,
                100,
                50,
                None,
                department="ICU",
                service_line=None,
                days_in_ar=126,
                **late_filing,
            ),
            claim(
                3,
                100,
                40,
                80,
                payer_id=2,
                days_in_ar=500,
                decided_date=date(2025, 8, 15),
                **self_pay,
            ),
            claim(
                4,
                100,
                80,
                50,
                payer_id=7,
                days_in_ar=120,
                service_date=AUTUMN,
                **self_pay,
            ),
            claim(
                5,
                None,
                None,
                None,
                payer_id=2,
                payer_type="Self-Pay",
                denial_reason="Coding Error",
                **null_department,
            ),
            claim(
                6,
                0,
                0,
                0,
                payer_id=None,
                payer_type=None,
                days_in_ar=5,
                decided_date=WINTER,
                **null_department,
            ),
        ],
        claim_events=[
            make_event(1, 1, "voided", datetime(2026, 1, 4, 23, 59)),
            make_event(
                2, 1, "adjusted", datetime(2026, 1, 12), paid=10, encounter_id=2
            ),
            make_event(3, 9, "opened", datetime(2026, 7, 6)),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, data_dir, name):
    rows = all_queries()[name](spark, data_dir).collect()
    normalized_rows = [
        [int(v) if isinstance(v, Decimal) and v % 1 == 0 else v for v in row]
        for row in rows
    ]
    assert_same_rows(normalized_rows, EXPECTED_ROWS[name])


def test_months_within_90_days_are_flagged_immature(spark, data_dir):
    rows_by_month = collect_by_key(
        all_queries()["immature_months"](spark, data_dir), "service_month"
    )
    assert len(rows_by_month) == 24
    assert rows_by_month[date(2025, 7, 1)][1:] == pytest.approx(
        (153, False, 3, 0, 100 / 3, 200 / 3, 200 / 3)
    )
    assert rows_by_month[date(2025, 9, 1)][1:] == (92, False, 0, 0, None, None, None)
    assert rows_by_month[AUTUMN][1:] == (61, True, 3, 0, 0, 0, 0)


def test_weekly_history_excludes_voided_claim_until_reinstated(spark, data_dir):
    weeks = sorted(all_queries()["weekly_kpi_history"](spark, data_dir).collect())
    actual = [
        (week.claims, week.encounters, week.paid, week.paid_change) for week in weeks
    ]
    assert actual == [
        (5, 5, 130, -70),
        (5, 5, 130, 0),
        (6, 5, 140, 10),
        *[(6, 5, 140, 0)] * 24,
    ]


@pytest.mark.parametrize(
    ("min_recall", "cutoff", "counts"),
    [(90, 0.25, (2, 1, 0, 2)), (101, 0.3, (1, 1, 1, 2))],
)
def test_selected_cutoff_is_persisted_with_model(
    spark, data_dir, tmp_path, min_recall, cutoff, counts
):
    source_paths = [
        table_path(data_dir, table)
        for table in ("participants", "trial_outcomes", "model_nodes")
    ]
    participant = collect_by_key(
        deploy_cutoff(spark, *source_paths, str(tmp_path), min_recall), "participant_id"
    )[3]
    assert (participant.risk_bucket, participant.previous_bucket) == (
        "High" if cutoff < 0.255 else "Moderate",
        "Moderate",
    )
    assert load_model(spark, str(tmp_path)).cutoff == cutoff
    assert Store(spark, str(tmp_path)).read(CUTOFF_METRICS).first()[:4] == counts


def test_reports_support_custom_grouping(spark, data_dir):
    participants_df, outcomes_df, trials_df, claims_df, payers_df = (
        read_table(spark, data_dir, table)
        for table in ("participants", "trial_outcomes", "trials", "claims", "payers")
    )
    cohort_df = cohorts.with_labels(score(participants_df, MODEL), outcomes_df)
    arm_col = "retention_arm"
    summary_df = cohorts.cohort_summary(cohort_df, trials_df, [arm_col]).filter(
        "grain = 'total'"
    )
    assert collect_by_key(summary_df, arm_col, "dropout_rate") == {
        "intervention": 50,
        "control": 50,
        "Control": 0,
    }
    recall_by_arm = collect_by_key(
        evaluation.validate_outcomes(cohort_df, trials_df, [arm_col]), arm_col, "recall"
    )
    assert recall_by_arm == {"intervention": 100, "control": 0, "Control": None}
    forecast_df = retention.dropout_forecast(cohort_df, trials_df, [arm_col]).filter(
        "trial_id = 1"
    )
    assert collect_by_key(forecast_df, arm_col, "extra_recruits") == {
        "intervention": 2,
        "control": 1,
        "Control": 1,
    }
    assert collect_by_key(
        insights.importance_drift(participants_df, MODEL, "year"),
        "year_start",
        "participants",
    ) == {WINTER: 5}
    ranks = collect_by_key(
        payers.collection_efficiency(claims_df, payers_df, "department"),
        "department",
        "rank_no",
    )
    assert ranks == {"ICU": 1, "icu": 2, None: 3}


def test_claim_and_denial_shares_on_20k_claims(spark):
    row_id = F.col("id")
    claims_df = spark.range(20_000).select(
        F.when(row_id < 8_500, "Commercial").otherwise("Other").alias("payer_type"),
        F.when(row_id < 2_200, "Denied").alias("status"),
        F.when(row_id < 996, "Paperwork")
        .when(row_id < 2_000, "Other")
        .alias("denial_reason"),
        *[
            F.lit(1).cast("decimal(18,2)").alias(name)
            for name in ("allowed_amount", "paid_amount")
        ],
    )
    assert (
        collect_by_key(payers.payer_mix(claims_df), "payer_type", "claim_share")[
            "Commercial"
        ]
        == 42.5
    )
    assert collect_by_key(
        denials.denial_reasons(claims_df), "denial_reason", "denial_share"
    ) == {"Paperwork": 49.8, "Other": 50.2}
