"""Tests for revenue reports, using small hand-checkable ledgers, and for their physical plans."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from medlattice.functions.dates import Period
from medlattice.jobs.ledger import validate_ledger
from medlattice.revenue import (
    dashboard,
    denials,
    overview,
    payers,
    receivables,
    submission,
    trends,
    worklists,
)
from medlattice.sources.store import Store, publish
from medlattice.sources.tables import read_table
from tests.support import (
    claim,
    make_event,
    create_table_df,
    collect_by_key,
    get_physical_plan,
)

PAYERS = [{"payer_id": 1, "payer_name": "Example Health", "payer_type": "Medicare"}]


@pytest.fixture
def ledger(spark):
    return lambda *claims: create_table_df(spark, "claims", list(claims))


def test_revenue_funnel_percentages_and_losses(ledger):
    stages = overview.revenue_funnel(ledger(claim(1, 136e6, 77.3e6, 64.8e6))).collect()
    assert [round(stage.percent_of_billed, 1) for stage in stages] == [100, 56.8, 47.6]
    assert [stage.loss for stage in stages] == [None, 58_700_000, 12_500_000]


def test_payer_scorecard_formats_totals_and_ratios_of_sums(ledger):
    claims = ledger(
        claim(1, 64e6, 32e6, 31.2e6, days_in_ar=42),
        claim(2, 6e5, 0, None, status="Denied", days_in_ar=43),
    )
    assert payers.payer_scorecard(claims).first()[-6:] == (
        "2",
        "$64.6M",
        "$31.2M",
        "48.3%",
        "50.0%",
        "42",
    )


def test_ar_aging_bucket_upper_bounds_are_inclusive(ledger):
    ages = [-1, 0, 30, 31, 120, 121, None]
    claims = ledger(
        *[claim(n, paid=59.99, days_in_ar=age) for n, age in enumerate(ages)],
        claim(9, paid=60),
    )
    assert collect_by_key(receivables.ar_aging(claims), "bucket_no", "open_claims") == {
        1: 3,
        2: 1,
        3: 0,
        4: 1,
        5: 1,
        6: 1,
    }
    custom_aging = receivables.ar_aging(claims, edges=(45,))
    assert collect_by_key(custom_aging, "age_bucket", "open_claims") == {
        "0-45 days": 4,
        "45+ days": 2,
        "Unknown": 1,
    }


def test_empty_ledger_returns_zero_totals_and_null_rates(ledger):
    kpis = overview.revenue_kpis(ledger()).first()
    assert (kpis.claims, kpis.billed, kpis.underpayment, kpis.collection_rate) == (
        0,
        0,
        0,
        None,
    )
    assert tuple(denials.denial_summary(ledger()).first()) == (0, 0, None, 0, 0, None)
    assert [row.grain for row in denials.preventable_denials(ledger()).collect()] == [
        "total"
    ]
    assert [row.claims for row in trends.monthly_trends(ledger()).collect()] == [0] * 24
    assert [set(row[1:]) for row in trends.trend_summary(ledger()).collect()] == [
        {None}
    ] * 4


def test_period_deltas_support_custom_period_and_unit(ledger):
    refund = claim(1, paid=-50, service_date=date(2019, 1, 31))
    claims = ledger(refund, claim(2, paid=25, service_date=date(2019, 2, 1)))
    deltas = trends.period_deltas(
        claims, Period(date(2019, 1, 1), date(2019, 3, 31)), unit="month"
    )
    paid_deltas = [
        row[2:]
        for row in deltas.filter("metric = 'paid'").orderBy("month_start").collect()
    ]
    assert paid_deltas == [(-50, None, None), (25, 75, 150), (0, -25, -100)]


def test_recent_months_are_written_in_chronological_order(spark, ledger, tmp_path):
    publish(trends.recent_months_report(ledger(claim(1))), str(tmp_path), "recent")
    (table_dir,) = Store(spark, str(tmp_path)).folders("recent")
    labels = pq.read_table(table_dir)["month_label"].to_pylist()
    assert labels == [
        f"{month} 2025" for month in ("Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
    ]


def test_deadline_rule_is_configurable(ledger):
    claims = ledger(
        *[
            claim(day, status="Pending", service_date=date(2025, 1, day))
            for day in (2, 10, 11)
        ]
    )
    worklist = worklists.ar_deadline_worklist(
        claims, date(2025, 2, 9), receivables.DeadlineRule(30, business_days=1)
    )
    assert collect_by_key(worklist, "claim_id", "due_date") == {
        2: date(2025, 2, 3),
        10: date(2025, 2, 10),
    }


def test_validate_ledger_reports_rule_violations_per_claim(spark, ledger, tmp_path):
    claims = ledger(
        claim(1),
        claim(2, paid=61, payer_id=9),
        claim(3, payer_id=None),
        claim(4, allowed=None),
    )
    store = validate_ledger(
        claims, create_table_df(spark, "payers", PAYERS), str(tmp_path)
    )
    violations = collect_by_key(store.read("failures"), "claim_id", "broken_rules")
    assert violations == {
        2: ["amounts_out_of_order", "unlisted_payer"],
        3: ["missing_value"],
    }
    assert collect_by_key(store.read("summary"), "rule_name")["unlisted_payer"][1:] == (
        1,
        Decimal(100),
        25,
    )


def test_pre_submission_check_uses_state_as_of_claim_opening(spark):
    def make_event_on_day(day, claim_id, kind="opened", **overrides):
        return make_event(day, claim_id, kind, datetime(2026, 1, day), **overrides)

    events = [
        make_event_on_day(1, 1),
        make_event_on_day(2, 1, "adjusted", patient_id=9),
        make_event_on_day(3, 2, patient_id=1, service_line="Imaging"),
        make_event_on_day(4, 3, department="ICU"),
        make_event_on_day(5, 4, service_line=None, payer_type="Medicaid"),
        make_event_on_day(6, 4, "adjusted"),
    ]
    service_date = date(2025, 7, 15)
    periods = [
        (1, service_date, service_date),
        (3, date(2020, 1, 1), None),
        (3, service_date, date(2025, 1, 1)),
        (4, None, service_date),
    ]
    records = [
        {"patient_id": patient_id, "payer_id": 1, "service_line": "Outpatient"}
        | {
            "valid_from": start_date,
            "valid_to": end_date,
            "covered_from": start_date,
            "covered_to": end_date,
        }
        for patient_id, start_date, end_date in periods
    ]
    tables = {
        "claim_events": events * 2,
        "payers": PAYERS,
        "authorizations": records,
        "coverage": records,
    }
    result_df = submission.pre_submission_check(
        *[create_table_df(spark, *table) for table in tables.items()]
    )
    assert {
        claim_id: row[-4:]
        for claim_id, row in collect_by_key(result_df, "claim_id").items()
    } == {
        1: ("", "", "", "release"),
        2: ("already_billed", "not_authorized", "", "hold"),
        3: ("", "", "", "review"),
        4: (
            "missing_field",
            "not_authorized",
            "not_covered,payer_type_mismatch",
            "hold",
        ),
    }


@pytest.mark.parametrize(
    ("report", "pushed_filter"),
    [
        (denials.denial_reasons, "EqualTo(status,Denied)"),
        (receivables.stale_claims, "GreaterThan(days_in_ar,120)"),
        (trends.recent_months_report, "GreaterThanOrEqual(service_date,2025-07-01)"),
        (worklists.ar_deadline_worklist, "LessThanOrEqual(service_date,2025-10-02)"),
        (dashboard.dashboard_pages, "IsNotNull(encounter_id)"),
    ],
)
def test_reports_push_down_filters_and_prune_biller_note(
    spark, sample_dir, report, pushed_filter
):
    plan = get_physical_plan(report(read_table(spark, sample_dir, "claims")))
    assert pushed_filter in plan and "biller_note" not in plan
