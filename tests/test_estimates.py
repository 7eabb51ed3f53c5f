"""Tests that approximate aggregates stay within their error bounds of the exact values."""

import statistics
from collections import defaultdict

import pytest

from medlattice.plans.catalog import sql_definition
from medlattice.plans.revenue.executive import approx_encounter_counts
from medlattice.plans.revenue.payer_reports import approx_ar_percentiles
from medlattice.plans.trials.encoding import approx_input_medians
from medlattice.sources.inputs import NUMERIC_INPUTS
from tests.support import connect_duckdb, collect_by_key, run_query


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT ['month', 'department', NULL, 'total'][grouping(department, month) + 1], department, month,
            count(*), count(DISTINCT encounter_id), count(DISTINCT patient_id)
        FROM (SELECT *, date_trunc('month', service_date)::DATE AS month FROM claims)
        GROUP BY ROLLUP (department, month)""")
    expected = {
        row[:3]: (row[3], *[pytest.approx(n, rel=0.05, abs=3) for n in row[4:]])
        for row in exact_counts.fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in run_query(approx_encounter_counts, spark, data_dir).collect()
    } == expected


def test_approx_ar_percentiles_are_within_rank_error(spark, data_dir):
    days_by_group = defaultdict(list)
    ar_days = connect_duckdb(data_dir).sql(
        "SELECT payer_id, days_in_ar FROM claims WHERE days_in_ar IS NOT NULL"
    )
    for payer_id, days in ar_days.fetchall():
        days_by_group["payer", payer_id].append(days)
        days_by_group["total", None].append(days)
    rows = run_query(approx_ar_percentiles, spark, data_dir).collect()
    assert len(rows) == len(days_by_group)
    for row in rows:
        values = days_by_group[row.grain, row.payer_id]
        assert (row.claims, row.max_days) == (len(values), max(values))
        assert row.p50_days <= row.p90_days <= row.p99_days <= row.max_days
        for quantile, estimate in {
            0.5: row.p50_days,
            0.9: row.p90_days,
            0.99: row.p99_days,
        }.items():
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_input_statistics_are_within_tolerance(spark, data_dir):
    training_set = connect_duckdb(data_dir).sql(
        f"SELECT * FROM ({sql_definition('prepared_participants')}) WHERE is_training"
    )
    columns = dict(zip(training_set.columns, zip(*training_set.fetchall())))
    stats_by_input = collect_by_key(
        run_query(approx_input_medians, spark, data_dir), "input_name"
    )
    assert sorted(stats_by_input) == sorted(NUMERIC_INPUTS)
    for name, row in stats_by_input.items():
        values = [value for value in columns[name] if value is not None]
        assert (row.present, row.missing) == (
            len(values),
            len(columns[name]) - len(values),
        )
        if not values:
            assert (row.mean_value, row.deviation, row.median_value) == (
                None,
                None,
                None,
            )
            continue
        assert (row.mean_value, row.deviation) == pytest.approx(
            (statistics.fmean(values), statistics.pstdev(values))
        )
        assert min(values) <= row.median_value <= max(values)
        assert (
            sum(value < row.median_value for value in values) <= 0.501 * len(values) + 1
        )
        assert (
            sum(value > row.median_value for value in values) <= 0.501 * len(values) + 1
        )
