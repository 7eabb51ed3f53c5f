"""Check leaf value refresh and per-trial recalibration against row-by-row reference implementations."""

import math
import random
from collections import defaultdict

import pytest

from medlattice.model import upkeep
from medlattice.model.recalibration import recalibrate
from medlattice.plans.trials import monitoring, training
from tests import brute_force
from tests.awkward import make_edge_case_model
from tests.support import connect_duckdb, collect_by_key, run_query


def chance(log_odds):
    return 1 / (1 + math.exp(-log_odds))


@pytest.fixture(scope="module")
def labelled_records(awkward_dir):
    relation = connect_duckdb(awkward_dir).sql(
        """
        SELECT DISTINCT * FROM participants JOIN trial_outcomes USING (participant_id) WHERE dropout IN (0, 1)"""
    )
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def test_leaf_value_refresh_refits_trees_sequentially(
    spark, awkward_dir, labelled_records, monkeypatch
):
    monkeypatch.setattr(upkeep, "_TREES_BETWEEN_WRITES", 3)
    model = make_edge_case_model()
    margins = defaultdict(float)
    expected = {}
    for tree in model.trees.trees:
        records_by_leaf = {node: [] for node in tree if node.is_leaf}
        for record in labelled_records:
            records_by_leaf[
                brute_force.find_leaf(
                    tree, brute_force.feature_values(record, model.features)
                )
            ].append(record)
        for node, records in records_by_leaf.items():
            probabilities = [
                chance(margins[record["participant_id"]]) for record in records
            ]
            gradient = sum(record["dropout"] for record in records) - sum(probabilities)
            new_value = 0.3 * gradient / (sum(p * (1 - p) for p in probabilities) + 1)
            expected[node.node_id] = pytest.approx(
                (node.tree_no, len(records), node.leaf_value, new_value), abs=1e-12
            )
            for record in records:
                margins[record["participant_id"]] += new_value

    report = collect_by_key(
        run_query(training.leaf_value_refresh, spark, awkward_dir), "node_id"
    )
    assert {node_id: row[1:] for node_id, row in report.items()} == expected
    assert any(row.participants == 0 for row in report.values())


def assert_minimizes_objective(fit, samples):
    """Assert that the fit minimizes the recalibration objective and reports the correct counts.

    The objective is 1-strongly convex, so the gradient norm bounds the distance to the minimum.
    """
    residuals = [
        (chance(fit.intercept + fit.slope * margin) - dropout, margin)
        for margin, dropout in samples
    ]
    gradient = (
        sum(r for r, _ in residuals) + fit.intercept,
        sum(r * margin for r, margin in residuals) + fit.slope - 1,
    )
    assert math.hypot(*gradient) < 1e-8
    assert (fit.labelled, fit.dropouts) == (
        len(samples),
        sum(dropout for _, dropout in samples),
    )
    assert fit.expected_before == pytest.approx(
        sum(chance(margin) for margin, _ in samples)
    )
    assert fit.expected_after + fit.intercept == pytest.approx(fit.dropouts, abs=1e-8)


def test_recalibration_minimizes_objective_per_trial(
    spark, awkward_dir, labelled_records
):
    model = make_edge_case_model()
    samples_by_trial = defaultdict(list)
    for record in labelled_records:
        margin = brute_force.margin(
            model, brute_force.feature_values(record, model.features)
        )
        samples_by_trial[record["trial_id"]].append((margin, record["dropout"]))
    fits = collect_by_key(
        run_query(monitoring.trial_recalibration, spark, awkward_dir), "trial_id"
    )
    assert fits.keys() == samples_by_trial.keys()
    for trial_id, fit in fits.items():
        assert_minimizes_objective(fit, samples_by_trial[trial_id])


def test_recalibration_converges_where_undamped_newton_steps_overshoot(spark):
    rng = random.Random(5)
    samples_by_trial = {
        "one participant": [(0.0, 1)],
        "one class": [(rng.uniform(-3, 3), 0) for _ in range(300)],
        "separable": [(margin / 10, int(margin > 0)) for margin in range(-50, 50)],
        "confidently wrong": [
            (rng.uniform(9, 12) * sign, int(sign < 0)) for sign in [1, -1] * 100
        ],
        "one margin": [(-8.0, n % 2) for n in range(400)],
    }
    rows = [
        (trial, *sample)
        for trial, samples in samples_by_trial.items()
        for sample in samples
    ]
    fits = collect_by_key(
        recalibrate(
            spark.createDataFrame(rows, "trial string, margin double, dropout int"),
            "trial",
        ),
        "trial",
    )
    for trial, samples in samples_by_trial.items():
        assert_minimizes_objective(fits[trial], samples)
