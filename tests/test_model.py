"""Tests for scoring, explaining, saving and loading dropout models."""

import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medlattice.jobs.dropout import score_forms, score_participants
from medlattice.model import explanations
from medlattice.model.ensemble import TreeEnsemble
from medlattice.model.kernels import EnsembleEvaluator
from medlattice.model.scoring import score
from medlattice.model.storage import (
    ModelLoadError,
    ModelNotFoundError,
    load_model,
    save_model,
)
from medlattice.sources.tables import read_table, table_path
from medlattice.trials.preparation import Preparation
from tests import brute_force
from tests.support import (
    APPOINTMENT_TREE,
    append_parquet_files,
    make_form,
    create_table_df,
    collect_by_key,
    leaf,
    make_model,
    node_rows,
    make_participant,
    get_physical_plan,
    split,
)

FEATURES = ["age", "bmi", "disease_severity", "prior_treatments"]
FEATURE_VALUES = st.sampled_from([0.0, 1.0, 2.0, 3.0])
TREES = st.recursive(
    st.builds(leaf, st.floats(-2, 2), st.floats(0.01, 100)),
    lambda subtrees: st.builds(
        split,
        st.sampled_from(FEATURES),
        FEATURE_VALUES,
        subtrees,
        subtrees,
        st.booleans(),
    ),
    max_leaves=25,
)
RECORDS = st.fixed_dictionaries(dict.fromkeys(FEATURES, st.none() | FEATURE_VALUES))


def assert_kernels_match_brute_force(model, records):
    batch = np.array(
        [[record[name] for record in records] for name in model.features or FEATURES],
        dtype=float,
    )
    evaluator = EnsembleEvaluator(model.trees.as_arrays())
    for record, margin, shap in zip(
        records, evaluator.margin(batch), evaluator.shap(batch).T, strict=True
    ):
        assert margin == pytest.approx(brute_force.margin(model, record), abs=1e-12)
        assert shap[: len(model.features)] == pytest.approx(
            brute_force.shapley_values(model, record), abs=1e-12
        )
        assert explanations.base_value(model) + shap.sum() == pytest.approx(
            margin, abs=1e-12
        )


@given(
    st.lists(TREES, min_size=1, max_size=3), st.lists(RECORDS, min_size=1, max_size=4)
)
@settings(deadline=None, database=None, derandomize=True)
def test_shap_matches_brute_force_on_random_trees(trees, records):
    assert_kernels_match_brute_force(make_model(*trees), records)


def test_shap_matches_brute_force_on_deep_tree():
    rng, tree = random.Random(1), leaf(1.0)
    for depth in range(150):
        tree = split(
            FEATURES[depth % 4],
            150 - depth,
            leaf(rng.uniform(-1, 1)),
            tree,
            missing_left=depth % 7 == 0,
        )
    records = [
        {name: rng.choice([None, rng.uniform(50, 170), 170]) for name in FEATURES}
        for _ in range(8)
    ]
    assert_kernels_match_brute_force(make_model(tree), records)


def test_score_and_explanations_match_worked_example(spark):
    adherence_col = "visit2_adherence_rate"
    missed_col = "missed_appointments"
    communication_col = "communication_score"
    adverse_events_split = split("visit2_ae_count", 2, leaf(0.75, 120), leaf(1.5, 120))
    model = make_model(
        leaf(-0.75),
        split(
            adherence_col,
            0.6,
            split(missed_col, 2, leaf(-0.25, 200), leaf(1.5, 300)),
            split(adherence_col, 0.8, leaf(-0.5, 350), leaf(-1.5, 350)),
        ),
        split(
            missed_col,
            3,
            leaf(-0.75, 720),
            split(communication_col, 3, adverse_events_split, leaf(0.25, 240)),
        ),
        split(communication_col, 2.5, leaf(0.5, 450), leaf(-0.375, 750)),
    )
    boundary_df = create_table_df(
        spark,
        "participants",
        [make_participant(1, visit2_adherence_rate=60, missed_appointments=3)],
    )
    scored_df = score(boundary_df, model, explain=True)
    row = scored_df.select(
        "*",
        explanations.top_drivers(model).alias("top"),
        explanations.main_concern(model),
    ).first()
    assert (row.margin, row.risk_bucket, row.visit2_adherence_rate) == (
        -1.375,
        "Moderate",
        60,
    )
    assert [name for name, _ in row.top] == [
        missed_col,
        communication_col,
        adherence_col,
        "visit2_ae_count",
    ]
    assert [value for _, value in row.top] == pytest.approx(
        [0.858333, -0.559375, -0.395833, -0.05625], abs=1e-6
    )
    assert row[-1].feature == missed_col


def test_scoring_supports_model_without_splits(spark):
    model = make_model(leaf(0.0))
    scored_df = score(
        create_table_df(spark, "participants", [make_participant(1)]),
        model,
        explain=True,
    )
    row = scored_df.select(
        "probability", explanations.top_drivers(model), explanations.main_concern(model)
    ).first()
    assert tuple(row) == (0.5, [], (None, None))


def test_records_can_be_rescored_with_another_model(spark):
    scored_df = score(
        create_table_df(spark, "participants", [make_participant(1)]),
        make_model(APPOINTMENT_TREE),
    )
    rescored_df = score(
        scored_df, make_model(split("visit2_adherence_rate", 0.5, leaf(9.0), leaf(0.0)))
    )
    assert (
        sorted(rescored_df.columns) == sorted(scored_df.columns)
        and rescored_df.first().probability == 0.5
    )


def test_scoring_prunes_columns_pushes_down_filters_and_evaluates_udf_once(
    spark, sample_dir
):
    scored_df = score(
        read_table(spark, sample_dir, "participants"),
        make_model(APPOINTMENT_TREE),
        explain=True,
    )
    at_risk_df = scored_df.filter("trial_id = 7 AND prediction = 1")
    plan = get_physical_plan(at_risk_df.select("participant_id", "probability", "shap"))
    assert (
        "ReadSchema: struct<participant_id:bigint,trial_id:bigint,missed_appointments:int>"
        in plan
    )
    assert "EqualTo(trial_id,7)" in plan
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_save_and_load_preserves_trees_preparation_and_cutoff(spark, tmp_path):
    model = make_model(
        split("age", 25, leaf(2.0), leaf(0.0)),
        preparation=Preparation(min_age=25),
        cutoff=0.6,
    )
    save_model(spark, replace(model, cutoff=0.1), str(tmp_path))
    save_model(spark, model, str(tmp_path))
    restored = load_model(spark, str(tmp_path))
    assert (
        restored.trees.trees
        == model.trees.trees
        == TreeEnsemble(reversed(list(model.trees.nodes()))).trees
    )
    row = score(
        create_table_df(spark, "participants", [make_participant(1, age=20)]), restored
    ).first()
    assert (row.probability, row.prediction, row.risk_bucket) == (0.5, 0, "Moderate")


def test_missing_and_corrupt_models_raise_different_errors(spark, tmp_path):
    with pytest.raises(ModelNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
    save_model(spark, make_model(APPOINTMENT_TREE), str(tmp_path / "damaged"))
    for file in Path(tmp_path, "damaged").rglob("*.parquet"):
        # Simulate corruption of the stored trees.
        file.write_bytes(b"not a model")
    with pytest.raises(ModelLoadError):
        load_model(spark, str(tmp_path / "damaged"))


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"left_id": 99}, "2 roots"),
        ({"node_id": 0}, "not unique"),
        ({"cover": 0.0}, "positive cover"),
        ({"threshold": float("nan")}, "finite"),
    ],
)
def test_rejects_invalid_trees(change, complaint):
    root, *other_nodes = make_model(APPOINTMENT_TREE).trees.nodes()
    with pytest.raises(ValueError, match=complaint):
        TreeEnsemble([root._replace(**change), *other_nodes])


def test_rejects_unknown_feature():
    with pytest.raises(ValueError, match="shoe_size"):
        make_model(split("shoe_size", 40, leaf(0.0), leaf(1.0)))


@pytest.fixture
def data_dir(tmp_path):
    return append_parquet_files(
        tmp_path / "data",
        participants=[make_participant(1), make_participant(2, missed_appointments=5)],
        participant_forms=[make_form(1, missed_appointments=1), make_form(2, age=3)],
        model_nodes=node_rows(make_model(APPOINTMENT_TREE)),
    )


def test_scoring_job_overwrites_output_and_can_skip_explanations(
    spark, data_dir, tmp_path
):
    paths = (
        table_path(data_dir, "participants"),
        table_path(data_dir, "model_nodes"),
        str(tmp_path / "out"),
    )
    explained_store = score_participants(spark, *paths)
    assert collect_by_key(
        explained_store.read("drivers"), "participant_id", "shap_value"
    ) == pytest.approx({1: -2, 2: 2})
    scores_only_store = score_participants(spark, *paths, explain=False)
    assert collect_by_key(
        scores_only_store.read("scores"), "participant_id", "risk_bucket"
    ) == {1: "Low", 2: "High"}
    assert (
        scores_only_store.read("scores").dtypes == explained_store.read("scores").dtypes
    )
    assert (
        scores_only_store.read("scores").first().top_drivers is None
        and "drivers" not in scores_only_store
    )


def test_scoring_job_writes_nothing_when_model_is_missing(spark, data_dir, tmp_path):
    with pytest.raises(ModelNotFoundError):
        score_participants(
            spark,
            table_path(data_dir, "participants"),
            f"{data_dir}/absent",
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_score_forms_stores_predictions_with_inputs(spark, data_dir, tmp_path):
    source_path = table_path(data_dir, "participant_forms")
    model_path = table_path(data_dir, "model_nodes")
    (row,) = (
        score_forms(spark, source_path, model_path, str(tmp_path / "out"))
        .read("results")
        .collect()
    )
    assert (row.form_id, row.missed_appointments, row.age, row.probability_text) == (
        1,
        1,
        55,
        "0.269",
    )
