"""Tests for training sets and trained models: exact splits, holdout accuracy and data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from medlattice.jobs import training as jobs
from medlattice.model.storage import load_model
from medlattice.model.training import BoostedTrees, RandomForest, train_classifier
from medlattice.operators.bounded import TooManyRowsError
from medlattice.plans.revenue.denial_reports import (
    claim_approval_model,
    new_claim_approval_scoring,
)
from medlattice.plans.trials import training as queries
from medlattice.revenue import approval
from medlattice.sources.inputs import INPUT_NAMES
from medlattice.sources.store import Store
from medlattice.sources.tables import fill_defaults, table_path
from medlattice.trials import cohorts
from tests.support import (
    append_parquet_files,
    claim,
    connect_duckdb,
    create_table_df,
    collect_by_key,
    make_outcome,
    make_participant,
    roc_auc,
    run_query,
)

TINY_ESTIMATOR = BoostedTrees(tree_count=2, max_depth=2, min_leaf_rows=1)


@pytest.fixture(scope="module")
def labels(sample_dir):
    """Map each sample participant ID to its dropout label, or ``None`` if the outcome is unknown."""
    query = """SELECT DISTINCT participant_id, CASE WHEN dropout IN (0, 1) THEN dropout END
               FROM participants LEFT JOIN trial_outcomes USING (participant_id)"""
    return dict(connect_duckdb(sample_dir).sql(query).fetchall())


def create_cohort_df(spark, completers, dropouts):
    participants = spark.range(completers + dropouts)
    return participants.selectExpr(
        "id AS participant_id",
        f"cast(id < {dropouts} AS int) AS dropout",
        "id * 2 AS age",
    )


def write_small_trial_data(output_dir, relabel=lambda participant_id, dropout: dropout):
    """Write a small trial dataset and return the paths of its participants and outcomes tables.

    By default, participants who missed appointments are labelled as dropouts. Outcomes for the second half of
    the participants are recorded in February 2025.
    """
    participants = [
        make_participant(
            n, missed_appointments=n % 3, enrolled_on=date(2025, n % 6 + 1, 1)
        )
        for n in range(60)
    ]
    recorded_dates = [date(2024, 12, 31)] * 30 + [date(2025, 2, 1)] * 30
    outcomes = [
        make_outcome(n, relabel(n, int(n % 3 > 0)), recorded_dates[n])
        for n in range(60)
    ]
    data_dir = append_parquet_files(
        output_dir, participants=participants, trial_outcomes=outcomes * 2
    )
    return table_path(data_dir, "participants"), table_path(data_dir, "trial_outcomes")


def assert_stratified_holdout(rows):
    for label, class_size in Counter(
        row.dropout for row in rows if row.dropout is not None
    ).items():
        assert sum(
            row.subset == "test" for row in rows if row.dropout == label
        ) == round(class_size / 5)


def test_stratified_split_is_exact_and_unbiased_by_id(spark, sample_dir, labels):
    rows = sorted(run_query(queries.stratified_split, spark, sample_dir).collect())
    assert {row.participant_id: row.dropout for row in rows} == {
        k: v for k, v in labels.items() if v is not None
    }
    assert_stratified_holdout(rows)
    assert fmean(row.subset == "test" for row in rows[:1000]) == pytest.approx(
        0.2, abs=0.05
    )


@pytest.mark.parametrize(("completers", "dropouts"), [(13, 2), (7, 3), (0, 1)])
def test_stratified_split_is_independent_of_row_order_and_partitioning(
    spark, completers, dropouts
):
    cohort = create_cohort_df(spark, completers, dropouts)
    rows = cohorts.stratified_split(cohort).collect()
    assert_stratified_holdout(rows)
    assert sorted(
        cohorts.stratified_split(cohort.orderBy(F.desc("age")).repartition(3)).collect()
    ) == sorted(rows)


def test_stable_holdout_is_about_20_percent_and_consistent_on_subsets(
    spark, sample_dir, labels
):
    rows = run_query(queries.stable_holdout, spark, sample_dir).collect()
    assert {row.participant_id: row.dropout for row in rows} == labels
    for label, class_size in Counter(labels.values()).items():
        holdout_count = sum(
            row.subset == "test" for row in rows if row.dropout == label
        )
        assert abs(holdout_count - class_size / 5) <= 2 * math.sqrt(class_size)
    sampled_df = spark.createDataFrame(
        [(row.participant_id,) for row in rows[::9]], "participant_id bigint"
    )
    assert [row.subset for row in cohorts.stable_holdout(sampled_df).collect()] == [
        row.subset for row in rows[::9]
    ]


def test_stratified_folds_preserve_class_distribution(spark):
    counts = Counter(
        (row.dropout, row.fold)
        for row in cohorts.stratified_folds(
            create_cohort_df(spark, 30, 11), 3
        ).collect()
    )
    assert [counts[label, fold] for label in (0, 1) for fold in range(3)] == [
        10,
        10,
        10,
        3,
        4,
        4,
    ]


@pytest.mark.parametrize(("completers", "dropouts"), [(23, 5), (4, 12), (6, 6), (3, 0)])
def test_rebalancing_equalizes_class_weight_totals_and_oversampled_counts(
    spark, completers, dropouts
):
    rebalanced_df = cohorts.rebalance_classes(
        create_cohort_df(spark, completers, dropouts)
    )
    rows = rebalanced_df.collect()
    for label in {row.dropout for row in rows}:
        copies = [row.copies for row in rows if row.dropout == label]
        assert (
            sum(copies) == max(completers, dropouts) and max(copies) - min(copies) <= 1
        )
        assert sum(
            row.class_weight for row in rows if row.dropout == label
        ) == pytest.approx(len(rows) / 2)
    assert Counter(cohorts.oversample(rebalanced_df).drop("copy_no").collect()) == {
        row: row.copies for row in rows
    }


def test_rebalancing_matches_majority_class_size_on_sample_data(
    spark, sample_dir, labels
):
    copies_by_label = Counter()
    for row in collect_by_key(
        run_query(queries.rebalance_classes, spark, sample_dir), "participant_id"
    ).values():
        copies_by_label[row.dropout] += row.copies
    assert copies_by_label[0] == copies_by_label[1] == Counter(labels.values())[0]


@pytest.mark.parametrize(
    "query", [queries.dropout_model_training, queries.dropout_forest_training]
)
def test_trained_models_meet_holdout_auc_and_recall_thresholds(
    spark, sample_dir, labels, query
):
    rows = run_query(query, spark, sample_dir).collect()
    assert (
        len(rows) == len(labels)
        and {row.participant_id: row.dropout for row in rows} == labels
    )
    assert all((row.subset == "unlabelled") == (row.dropout is None) for row in rows)
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability >= 0.3)
        for row in rows
    )
    assert_stratified_holdout(rows)
    holdout_rows = [row for row in rows if row.subset == "test"]
    assert roc_auc((row.probability, row.dropout) for row in holdout_rows) >= 0.80
    assert fmean(row.prediction for row in holdout_rows if row.dropout) >= 0.75


@pytest.mark.parametrize(
    "learner",
    [BoostedTrees(4, 3, min_leaf_rows=1), RandomForest(4, 5, min_leaf_rows=1)],
)
def test_exported_trees_match_fitted_model_on_split_thresholds_and_missing_values(
    spark, learner
):
    rng = random.Random(2)

    def create_participants_df(ages):
        value_choices = {
            "bmi": [20.0, 30.0, None, math.nan],
            "sex": ["Male", "male", None],
            "visit2_adherence_rate": [10, 90],
        }
        rows = [
            make_participant(
                n,
                age=rng.choice(ages),
                **{k: rng.choice(v) for k, v in value_choices.items()},
            )
            for n in range(300)
        ]
        return create_table_df(spark, "participants", rows).withColumn(
            "dropout", F.expr("pmod(hash(age, bmi, sex), 2)")
        )

    fit = train_classifier(
        create_participants_df([20, 30, 40, None]), learner, balance_classes=True
    )
    assert {"age", "bmi"} <= set(fit.model.features)
    assert fit.export_error(create_participants_df([25, 35, 3, None])) < 1e-12


def test_training_encodes_rare_categories_and_raises_above_max_categories(spark):
    participants = spark.range(600).selectExpr(
        "if(id % 2 = 0, 'White', 'typo ' || id) AS race", "int(id % 2) AS dropout"
    )
    model = train_classifier(
        fill_defaults(participants), BoostedTrees(tree_count=1, max_depth=1)
    ).model
    assert (
        model.features == ["race_White"]
        and "race_typo 7" in model.training["feature_names"]
    )
    with pytest.raises(TooManyRowsError):
        train_classifier(fill_defaults(participants), RandomForest(max_categories=300))


def test_max_training_rows_takes_stratified_sample(spark):
    participants = fill_defaults(
        create_cohort_df(spark, completers=900, dropouts=100).drop("age")
    )
    model = train_classifier(
        participants, BoostedTrees(tree_count=1, max_training_rows=50)
    ).model
    assert model.training["rows"] == 50
    # The single leaf's value is twice the mean label, with labels encoded as -1 and +1.
    assert [node.leaf_value for node in model.trees.nodes()] == pytest.approx(
        [2 * (5 - 45) / 50]
    )


def test_holdout_does_not_leak_into_training_and_metrics_are_stored(spark, tmp_path):
    participants_path, outcomes_path = write_small_trial_data(tmp_path / "data")
    scored_df = jobs.train_dropout_model(
        spark, participants_path, outcomes_path, str(tmp_path / "first"), TINY_ESTIMATOR
    )
    metrics = Store(spark, str(tmp_path / "first")).read("holdout_metrics").first()
    assert (
        metrics.tp,
        metrics.fp,
        metrics.fn,
        metrics.tn,
        metrics.recall,
        metrics.accuracy,
    ) == (8, 0, 0, 4, 100, 100)

    is_holdout = F.col("participant_id").isin(
        [row.participant_id for row in scored_df.collect() if row.subset == "test"]
    )
    unseen_values = {"race": "Unseen", "missed_appointments": 19}
    overrides = {
        name: F.when(is_holdout, value).otherwise(F.col(name))
        for name, value in unseen_values.items()
    }
    spark.read.parquet(participants_path).withColumns(overrides).write.parquet(
        str(tmp_path / "changed")
    )
    jobs.train_dropout_model(
        spark,
        str(tmp_path / "changed"),
        outcomes_path,
        str(tmp_path / "second"),
        TINY_ESTIMATOR,
    )
    first_model, second_model = (
        load_model(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    assert (first_model.trees.trees, first_model.training) == (
        second_model.trees.trees,
        second_model.training,
    )
    assert first_model.training["feature_names"][-2:] == ["sex_Male", "race_White"]


def test_cross_validation_validates_each_labelled_row_once_and_flags_best_params(
    spark, sample_dir, labels
):
    rows = run_query(queries.hyperparameter_search, spark, sample_dir).collect()
    assert sorted((row.max_depth, row.tree_count) for row in rows) == [
        (2, 10),
        (2, 30),
        (4, 10),
        (4, 30),
    ]
    assert {row.validated for row in rows} == {
        sum(label is not None for label in labels.values())
    }
    assert all(row.min_auc <= row.mean_auc <= row.max_auc for row in rows)
    (best,) = [row for row in rows if row.is_best]
    assert best.mean_auc == max(row.mean_auc for row in rows) >= 0.80
    assert len({row.mean_auc for row in rows}) == 4


def test_quarterly_models_meet_out_of_time_auc_threshold(spark, sample_dir):
    rows = collect_by_key(
        run_query(queries.quarterly_retraining, spark, sample_dir), "participant_id"
    ).values()
    expected = connect_duckdb(sample_dir).sql("""
        SELECT participant_id, date_trunc('quarter', enrolled_on)::DATE AS start,
            (SELECT count(DISTINCT participant_id) FROM trial_outcomes SEMI JOIN participants USING (participant_id)
             WHERE dropout IN (0, 1) AND recorded_on < start)
        FROM participants WHERE year(enrolled_on) = 2025""")
    assert sorted(row[:3] for row in rows) == sorted(expected.fetchall())
    assert roc_auc((row.probability, row.dropout) for row in rows) >= 0.78


def test_rerun_reuses_completed_quarters_and_single_class_history_scores_null(
    spark, tmp_path
):
    quarters = [date(2025, 1, 1), date(2025, 4, 1)]
    models_dir = str(tmp_path / "models")
    no_early_dropout_paths = write_small_trial_data(
        tmp_path / "data",
        lambda participant_id, dropout: dropout if participant_id >= 30 else 0,
    )
    first_run = jobs.retrain_quarterly(
        spark, *no_early_dropout_paths, models_dir, quarters, TINY_ESTIMATOR
    ).collect()
    assert {(row.training_rows, row.probability is None) for row in first_run} == {
        (30, True),
        (60, False),
    }

    second_run = jobs.retrain_quarterly(
        spark,
        *write_small_trial_data(tmp_path / "corrected"),
        models_dir,
        quarters,
        TINY_ESTIMATOR,
    ).collect()
    assert all(row.probability is not None for row in second_run)
    q2_scores = [
        {(r.participant_id, r.probability) for r in rows if r.training_rows == 60}
        for rows in (first_run, second_run)
    ]
    assert q2_scores[0] == q2_scores[1]


def test_retrained_model_contributions_sum_to_log_odds(spark, sample_dir, labels):
    rows_by_participant = defaultdict(list)
    importances = Counter()
    for row in run_query(
        queries.retrained_model_explanations, spark, sample_dir
    ).collect():
        rows_by_participant[row.participant_id].append(row)
        importances[row.input_name] += abs(row.contribution)
    assert rows_by_participant.keys() == labels.keys()
    for rows in rows_by_participant.values():
        log_odds = math.log(rows[0].probability / (1 - rows[0].probability))
        assert sorted(row.input_name for row in rows) == sorted(INPUT_NAMES)
        assert (
            abs(rows[0].base_value + sum(row.contribution for row in rows) - log_odds)
            < 1e-9
        )
    assert (
        roc_auc(
            (rows[0].probability, labels[participant_id])
            for participant_id, rows in rows_by_participant.items()
        )
        >= 0.80
    )
    assert importances["visit2_adherence_rate"] > importances["bmi"]


def test_approval_model_auc_and_calibration_on_out_of_time_holdout(spark, sample_dir):
    rows = collect_by_key(
        run_query(claim_approval_model, spark, sample_dir), "claim_id"
    ).values()
    expected = connect_duckdb(sample_dir).sql("""
        SELECT claim_id, CASE status WHEN 'Paid' THEN 1 WHEN 'Denied' THEN 0 END AS approved,
            CASE WHEN approved IS NULL THEN 'unlabelled' WHEN decided_date < '2025-07-01' THEN 'train' ELSE 'test' END
        FROM claims""")
    assert sorted(row[:3] for row in rows) == sorted(expected.fetchall())
    assert all(0 < row.probability < 1 for row in rows)
    holdout_rows = [row for row in rows if row.subset == "test"]
    assert roc_auc((row.probability, row.approved) for row in holdout_rows) >= 0.56
    assert fmean(row.probability for row in holdout_rows) == pytest.approx(
        fmean(row.approved for row in holdout_rows), abs=0.05
    )


@pytest.mark.parametrize("strict_payer", [2, None])
def test_approval_model_treats_payer_id_as_categorical_and_scores_edge_cases(
    spark, strict_payer
):
    training_claims = [
        claim(
            n,
            payer_id=n % 3 + 1,
            status="Denied" if n % 3 + 1 == strict_payer else "Paid",
        )
        for n in range(900)
    ]
    model = approval.fit_approval_model(
        approval.label_claims(create_table_df(spark, "claims", training_claims))
    )
    edge_cases = [
        claim(4, None, payer_id=None, department=None),
        claim(5, -5, payer_id=99),
        claim(6, 0),
        claim(7, 10**15),
    ]
    new_claims = create_table_df(
        spark, "claims", [claim(n, payer_id=n) for n in (1, 2, 3)] + edge_cases
    )
    probabilities = collect_by_key(model.score(new_claims), "claim_id", "probability")
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert [payer for payer in (1, 2, 3) if probabilities[payer] < 0.5] == (
        [strict_payer] if strict_payer else []
    )


def test_payer_encoding_has_no_collisions(spark):
    training_claims = [
        claim(n, payer_id=5000 + n % 100, status="Denied" if n % 2 else "Paid")
        for n in range(4000)
    ]
    claims = approval.label_claims(create_table_df(spark, "claims", training_claims))
    probabilities = dict(
        approval.fit_approval_model(claims)
        .score(claims)
        .select("payer_id", "probability")
        .collect()
    )
    assert {
        payer for payer, probability in probabilities.items() if probability > 0.6
    } == set(range(5000, 5100, 2))


def test_stored_approval_model_auc_and_calibration_on_new_claims(spark, sample_dir):
    rows = collect_by_key(
        run_query(new_claim_approval_scoring, spark, sample_dir), "claim_id"
    ).values()
    expected = connect_duckdb(sample_dir).sql("""
        SELECT claim_id, min(event_at) FILTER (event_kind = 'opened') AS opened_at,
            CASE first(status ORDER BY event_at, event_id) FILTER (event_kind = 'decided')
                WHEN 'Paid' THEN 1 WHEN 'Denied' THEN 0 END
        FROM claim_events GROUP BY claim_id HAVING opened_at IS NOT NULL""")
    assert sorted(
        (row.claim_id, row.opened_at, row.approved) for row in rows
    ) == sorted(expected.fetchall())
    probabilities, decisions = zip(
        *[(row.probability, row.approved) for row in rows if row.approved is not None]
    )
    assert roc_auc(zip(probabilities, decisions)) >= 0.58 and fmean(
        probabilities
    ) == pytest.approx(fmean(decisions), abs=0.05)
