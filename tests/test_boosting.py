"""Test that gradient boosting on packed rows matches MLlib while reading blocks instead of individual records."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from medlattice.model import boosting
from medlattice.model.export import export_trees
from medlattice.model.training import BoostedTrees, train_classifier
from medlattice.sources.tables import fill_defaults
from medlattice.trials.cohorts import class_sizes, class_weight


def cohort(spark, size, partitions=2):
    """Generate synthetic participants with nulls, zeros, negative values and more race categories than fit in a byte."""
    participants_df = spark.range(0, size, 1, partitions).selectExpr(
        "id",
        "if(id % 7 = 0, NULL, 15 + pmod(hash(id, 1), 3000) / 100) AS bmi",
        "double(pmod(hash(id, 2), 90) - 30) AS baseline_lab_score",
        "pmod(hash(id, 3), 4) AS missed_appointments",
        "CASE id % 3 WHEN 0 THEN 'white' WHEN 1 THEN 'typo ' || id % 280 END AS race",
    )
    risk_expr = "nvl(bmi, 70) + baseline_lab_score / 3 + 9 * missed_appointments + if(race <=> 'white', 20, 0)"
    return fill_defaults(
        participants_df.withColumn(
            "dropout", F.expr(f"int({risk_expr} > 40 + pmod(hash(id, 4), 70))")
        )
    )


def count_records_read(spark, job_group, job):
    """Run ``job`` and return the total input records across its tasks. A cached block counts as one record."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stage_ids = [
        stage.stageId
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    ]
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_stage_ids
    )


def test_additional_trees_train_on_all_rows_without_rereading_individual_records(spark):
    size = 70_000

    def fit(tree_count):
        model = train_classifier(
            cohort(spark, size), BoostedTrees(tree_count, max_depth=2)
        ).model
        assert [tree[0].cover for tree in model.trees.trees] == [size] * tree_count

    one_tree_reads, three_tree_reads = (
        count_records_read(spark, f"{count} boosted trees", lambda: fit(count))
        for count in (1, 3)
    )
    assert 0 < three_tree_reads - one_tree_reads < size / 100


@pytest.mark.parametrize(("size", "balance_classes"), [(3_000, False), (25_000, True)])
def test_trees_match_mllib(spark, monkeypatch, size, balance_classes):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 5)
    monkeypatch.setattr(boosting, "_SPLITS_PER_PASS", 3)
    participants_df = cohort(spark, size)
    fit = train_classifier(
        participants_df, BoostedTrees(tree_count=6, max_depth=4), balance_classes
    )
    weight = (
        class_weight(class_sizes(participants_df)) if balance_classes else F.lit(1.0)
    )
    gbt_params = {
        "maxIter": 6,
        "maxDepth": 4,
        "stepSize": 0.3,
        "minInstancesPerNode": 10,
        "seed": 42,
    }
    train_df = fit.space.assemble(participants_df).withColumn("weight", weight)
    mllib_model = GBTClassifier(
        labelCol="dropout", weightCol="weight", **gbt_params
    ).fit(train_df)
    expected = export_trees(spark, mllib_model, fit.space.names, fit.space.fills)
    assert {"bmi", "bmi_missing", "baseline_lab_score", "race_white"} <= set(
        expected.features
    )
    for node, expected_node in zip(
        fit.model.trees.nodes(), expected.nodes(), strict=True
    ):
        for field in ("tree_no", "feature", "threshold", "missing_left"):
            assert getattr(node, field) == getattr(expected_node, field)
        assert (node.leaf_value, node.cover) == pytest.approx(
            (expected_node.leaf_value, expected_node.cover), rel=1e-9
        )


def test_single_class_with_empty_partitions_produces_no_splits(spark):
    participants_df = cohort(spark, 3, partitions=5).withColumns(
        {"dropout": F.lit(1), "race": F.lit(None).cast("string")}
    )
    model = train_classifier(
        participants_df, BoostedTrees(tree_count=2, min_leaf_rows=1)
    ).model
    assert [(node.is_leaf, node.cover) for node in model.trees.nodes()] == [
        (True, 3),
        (True, 3),
    ]


def test_rejects_null_label(spark):
    participants_df = cohort(spark, 9).withColumn(
        "dropout", F.expr("if(id = 0, NULL, id % 2)")
    )
    with pytest.raises(Exception, match="(?i)label"):
        train_classifier(participants_df, BoostedTrees(tree_count=1))
