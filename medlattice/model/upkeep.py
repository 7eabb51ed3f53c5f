"""Monitor population shift and refit a deployed model's leaf values without changing its splits."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import zero_if_null, percent, sigmoid
from medlattice.functions.columns import collection_literal
from medlattice.model.definition import DropoutModel
from medlattice.model.ensemble import Node, TreeEnsemble
from medlattice.model.scoring import evaluate_trees
from medlattice.operators.grouping import report_total
from medlattice.sources.scratch import materialize

LEARNING_RATE = 0.3
LEAF_PENALTY = 1.0

_TREES_BETWEEN_WRITES = 16


class RefreshResult(NamedTuple):
    """A model with refitted leaves and the participant count for each leaf, keyed by node ID."""

    model: DropoutModel
    participants: dict[int, int]


def population_shift(participants: DataFrame, model: DropoutModel) -> DataFrame:
    """Return each leaf's decision path and its share of participants in the current and training populations."""
    leaf_counts_df = (
        evaluate_trees(participants, model, "leaves")
        .select(F.posexplode("leaves").alias("tree_position", "node_position"))
        .groupBy("tree_position", "node_position")
        .count()
    )
    return (
        _build_leaf_table(participants.sparkSession, model.trees)
        .join(leaf_counts_df, ["tree_position", "node_position"], "left")
        .withColumn("participants", zero_if_null("count"))
        .select(
            "node_id",
            "tree_no",
            "depth",
            "decision_path",
            "participants",
            percent("participants", report_total("participants", "tree_no")).alias(
                "current_share"
            ),
            "training_share",
        )
        .withColumn("shift_points", F.col("current_share") - F.col("training_share"))
    )


def refresh_leaves(
    labelled_df: DataFrame,
    model: DropoutModel,
    learning_rate: float = LEARNING_RATE,
    penalty: float = LEAF_PENALTY,
) -> RefreshResult:
    """Refit leaf values tree by tree with a damped Newton step on the log loss, keeping the existing splits.

    Each tree depends on all earlier trees, so it needs its own aggregation, which returns one row per leaf. Leaf
    assignments are computed once and materialized. The running margin is written to that table every few trees,
    so each pass reads only a few narrow columns regardless of how many trees precede it.
    """
    if model.leaf_scale != "log_odds":
        raise ValueError("Only boosted trees can be refreshed")
    trees = {
        f"leaf_{position}": tree for position, tree in enumerate(model.trees.trees)
    }
    df = evaluate_trees(labelled_df, model, "leaves").selectExpr(
        "dropout",
        "0D AS margin",
        *[f"leaves[{position}] AS {col}" for position, col in enumerate(trees)],
    )
    prob = F.col("chance")
    newton_step = (
        learning_rate
        * F.sum(F.col("dropout") - prob)
        / (F.sum(prob * (1 - prob)) + penalty)
    )
    values = dict.fromkeys((node.node_id for node in model.trees.nodes()), 0.0)
    participant_counts = {}
    for leaf_cols in batched(trees, _TREES_BETWEEN_WRITES):
        df = materialize(df, "leaves")
        margin = F.col("margin")
        for col in leaf_cols:
            grouped = df.select(
                col, "dropout", sigmoid(margin).alias("chance")
            ).groupBy(col)
            for position, value, count in grouped.agg(
                newton_step, F.count("*")
            ).collect():
                node_id = trees[col][position].node_id
                values[node_id], participant_counts[node_id] = value, count
            margin += collection_literal(
                [values[node.node_id] for node in trees[col]], "array<double>"
            )[F.col(col)]
        df = df.withColumn("margin", margin).drop(*leaf_cols)
    return RefreshResult(
        replace(model, trees=model.trees.with_leaf_values(values)), participant_counts
    )


def build_refresh_report(
    spark: SparkSession, before: DropoutModel, refresh: RefreshResult
) -> DataFrame:
    """Return one row per leaf with its participant count and its old and new values."""
    rows = [
        {
            "node_id": old.node_id,
            "tree_no": old.tree_no,
            "participants": refresh.participants.get(old.node_id, 0),
            "old_value": old.leaf_value,
            "new_value": new.leaf_value,
        }
        for old, new in zip(before.trees.nodes(), refresh.model.trees.nodes())
        if old.is_leaf
    ]
    schema = "node_id bigint, tree_no int, participants bigint, old_value double, new_value double"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def _build_leaf_table(spark: SparkSession, trees: TreeEnsemble) -> DataFrame:
    positions_by_node_id = {
        node.node_id: {"tree_position": tree_position, "node_position": node_position}
        for tree_position, tree in enumerate(trees.trees)
        for node_position, node in enumerate(tree)
    }
    rows = [
        {
            **positions_by_node_id[path[-1].node_id],
            "node_id": path[-1].node_id,
            "tree_no": path[-1].tree_no,
            "depth": len(path) - 1,
            "decision_path": _format_decision_path(path),
            "training_share": 100 * path[-1].cover / path[0].cover,
        }
        for path in trees.paths()
    ]
    schema = (
        "tree_position int, node_position int, node_id bigint, tree_no int, depth int, decision_path string, "
        "training_share double"
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def _format_decision_path(path: Sequence[Node]) -> str:
    """Format a root-to-leaf path as a string, e.g. ``age:L/bmi:R``."""
    edges = zip(path, path[1:])
    return "/".join(
        f"{split.feature}:{'L' if child.node_id == split.left_id else 'R'}"
        for split, child in edges
    )
