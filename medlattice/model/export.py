"""Convert a fitted MLlib ensemble to a node table so it can be scored and explained like any other model."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Row, SparkSession

from medlattice.model.ensemble import MAX_NODES, Node, TreeEnsemble
from medlattice.operators.bounded import collect_bounded
from medlattice.sources.scratch import create_scratch_dir

FittedTrees = GBTClassificationModel | RandomForestClassificationModel


def export_trees(
    spark: SparkSession,
    fitted: FittedTrees,
    features: Sequence[str],
    fill_values: Mapping[str, float],
) -> TreeEnsemble:
    """Export the trees of a model fitted on ``features`` with missing values imputed from ``fill_values``.

    Imputation is built into the trees: at each split, a missing value follows the same branch as its fill value.
    Nodes are read from the saved model, the only public representation that includes their training weights.
    """
    model_path = f"{create_scratch_dir(spark, 'export')}/model"
    fitted.save(model_path)
    rows = collect_bounded(
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*"),
        MAX_NODES,
        "nodes",
    )
    node_ids = {
        key: index
        for index, key in enumerate(sorted((row.treeID, row.id) for row in rows))
    }
    tree_weights = fitted.treeWeights
    is_boosted = isinstance(fitted, GBTClassificationModel)

    def to_node(row: Row) -> Node:
        node_id = node_ids[row.treeID, row.id]
        # Regression nodes store their total weight first; classification nodes store one weight per class.
        cover = row.impurityStats[0] if is_boosted else sum(row.impurityStats)
        if row.leftChild < 0:
            # MLlib's GBT margin is half the log-odds. A random forest averages the leaf dropout rates.
            boosted_value = 2 * tree_weights[row.treeID] * row.prediction
            value = (
                boosted_value
                if is_boosted
                else sum(row.impurityStats[1:]) / cover / len(tree_weights)
            )
            return Node(node_id, row.treeID, True, "", 0.0, -1, -1, False, value, cover)
        feature, (mllib_threshold,) = (
            features[row.split.featureIndex],
            row.split.leftCategoriesOrThreshold,
        )
        # A value equal to the threshold goes left in MLlib but right in a node table, so use the next float up.
        threshold = math.nextafter(mllib_threshold, math.inf)
        left = node_ids[row.treeID, row.leftChild]
        right = node_ids[row.treeID, row.rightChild]
        missing_left = fill_values.get(feature, 0.0) < threshold
        return Node(
            node_id,
            row.treeID,
            False,
            feature,
            threshold,
            left,
            right,
            missing_left,
            0.0,
            cover,
        )

    return TreeEnsemble(map(to_node, rows))
