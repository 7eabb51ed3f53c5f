"""Tree ensembles as node tables, the common format for deployed, refreshed and newly trained models."""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from medlattice.model.kernels import Tree
from medlattice.operators.bounded import collect_bounded
from medlattice.sources.schemas import MODEL_NODES, to_ddl

# Limit model size because the model is shipped to every task. This many nodes take about 50 MB.
MAX_NODES = 1_000_000


class Node(NamedTuple):
    """A row of the node table. A record goes left if its feature value is below the threshold."""

    node_id: int
    tree_no: int
    is_leaf: bool
    feature: str
    threshold: float
    left_id: int
    right_id: int
    missing_left: bool
    leaf_value: float
    cover: float


class TreeEnsemble:
    """A validated ensemble of binary trees. Nodes can be passed in any order."""

    def __init__(self, nodes: Iterable[Node]):
        sorted_nodes = sorted(nodes, key=attrgetter("tree_no", "node_id"))
        if not sorted_nodes:
            raise ValueError("A model needs at least one tree")
        if len({node.node_id for node in sorted_nodes}) < len(sorted_nodes):
            raise ValueError("Node ids are not unique")
        self.trees = [
            _traverse_depth_first(list(tree))
            for _, tree in groupby(sorted_nodes, attrgetter("tree_no"))
        ]
        self.features = sorted(
            {node.feature for node in sorted_nodes if not node.is_leaf}
        )

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> "TreeEnsemble":
        return cls(
            Node(*row)
            for row in collect_bounded(
                nodes_df.select(*MODEL_NODES), MAX_NODES, "model nodes"
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = dict(zip(MODEL_NODES, zip(*self.nodes())))
        return spark.createDataFrame(pa.table(columns), to_ddl(MODEL_NODES)).coalesce(1)

    def nodes(self) -> Iterator[Node]:
        return (node for tree in self.trees for node in tree)

    def first(self, count: int) -> "TreeEnsemble":
        """Return an ensemble of the first ``count`` trees."""
        return TreeEnsemble(node for tree in self.trees[:count] for node in tree)

    def with_leaf_values(self, values: Mapping[int, float]) -> "TreeEnsemble":
        """Return a copy with the same splits and the given leaf values, keyed by node id."""
        return TreeEnsemble(
            n._replace(leaf_value=values[n.node_id]) if n.is_leaf else n
            for n in self.nodes()
        )

    def paths(self) -> Iterator[list[Node]]:
        """Yield the nodes on each root-to-leaf path."""
        for tree, array_tree in zip(self.trees, self.as_arrays()):
            for path in array_tree.paths():
                yield [tree[index] for index in path]

    def as_arrays(self) -> list[Tree]:
        """Convert the trees to the array format used by the scoring kernels. Feature indices follow ``features``."""
        feature_indices = {name: index for index, name in enumerate(self.features)}
        return [_to_array_tree(tree, feature_indices) for tree in self.trees]


def _traverse_depth_first(nodes: list[Node]) -> list[Node]:
    """Return one tree's nodes in preorder. Raise ``ValueError`` if they do not form a valid binary tree."""
    tree_no = nodes[0].tree_no
    unvisited = {node.node_id: node for node in nodes}
    child_ids = {
        child_id
        for node in nodes
        if not node.is_leaf
        for child_id in (node.left_id, node.right_id)
    }
    stack = [node_id for node_id in unvisited if node_id not in child_ids]
    if len(stack) != 1:
        raise ValueError(f"Tree {tree_no} has {len(stack)} roots")
    preorder = []
    while stack:
        node = unvisited.pop(stack.pop(), None)
        if node is None:
            raise ValueError(
                f"Tree {tree_no} has a split whose child is missing or shared"
            )
        if not (
            node.cover > 0
            and math.isfinite(node.leaf_value if node.is_leaf else node.threshold)
        ):
            raise ValueError(
                f"Node {node.node_id} needs a positive cover and a finite value"
            )
        preorder.append(node)
        if not node.is_leaf:
            stack += [node.right_id, node.left_id]
    if unvisited:
        raise ValueError(f"Tree {tree_no} has nodes that its root does not lead to")
    return preorder


def _to_array_tree(tree: list[Node], feature_indices: Mapping[str, int]) -> Tree:
    node_indices = {node.node_id: index for index, node in enumerate(tree)}
    return Tree(
        feature=np.array(
            [0 if node.is_leaf else feature_indices[node.feature] for node in tree]
        ),
        threshold=np.array([node.threshold for node in tree], dtype=float),
        missing_left=np.array([node.missing_left for node in tree], dtype=bool),
        left=np.array(
            [
                node_indices[node.node_id if node.is_leaf else node.left_id]
                for node in tree
            ]
        ),
        right=np.array(
            [
                node_indices[node.node_id if node.is_leaf else node.right_id]
                for node in tree
            ]
        ),
        value=np.array([node.leaf_value for node in tree], dtype=float),
        cover=np.array([node.cover for node in tree], dtype=float),
    )
