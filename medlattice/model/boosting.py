"""Histogram-based gradient boosting over all training rows, which are cached on the executors at about 24 bytes each.

Each tree level is one Spark job that aggregates residuals by node and input code. Only these histograms, whose size is
independent of the row count, are collected to the driver. Thresholds, loss and leaf values match MLlib's
``GBTClassifier``, so the trees are identical, except that tied splits always resolve to the first candidate regardless
of floating-point error.
"""

import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import sigmoid
from medlattice.functions.columns import collection_literal
from medlattice.model import histograms
from medlattice.model.definition import feature_value
from medlattice.model.ensemble import Node, TreeEnsemble
from medlattice.model.histograms import (
    TreeNode,
    Coding,
    Split,
    add_up,
    advance,
    log_odds,
)
from medlattice.sources.inputs import NUMERIC_INPUTS
from medlattice.trials.features import CategoryCounts, indicator_names
from medlattice.trials.preparation import MISSING_SUFFIX

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

# Maximum number of quantile bins per numeric input, and the approximate sample size used to compute them.
MAX_BINS = 32
THRESHOLD_SAMPLE_ROWS = 10_000

# Persisting updated log-odds costs about as much as traversing a few trees on every pass.
_TREES_PER_STORE = 5
_TREES_PER_CHECKPOINT = 100
_SPLITS_PER_PASS = 64
_MERGE_FAN_IN = 64
# Differences below this (absolute for means, relative for gains) are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Booster:
    """Fitted gradient-boosted trees that operate on the encoded form of prepared inputs."""

    trees: Sequence[Sequence[TreeNode]]
    coding: Coding
    categories: CategoryCounts

    def probability(self) -> Column:
        """Return the predicted dropout probability for prepared records."""
        trees, coding = self.trees, self.coding

        @F.arrow_udf("double")
        def margin(inputs: pa.Array) -> pa.Array:
            return pa.array(log_odds(trees, coding.encode(inputs.flatten())))

        return sigmoid(margin(F.struct(*_inputs(self.categories))))

    def export(self) -> TreeEnsemble:
        """Export the trees as a node table. At each split, a missing value follows the branch of its imputed value."""
        fill_values = dict(zip(NUMERIC_INPUTS, self.coding.fills))
        nodes = []
        for tree_no, tree in enumerate(self.trees):
            root_id = len(nodes)
            for value, cover, split, left in tree:
                fields = (True, "", 0.0, -1, -1, False, value)
                if split:
                    # Training branches left on <= but node tables use <, so raise the threshold to the next float.
                    threshold = math.nextafter(split.threshold, math.inf)
                    missing_left = fill_values.get(split.feature, 0.0) < threshold
                    fields = (
                        False,
                        split.feature,
                        threshold,
                        root_id + left,
                        root_id + left + 1,
                        missing_left,
                        0.0,
                    )
                nodes.append(Node(len(nodes), tree_no, *fields, cover))
        return TreeEnsemble(nodes)


class Boosting:
    """A gradient boosting trainer that holds prepared records, labeled by ``dropout``, and their candidate splits.

    ``class_counts`` is the number of records in each class, and ``weights`` is the per-record weight of each class.
    """

    def __init__(
        self,
        prepared_df: DataFrame,
        fill_values: Mapping[str, float],
        categories: CategoryCounts,
        class_counts: Sequence[int],
        weights: Sequence[float],
        seed: int,
    ):
        self._rows = prepared_df.select(
            *_inputs(categories), F.col("dropout").cast("double")
        )
        self._categories = categories
        self._weights = np.array(weights)
        fraction = min(THRESHOLD_SAMPLE_ROWS / sum(class_counts), 1.0)
        sample = _sample_threshold_rows(self._rows, fraction, seed).toArrow()
        row_weights = np.where(
            sample["dropout"].to_numpy() == 1, weights[1], weights[0]
        )
        expected_weight = fraction * np.dot(class_counts, weights)
        imputed_columns = [
            sample[name].fill_null(fill_values[name]).to_numpy()
            for name in NUMERIC_INPUTS
        ]
        thresholds = [
            _compute_bin_thresholds(values, row_weights, expected_weight)
            for values in imputed_columns
        ]
        widths = [2 * len(edges) + 2 for edges in thresholds] + [
            len(values) + 1 for values in categories.values()
        ]
        self._coding = Coding(
            thresholds, [fill_values[name] for name in NUMERIC_INPUTS], widths
        )
        self._splits = list(
            _generate_candidate_splits(sample, self._coding, categories)
        )
        offsets = np.cumsum([0, *widths])
        self._firsts = np.array(
            [offsets[split.input_no] + split.first for split in self._splits], dtype=int
        )
        self._lasts = np.array(
            [offsets[split.input_no] + split.last for split in self._splits], dtype=int
        )

    def fit(
        self, tree_count: int, max_depth: int, learning_rate: float, min_leaf_rows: int
    ) -> Booster:
        """Fit trees sequentially on all records, each to the residuals of the preceding trees."""
        if (
            tree_count < 1
            or max_depth < 0
            or min_leaf_rows < 1
            or not 0 < learning_rate <= 1
        ):
            raise ValueError(
                "Boosting needs a tree, a row per leaf, a depth from 0 and a learning rate in (0, 1]"
            )
        packed_df = self._rows.mapInArrow(
            self._coding.pack, "codes binary, labels binary"
        )
        cached = [
            packed_df.rdd.map(self._coding.unpack).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        ]
        trees, recent = [], ()
        try:
            while len(trees) < tree_count:
                if len(recent) == _TREES_PER_STORE:
                    cached.append(
                        cached[-1]
                        .map(partial(advance, recent))
                        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                    recent = ()
                    if len(trees) % _TREES_PER_CHECKPOINT == 0:
                        cached[-1].checkpoint()
                # Trees model half the log-odds. The first is fitted to labels of -1 and 1 (twice the residuals), and
                # later ones to the negative gradient of the log loss (four times the residuals).
                scale = 2 * (4 * learning_rate if trees else 2)
                aggregate = partial(
                    _aggregate_histograms, cached[-1], self._coding.widths, recent
                )
                trees.append(self._grow(aggregate, scale, max_depth, min_leaf_rows))
                recent += (trees[-1],)
                if len(cached) > 1:
                    cached.pop(0).unpersist()
        finally:
            for blocks in cached:
                blocks.unpersist()
        return Booster(trees, self._coding, self._categories)

    def _grow(
        self, aggregate: Callable, scale: float, max_depth: int, min_leaf_rows: int
    ) -> list[TreeNode]:
        """Grow one tree, aggregating each split's smaller child and deriving its sibling by histogram subtraction."""
        (root_hist,) = aggregate([TreeNode(0.0, 0.0)], [0])
        tree = [
            _make_leaf(
                self._weighted(root_hist)[:, : self._coding.widths[0]].sum(axis=1),
                scale,
            )
        ]
        stack = [(0, 0, root_hist)]
        while stack:
            parents = []
            while stack and len(parents) < _SPLITS_PER_PASS:
                node_index, depth, hist = stack.pop()
                if depth < max_depth and (
                    best := self._best_split(hist, min_leaf_rows)
                ):
                    split, left, right = best
                    children = [len(tree), len(tree) + 1]
                    tree[node_index] = tree[node_index]._replace(
                        split=split, left=children[0]
                    )
                    tree += [_make_leaf(left, scale), _make_leaf(right, scale)]
                    if depth + 1 < max_depth:
                        parents.append(
                            (
                                children if left[0] <= right[0] else children[::-1],
                                depth + 1,
                                hist,
                            )
                        )
            smaller_hists = (
                aggregate(tree, [smaller for (smaller, _), *_ in parents])
                if parents
                else []
            )
            for ((smaller, larger), depth, hist), smaller_hist in zip(
                parents, smaller_hists
            ):
                stack += [
                    (smaller, depth, smaller_hist),
                    (larger, depth, hist - smaller_hist),
                ]
        return tree

    def _best_split(
        self, hist: np.ndarray, min_leaf_rows: int
    ) -> tuple[Split, np.ndarray, np.ndarray] | None:
        """Return the split that most reduces residual variance, if any does, with its left and right totals."""
        weighted_hist = self._weighted(hist)
        prefix_sums = np.pad(weighted_hist.cumsum(axis=1), ((0, 0), (1, 0)))
        right = prefix_sums[:, self._lasts + 1] - prefix_sums[:, self._firsts]
        left = prefix_sums[:, [self._coding.widths[0]]] - right
        valid_indices = np.flatnonzero(np.minimum(left[0], right[0]) >= min_leaf_rows)
        left = left[:, valid_indices]
        right = right[:, valid_indices]
        mean_diffs = left[2] / left[1] - right[2] / right[1]
        if not (abs(mean_diffs) > _ROUNDING_TOLERANCE).any():
            return None
        gains = left[1] * right[1] * mean_diffs**2
        best_index = np.argmax(gains >= gains.max() * (1 - _ROUNDING_TOLERANCE))
        return (
            self._splits[valid_indices[best_index]],
            left[:, best_index],
            right[:, best_index],
        )

    def _weighted(self, hist: np.ndarray) -> np.ndarray:
        """Return the row count, total weight and weighted residual sum for each code, across both classes."""
        counts, residuals = hist
        return np.array(
            [counts.sum(axis=0), self._weights @ counts, self._weights @ residuals]
        )


def _make_leaf(totals: np.ndarray, scale: float) -> TreeNode:
    _, weight, residual_sum = totals.tolist()
    return TreeNode(scale * residual_sum / weight, weight)


def _aggregate_histograms(
    blocks: RDD,
    widths: Sequence[int],
    recent: Sequence[Sequence[TreeNode]],
    tree: Sequence[TreeNode],
    leaves: list[int],
) -> np.ndarray:
    """Aggregate histograms in one pass over all blocks, merging on the executors first if there are many partitions."""
    reduce_depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), _MERGE_FAN_IN))
    return blocks.mapPartitions(
        partial(add_up, widths, recent, tree, leaves)
    ).treeReduce(operator.add, reduce_depth)


def _inputs(categories: CategoryCounts) -> list[Column]:
    """Return the numeric inputs, followed by the categorical inputs as 1-based indices (0 if missing or unseen)."""

    def encode_category(name: str, values: Sequence[str]) -> Column:
        index_exprs = (
            [F.array_position(collection_literal(values, "array<string>"), F.col(name))]
            if values
            else []
        )
        return F.coalesce(*index_exprs, F.lit(0)).alias(name)

    numeric_columns = [feature_value(name).alias(name) for name in NUMERIC_INPUTS]
    return numeric_columns + [
        encode_category(name, list(values)) for name, values in categories.items()
    ]


def _sample_threshold_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows MLlib uses to compute thresholds. ``DataFrame.sample`` picks different rows for the same seed."""
    if fraction == 1:
        return rows
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return the midpoints that divide a sample into bins of roughly equal weight.

    Any part of ``expected_weight`` not accounted for by nonzero values is assigned to the value zero.
    """
    nonzero = values != 0
    distinct, inverse_indices = np.unique(values[nonzero], return_inverse=True)
    value_weights = np.bincount(inverse_indices, weights[nonzero]).astype(float)
    if (zero_weight := expected_weight - value_weights.sum()) > np.finfo(
        float
    ).eps * len(inverse_indices) * 100:
        zero_index = np.searchsorted(distinct, 0.0)
        distinct = np.insert(distinct, zero_index, 0.0)
        value_weights = np.insert(value_weights, zero_index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    thresholds = []
    target_weight = expected_weight / MAX_BINS
    cumulative_weights = value_weights.cumsum()
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            thresholds.append(midpoint)
            target_weight += expected_weight / MAX_BINS
    return np.array(thresholds)


def _generate_candidate_splits(
    sample: pa.Table, coding: Coding, categories: CategoryCounts
) -> Iterator[Split]:
    """Yield candidate splits in feature order: numeric inputs, missing-value indicators, then category indicators."""
    seen_codes = [set(codes.tolist()) for codes in coding.encode(sample.columns[:-1])]
    for index, (name, thresholds) in enumerate(zip(NUMERIC_INPUTS, coding.thresholds)):
        for bin_index, threshold in enumerate(thresholds.tolist(), 1):
            yield Split(name, threshold, index, 2 * bin_index, coding.widths[index] - 1)
    for index, name in enumerate(NUMERIC_INPUTS):
        yield from (
            Split(name + MISSING_SUFFIX, 0.5, index, code, code)
            for code in seen_codes[index]
            if code % 2
        )
    for index, (name, values) in enumerate(categories.items(), len(NUMERIC_INPUTS)):
        indicators = enumerate(indicator_names({name: values}), 1)
        yield from (
            Split(feature, 0.5, index, code, code)
            for code, feature in indicators
            if code in seen_codes[index]
        )
