"""NumPy routines that run on Arrow batches inside Spark tasks.

A batch is a matrix with shape (features, records), where NaN marks a missing value. Each record's result is
independent of the rest of its batch. This module has no package imports, so it can be pickled by value.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Compare SHAP values at nine decimal places so floating-point noise does not affect their order or sign.
COMPARISON_SCALE = 1e9

# Leaves that depend on at most this many splits share a lookup table with one entry per combination of outcomes.
_MAX_SPLITS_PER_TABLE = 8
_QUADRATURE_CACHE: dict[int, list[tuple[float, float]]] = {}


class Tree(NamedTuple):
    """A tree stored as parallel node arrays in depth-first order. A leaf's child indices point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def goes_left(self, node: int, batch: np.ndarray) -> np.ndarray:
        values = batch[self.feature[node]]
        threshold = self.threshold[node]
        return ~(values >= threshold) if self.missing_left[node] else values < threshold

    def paths(self) -> Iterator[list[int]]:
        """Yield each root-to-leaf path as a list of node indices."""
        stack = [[0]]
        while stack:
            path = stack.pop()
            node = path[-1]
            if self.left[node] == node:
                yield path
            else:
                stack += [[*path, int(self.right[node])], [*path, int(self.left[node])]]

    def reached_leaves(self, batch: np.ndarray) -> np.ndarray:
        """Return the node index of the leaf that each record reaches."""
        index_type = np.min_scalar_type(len(self.left)).type
        leaf_indices = {}
        for node in reversed(range(len(self.left))):
            if self.left[node] == node:
                leaf_indices[node] = index_type(node)
            else:
                left = leaf_indices.pop(self.left[node])
                right = leaf_indices.pop(self.right[node])
                # Branchless arithmetic is several times faster than np.where, which branches per record.
                leaf_indices[node] = right - (right - left) * self.goes_left(
                    node, batch
                )
        return np.broadcast_to(leaf_indices[0], batch.shape[1])


class EnsembleEvaluator:
    """Evaluates an ensemble on batches of records. Each task creates one instance and reuses it across batches."""

    def __init__(self, trees: Sequence[Tree]):
        self._trees = trees

    def evaluate(
        self, features: pa.StructArray, outputs: Sequence[str]
    ) -> pa.StructArray:
        """Map each record's feature struct to a struct of the requested outputs."""
        batch = np.array(
            [values.to_numpy(zero_copy_only=False) for values in features.flatten()]
        )
        shap = self.shap(batch) if {"shap", "ranking"} & set(outputs) else None
        output_fns = {
            "margin": lambda: self.margin(batch),
            "leaves": lambda: self.leaves(batch),
            "shap": lambda: shap,
            "ranking": lambda: _rank_by_abs_shap(shap),
        }
        return pa.StructArray.from_arrays(
            [_to_arrow(output_fns[name]()) for name in outputs], outputs
        )

    def margin(self, batch: np.ndarray) -> np.ndarray:
        """Return the sum of each record's leaf values."""
        return sum(tree.value.take(tree.reached_leaves(batch)) for tree in self._trees)

    def leaves(self, batch: np.ndarray) -> np.ndarray:
        """Return the node indices of the leaves reached, with shape (trees, records)."""
        return np.array(
            [tree.reached_leaves(batch) for tree in self._trees], dtype=np.int32
        )

    def shap(self, batch: np.ndarray) -> np.ndarray:
        """Return exact Shapley values, one row per feature. Splits on absent features use a cover-weighted average."""
        shap_values = np.zeros(batch.shape)
        for group in self._leaf_groups:
            for feature, values in group.contributions(batch).items():
                shap_values[feature] += values
        return shap_values

    @cached_property
    def _leaf_groups(self) -> list["_LeafGroup"]:
        return [
            _LeafGroup(tree, paths)
            for tree in self._trees
            for paths in _group_adjacent_paths(tree)
        ]


class _LeafGroup:
    """A subset of one tree's leaves. Shapley values are additive over leaves, so groups are solved independently."""

    def __init__(self, tree: Tree, paths: list[list[int]]):
        self._tree, self._paths = tree, paths
        self._splits = sorted({node for path in paths for node in path[:-1]})
        self._tables = None
        if len(self._splits) <= _MAX_SPLITS_PER_TABLE:
            outcomes = np.arange(2 ** len(self._splits))
            self._tables = self._solve(
                {
                    node: (outcomes >> bit) % 2 == 1
                    for bit, node in enumerate(self._splits)
                }
            )

    def contributions(self, batch: np.ndarray) -> dict[int, np.ndarray]:
        goes_left = {node: self._tree.goes_left(node, batch) for node in self._splits}
        if self._tables is None:
            return self._solve(goes_left)
        outcomes = sum(
            goes_left[node] * np.uint8(2**bit) for bit, node in enumerate(self._splits)
        ).astype(np.intp)
        return {
            feature: table.take(outcomes) for feature, table in self._tables.items()
        }

    def _solve(self, goes_left: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        shap_values = {}
        for path in self._paths:
            for feature, values in _leaf_shap_values(
                self._tree, path, goes_left
            ).items():
                shap_values[feature] = shap_values.get(feature, 0.0) + values
        return shap_values


def _group_adjacent_paths(tree: Tree) -> Iterator[list[list[int]]]:
    """Group consecutive leaf paths whose splits fit in one lookup table. A path over the limit gets its own group."""
    group, splits = [], set()
    for path in tree.paths():
        if group and len(splits.union(path[:-1])) > _MAX_SPLITS_PER_TABLE:
            yield group
            group, splits = [], set()
        group.append(path)
        splits.update(path[:-1])
    if splits:
        yield group


def _leaf_shap_values(
    tree: Tree, path: list[int], goes_left: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute one leaf's contribution to the Shapley value of each feature on its path.

    A feature weights a record's path to the leaf by ``on_path`` (0 or 1) when present, and by its cover fraction
    when absent. If every other feature is present with probability t, a feature's expected effect is a polynomial
    in t whose integral over [0, 1] is the Shapley value (Owen, "Multilinear Extensions of Games", 1972).
    Gauss-Legendre quadrature evaluates that integral exactly.
    """
    on_path, cover_fraction = {}, {}
    for node, child in zip(path, path[1:]):
        feature = tree.feature[node]
        on_path[feature] = on_path.get(feature, True) & (
            goes_left[node] == (child == tree.left[node])
        )
        cover_fraction[feature] = (
            cover_fraction.get(feature, 1.0) * tree.cover[child] / tree.cover[node]
        )
    integral = dict.fromkeys(on_path, 0.0)
    for t, weight in _quadrature(len(on_path) - 1):
        factors = {
            feature: t * on_path[feature] + (1 - t) * cover_fraction[feature]
            for feature in on_path
        }
        path_weight = math.prod(factors.values(), start=weight)
        for feature in on_path:
            integral[feature] = integral[feature] + path_weight / factors[feature]
    value = tree.value[path[-1]]
    return {
        feature: value
        * (on_path[feature] - cover_fraction[feature])
        * integral[feature]
        for feature in on_path
    }


def _rank_by_abs_shap(shap: np.ndarray) -> np.ndarray:
    """Sort each record's feature indices by descending absolute SHAP value, breaking ties by lowest index."""
    return np.argsort(
        -np.abs(np.rint(shap * COMPARISON_SCALE)), axis=0, kind="stable"
    ).astype(np.int32)


def _quadrature(degree: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre points and weights on [0, 1] that are exact for polynomials up to ``degree``."""
    if degree not in _QUADRATURE_CACHE:
        points, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
        _QUADRATURE_CACHE[degree] = list(zip((points + 1) / 2, weights / 2))
    return _QUADRATURE_CACHE[degree]


def _to_arrow(result: np.ndarray) -> pa.Array:
    """Convert to an Arrow array with one scalar per record for a vector, or one list per record for a matrix."""
    if result.ndim == 1:
        return pa.array(result)
    width, record_count = result.shape
    return pa.ListArray.from_arrays(
        np.arange(record_count + 1, dtype=np.int32) * width, result.T.ravel()
    )
