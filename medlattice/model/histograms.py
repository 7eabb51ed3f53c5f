"""Executor-side boosting routines that pack records into blocks and build residual histograms.

Each record is stored as one small integer code per input. Derived features need no extra storage, since every split
sends a range of one input's codes to the right. This module has no package imports, so it can be pickled by value.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Codes with shape (inputs, records), followed by each record's label and accumulated log-odds.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_BLOCK_ROWS = 30_000


class Split(NamedTuple):
    """A split whose feature exceeds the threshold if and only if its input's code is in ``[first, last]``."""

    feature: str
    threshold: float
    input_no: int
    first: int
    last: int


class TreeNode(NamedTuple):
    """A node in a list-backed tree. A split node's children come later in the list, at ``left`` and ``left + 1``."""

    value: float
    cover: float
    split: Split | None = None
    left: int = -1


class Coding(NamedTuple):
    """The mapping from inputs to bin codes, and the number of codes per input. Numeric inputs come first.

    A numeric value is encoded as twice the number of thresholds below it, and a missing value as its fill value's
    code plus one. Categorical inputs are already encoded.
    """

    thresholds: Sequence[np.ndarray]
    fills: Sequence[float]
    widths: Sequence[int]

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.widths))

    def encode(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        codes = [values.to_numpy(zero_copy_only=False) for values in inputs]
        for index, (thresholds, fill_value) in enumerate(
            zip(self.thresholds, self.fills)
        ):
            is_missing = np.isnan(codes[index])
            codes[index] = (
                2
                * np.searchsorted(
                    thresholds, np.where(is_missing, fill_value, codes[index])
                )
                + is_missing
            )
        return np.array(codes).astype(self.dtype)

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize batches into one binary row per block. Each batch holds the input columns, then the label."""
        for table in _rebatch(batches):
            *inputs, labels = table.columns
            labels = labels.to_numpy()
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("Every label has to be 0 or 1")
            codes = self.encode(inputs)
            yield pa.record_batch(
                {
                    "codes": [codes.tobytes()],
                    "labels": [labels.astype(np.int8).tobytes()],
                }
            )

    def unpack(self, packed: Sequence[bytes]) -> Block:
        codes = np.frombuffer(packed[0], self.dtype)
        labels = np.frombuffer(packed[1], np.int8)
        return codes.reshape(len(self.widths), -1), labels, np.zeros(len(labels))


def log_odds(
    trees: Sequence[Sequence[TreeNode]],
    codes: np.ndarray,
    start: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return ``start`` plus the sum of each record's leaf values."""
    return sum(
        (
            np.array([node.value for node in tree]).take(
                _find_leaf_indices(tree, codes)
            )
            for tree in trees
        ),
        start,
    )


def advance(trees: Sequence[Sequence[TreeNode]], block: Block) -> Block:
    """Return the block with the predictions of ``trees`` added to its log-odds."""
    codes, labels, margins = block
    return codes, labels, log_odds(trees, codes, margins)


def add_up(
    widths: Sequence[int],
    recent: Sequence[Sequence[TreeNode]],
    growing: Sequence[TreeNode],
    leaves: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Aggregate all blocks into one histogram array, indexed by leaf, statistic (count, residual sum), label and code.

    The last axis concatenates the codes of all inputs. A residual is the label minus the predicted probability.
    ``recent`` holds the trees not yet included in the blocks' log-odds.
    """
    histograms = [np.zeros((2, len(leaves) * 2 * width)) for width in widths]
    slot_by_node = np.full(len(growing), -1)
    slot_by_node[leaves] = range(len(leaves))
    for codes, labels, margins in blocks:
        slots = slot_by_node.take(_find_leaf_indices(growing, codes))
        if len(selected := np.flatnonzero(slots >= 0)) < len(slots):
            codes, labels, margins, slots = (
                array.take(selected, axis=-1)
                for array in (codes, labels, margins, slots)
            )
        sign = 2.0 * labels - 1
        residuals = sign / (1 + np.exp(sign * log_odds(recent, codes, margins)))
        offsets = {width: (2 * slots + labels) * width for width in set(widths)}
        for (counts, sums), width, input_codes in zip(histograms, widths, codes):
            bin_indices = offsets[width] + input_codes
            counts += np.bincount(bin_indices, minlength=len(counts))
            sums += np.bincount(bin_indices, residuals, len(sums))
    yield np.concatenate(
        [hist.reshape(2, len(leaves), 2, -1) for hist in histograms], axis=-1
    ).swapaxes(0, 1)


def _find_leaf_indices(tree: Sequence[TreeNode], codes: np.ndarray) -> np.ndarray:
    """Return the node index of the leaf that each record reaches."""
    node_idx = np.zeros(codes.shape[1], np.min_scalar_type(len(tree)))
    for i, (_, _, split, left) in enumerate(tree):
        if split:
            goes_right = (codes[split.input_no] >= split.first) & (
                codes[split.input_no] <= split.last
            )
            node_idx += (node_idx == i).view(np.uint8) * (
                goes_right.view(np.uint8) + node_idx.dtype.type(left - i)
            )
    return node_idx


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
