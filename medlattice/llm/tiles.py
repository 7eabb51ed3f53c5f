"""Exact Jaccard similarity of n-gram sets in a tile: a few small buckets, or one or two blocks of a large bucket."""

import numpy as np
import pyarrow as pa

PAIRS_SCHEMA = "node bigint, other bigint, jaccard double"
LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"

_MATRIX_CELLS = 1 << 22


def tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the pairs assigned to this tile whose Jaccard similarity is at least ``threshold``."""
    similarity = _jaccard_matrix(tile)
    left_idx, right_idx = np.nonzero(np.triu(similarity >= threshold))
    nodes = tile["node"].to_numpy()
    return pa.table(
        {
            "node": nodes[left_idx],
            "other": nodes[right_idx],
            "jaccard": similarity[left_idx, right_idx],
        }
    )


def tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return one row per matched text, with the smallest node in its connected component and its similar row count."""
    adjacency = _jaccard_matrix(tile) >= threshold
    nodes = roots = tile["node"].to_numpy()
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots
    n_links = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {
            "node": nodes[n_links > 0],
            "root": roots[n_links > 0],
            "n_links": n_links[n_links > 0],
        }
    )


def majority_set(block: pa.Table) -> pa.Table:
    """Return the block's bucket and its ``pivot``: the n-grams that occur in more than half of the block's texts."""
    shingles, counts = np.unique(
        np.concatenate(_unpack_sets(block["shingles"])), return_counts=True
    )
    pivot = shingles[2 * counts > len(block)].tobytes()
    return block.select(["bucket", "band", "blocks"])[:1].append_column(
        "pivot", pa.array([pivot])
    )


def mutual_floor(sets: pa.Array, pivots: pa.Array) -> pa.Array:
    """For each set, return a lower bound on the Jaccard similarity of any two sets at least as close to the pivot.

    In the worst case, the two sets are missing different pivot elements and contain different extra elements.
    """

    def compute_lower_bound(shingles: np.ndarray, pivot: np.ndarray) -> float:
        n_shared = len(np.intersect1d(shingles, pivot, assume_unique=True))
        return (len(pivot) - 2 * (len(pivot) - n_shared)) / (
            len(pivot) + 2 * (len(shingles) - n_shared)
        )

    return pa.array(
        map(compute_lower_bound, _unpack_sets(sets), _unpack_sets(pivots)), pa.float64()
    )


def _unpack_sets(sets: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed.as_buffer(), np.uint64) for packed in sets]


def _jaccard_matrix(tile: pa.Table) -> np.ndarray:
    """Compute the pairwise Jaccard matrix of the tile's texts, with 0 for pairs assigned to another tile.

    A pair is assigned to the first band in which it collides and, within that band, to the tile of its two blocks.
    Texts with the same ``root`` are skipped because they are already in the same connected component.
    """
    is_left = tile["block"].to_numpy() == tile["left"][0].as_py()
    roots = tile["root"].to_numpy()
    pair_mask = roots != roots[:, None]
    if tile["left"][0] != tile["right"][0]:
        pair_mask &= is_left != is_left[:, None]
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    tile_bands = tile["own_bands"].combine_chunks()
    is_tile_band = np.zeros(bands.shape, bool)
    is_tile_band[
        tile_bands.value_parent_indices().to_numpy(), tile_bands.flatten().to_numpy()
    ] = True
    collisions = bands[:, None] == bands
    pair_mask &= collisions.any(axis=2) & np.take_along_axis(
        is_tile_band, collisions.argmax(axis=2), axis=1
    )

    similarity = np.zeros(pair_mask.shape)
    candidate_idx = np.flatnonzero(pair_mask.any(axis=1))
    if len(candidate_idx):
        sets = _unpack_sets(tile["shingles"].take(candidate_idx))
        sizes = np.array([len(shingles) for shingles in sets])
        n_shared = _intersection_sizes(sets, sizes)
        similarity[np.ix_(candidate_idx, candidate_idx)] = n_shared / (
            sizes + sizes[:, None] - n_shared
        )
    return similarity * pair_mask


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in column chunks.

    Only off-diagonal entries are meaningful.
    """
    columns = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(columns) > 1
    keep_mask = is_shared[columns]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[keep_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[keep_mask]]
    chunk_width = max(1, min(is_shared.sum(), _MATRIX_CELLS // len(sets)))
    chunk_ids = columns // chunk_width
    n_shared = np.zeros((len(sets), len(sets)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        matrix = np.zeros((len(sets), chunk_width), np.float32)
        matrix[
            set_idx[chunk_ids == chunk_id], columns[chunk_ids == chunk_id] % chunk_width
        ] = 1
        n_shared += matrix @ matrix.T
    return n_shared
