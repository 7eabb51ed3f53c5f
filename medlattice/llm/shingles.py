"""Compute word n-gram (shingle) sets and their MinHash band hashes.

Texts are lowercased and split on ASCII whitespace. A text with fewer than ``n`` words, including an empty one, yields
a single n-gram containing all its words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from medlattice.llm.banding import LshBanding
from medlattice.llm.batches import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slices,
    split_words,
    window_hashes,
)


def shingle_set(text: Column, n: int) -> Column:
    """Return the 64-bit hashes of the distinct n-grams, packed into one binary value."""

    def build_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_hashes(texts, n)
        sorted_hashes = map(np.sort, np.split(hashes, offsets[1:-1]))
        return pa.array(
            [
                row[np.append(True, row[1:] != row[:-1])].tobytes()
                for row in sorted_hashes
            ]
        )

    @F.arrow_udf("binary")
    def shingle(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [build_sets(texts[rows]) for rows in slices(pc.binary_length(texts))]
        )

    return shingle(text)


def band_hashes(text: Column, n: int, banding: LshBanding) -> Column:
    """Return an array with one hash per LSH band. Hashes from different bands collide only by chance."""
    multipliers = np.array(banding.multipliers(), np.uint32)

    def hash_bands(texts: pa.Array) -> np.ndarray:
        hashes, offsets = _shingle_hashes(texts, n)
        values = (hashes >> 32).astype(np.uint32)
        combined = mix64(np.arange(1, len(multipliers) + 1, dtype=np.uint64))[:, None]
        for row in multipliers.T:
            combined = mix64(
                combined
                + np.array(
                    [
                        np.minimum.reduceat(values * factor, offsets[:-1])
                        for factor in row
                    ]
                )
            )
        return combined.T.ravel().view(np.int64)

    @F.arrow_udf("array<bigint>")
    def minhash(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [hash_bands(texts[rows]) for rows in slices(pc.binary_length(texts))]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(multipliers), values
        )

    return minhash(text)


def _shingle_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts as a flat array, along with per-text offsets."""
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.offsets)
    ngram_counts = np.maximum(word_counts - n + 1, 1)
    padded_offsets = lengths_to_offsets(ngram_counts + n - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    return window_hashes(padded, n)[
        concat_ranges(padded_offsets[:-1], ngram_counts)
    ], lengths_to_offsets(ngram_counts)
