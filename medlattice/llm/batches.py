"""Vectorized word splitting and hashing for text batches, run inside a task with Arrow and NumPy."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word.

        Words of up to 16 bytes are read as two integers and hashed in bulk; only longer words are hashed individually.
        """
        _, offsets, data = self.values.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(self.values) + 1)
        starts, lengths = offsets[:-1], np.diff(offsets)
        uint64_view = np.ndarray(
            len(data) + 8, "<u8", data.to_pybytes() + bytes(16), strides=(1,)
        )
        head, tail = (
            uint64_view[starts + pos] & _BYTE_PREFIX_MASKS[(lengths - pos).clip(0, 8)]
            for pos in (0, 8)
        )
        hashes = mix64(mix64(head) + tail) + lengths.astype(np.uint64)
        long_indices = np.flatnonzero(lengths > 16)
        long_words = (
            self.values.take(long_indices)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes[long_indices] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes


def split_words(texts: pa.Array, separator: str | None = None) -> WordBatch:
    """Split texts on the ``separator`` regex, or on ASCII whitespace by default. Null texts yield no words."""
    texts = texts.cast(pa.string()).fill_null("")
    parts = (
        pc.split_pattern_regex(texts, separator)
        if separator
        else pc.ascii_split_whitespace(texts)
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return WordBatch(
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def slices(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices whose sizes sum to about ``limit``, to bound a task's memory usage."""
    slice_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``length`` values, indexed by start. Each pass merges two shorter windows."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] + (seed + width)) + hashes[step:]
        width += step
    return mix64(hashes + seed)
