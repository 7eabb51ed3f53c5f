"""Deterministic hash-based sampling.

Rows are selected by a predicate on a seeded hash of their key. Sampling therefore needs no shuffle and is
unaffected by row order, file layout or task retries.
"""

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.operators.selection import order_statistics

SEED = 42

_HASH_BITS = 64
_MIN_HASH = -(2 ** (_HASH_BITS - 1))


def sampling_hash(key: str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash of the key. Distinct bigint keys never collide, as the hash permutes them."""
    return F.xxhash64(F.lit(seed), key)


def stable_sample(key: str, fraction: float, seed: int = SEED) -> Column:
    """Return a predicate that selects about ``fraction`` of all keys and depends only on the key and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    if fraction == 1:
        return F.lit(True)
    return sampling_hash(key, seed) < _MIN_HASH + int(fraction * 2**_HASH_BITS)


def exact_sample(
    df: DataFrame,
    key: str,
    stratum: str,
    sizes: Mapping[Hashable, int],
    seed: int = SEED,
) -> Column:
    """Return a stratified sampling predicate that selects exactly ``sizes[value]`` rows per ``stratum`` value.

    The rows with the lowest hashes are selected, so a larger sample is a superset of a smaller one.
    """
    key_hash = sampling_hash(key, seed)
    stratum_filters = {
        value: F.col(stratum).eqNullSafe(value)
        for value, size in sizes.items()
        if size > 0
    }
    stratum_hashes = {
        value: F.when(in_stratum, key_hash)
        for value, in_stratum in stratum_filters.items()
    }
    is_sampled = F.lit(False)
    for value, (threshold,) in order_statistics(
        df, stratum_hashes, lambda value, _: [sizes[value]]
    ).items():
        is_sampled |= stratum_filters[value] & (key_hash <= threshold)
    return is_sampled
