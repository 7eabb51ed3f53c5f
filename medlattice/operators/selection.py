"""Exact medians and other order statistics, computed by histogram refinement instead of sorting.

Spark's ``median`` holds every distinct value in one task. Here each scan builds a histogram of a few thousand
buckets, and the next scan refines the bucket containing the target rank. Only the histograms are shuffled.
Low-precision measurements take two scans, and a trillion distinct values about five, so cache inputs that are
expensive to compute.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first scan uses log-scale buckets, which need no known bounds and are robust to outliers.
_BUCKETS_PER_DOUBLING = 32
_BUCKETS_PER_REFINEMENT = 4096
_SMALLEST_EXPONENT = -1075


class _Bucket(NamedTuple):
    """The minimum, maximum and count of the values in a histogram bucket."""

    first: float
    last: float
    size: int


class _RankSearch(NamedTuple):
    """Search state: the target is at ``rank`` among the ``size`` values of ``key`` from ``first`` to ``last``."""

    key: Hashable
    first: float
    last: float
    size: int
    rank: int

    @property
    def place(self) -> tuple[Hashable, float, float]:
        return self.key, self.first, self.last


def order_statistics[Key: Hashable](
    df: DataFrame,
    exprs: Mapping[Key, Column],
    ranks: Callable[[Key, int], Sequence[int]],
    relative_error: float = 0.0,
) -> dict[Key, list[float]]:
    """Return each expression's values at the requested 1-based ascending ranks, ignoring nulls.

    ``ranks`` maps an expression's key and non-null count to the ranks to find. The expressions must share one
    numeric type and contain no NaN. A nonzero ``relative_error`` saves scans by allowing a result's rank to be
    too low by up to that fraction of the count.
    """
    histograms = _compute_histograms(
        df, {key: (expr, _log_scale_bucket(expr)) for key, expr in exprs.items()}
    )
    searches = [
        _narrow_search(key, rank, buckets)
        for key, buckets in histograms.items()
        for rank in ranks(key, sum(bucket.size for bucket in buckets))
    ]
    tolerances = {
        key: relative_error * sum(bucket.size for bucket in buckets)
        for key, buckets in histograms.items()
    }
    while pending := dict.fromkeys(
        s.place for s in searches if s.first < s.last and s.size > tolerances[s.key]
    ):
        histograms = _compute_histograms(
            df,
            {span: _equal_width_buckets(exprs[span[0]], *span[1:]) for span in pending},
        )
        searches = [
            (
                _narrow_search(s.key, s.rank, histograms[s.place])
                if s.place in pending
                else s
            )
            for s in searches
        ]
    return {
        key: [search.first for search in searches if search.key == key] for key in exprs
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median, averaging the middle two for an even count, or ``None`` if it has no values."""
    exprs = {name: F.col(name).cast("double") for name in columns}
    middle_values = order_statistics(
        df, exprs, lambda _, count: [(count + 1) // 2, count // 2 + 1] if count else []
    )
    return {
        name: sum(values) / 2 if values else None
        for name, values in middle_values.items()
    }


def approximate_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float
) -> dict[str, float | None]:
    """Return a value from each column whose rank is within ``relative_error * count`` of the median's."""
    exprs = {name: F.col(name).cast("double") for name in columns}
    middle_values = order_statistics(
        df, exprs, lambda _, count: [(count + 1) // 2] if count else [], relative_error
    )
    return {
        name: values[0] if values else None for name, values in middle_values.items()
    }


def _log_scale_bucket(value: Column) -> Column:
    return F.signum(value) * F.rint(
        (F.log2(F.abs(value.cast("double"))) - _SMALLEST_EXPONENT)
        * _BUCKETS_PER_DOUBLING
    )


def _equal_width_buckets(
    value: Column, lower: float, upper: float
) -> tuple[Column, Column]:
    value_in_range = F.when(value.between(lower, upper), value)
    return value_in_range, F.rint(
        (value_in_range - lower) / (upper - lower) * _BUCKETS_PER_REFINEMENT
    )


def _compute_histograms(
    df: DataFrame, specs: Mapping[Hashable, tuple[Column, Column]]
) -> dict[Hashable, list[_Bucket]]:
    """Return the sorted, non-empty buckets for each (value, bucket ID) expression pair, using a single scan.

    Bucket IDs are bounded, so the number of rows collected to the driver is bounded regardless of input size.
    """
    if not specs:
        return {}
    pairs = [
        F.struct(value.alias("value"), bucket_id.alias("range_no"))
        for value, bucket_id in specs.values()
    ]
    buckets_df = (
        df.select(F.posexplode(F.array(*pairs)).alias("position", "pair"))
        .filter(F.isnotnull("pair.value"))
        .groupBy("position", "pair.range_no")
        .agg(F.min("pair.value"), F.max("pair.value"), F.count("*"))
    )
    histograms = [[] for _ in specs]
    for position, _, *bucket_stats in buckets_df.collect():
        histograms[position].append(_Bucket(*bucket_stats))
    return dict(zip(specs, map(sorted, histograms)))


def _narrow_search(key: Hashable, rank: int, buckets: Sequence[_Bucket]) -> _RankSearch:
    for lower, upper, size in buckets:
        if rank <= size:
            return _RankSearch(key, lower, upper, size, rank)
        rank -= size
    raise ValueError(f"{key!r} has too few values")
