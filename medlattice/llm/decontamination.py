"""Detection of benchmark passages in training documents, tolerating word substitutions. Spark SQL only.

A spaced seed hashes the words at the ``#`` positions of a fixed mask and ignores the others, so it tolerates a
substitution that would break a contiguous n-gram. Document seeds are joined to benchmark seeds, and each candidate
match is then verified by comparing the surrounding words.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import prevent_filter_pushdown
from medlattice.llm.documents import (
    document_key,
    explode_chunks,
    normalized_words,
    text_or_empty,
    exclude_documents,
)
from medlattice.operators.grouping import salted_left_join
from medlattice.sources.scratch import materialize

_WORDS_PER_CHUNK = 256
_BLOOM_FILTER_WORDS = 2**21
_BROADCAST_SEEDS = 50_000


def _hashed_positions(mask: str) -> list[int]:
    return [k for k, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words that differ in at most ``substitutions`` positions.

    The masks are validated to be lossless: for any set of substitutions, some mask placement avoids all of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self) -> None:
        if not all(
            mask.startswith("#") and mask.endswith("#") and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("A mask must begin and end with # and fit into the window")
        placements = [
            {shift + k for k in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"These masks miss a window whose words {substituted} are replaced"
                )

    @property
    def surroundings(self) -> range:
        """Offsets, relative to a seed's first word, that span all windows containing the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment between a benchmark item (``item_id``, ``text``) and a document.

    The columns are ``doc_id``, ``item_id``, the document span ``start`` to ``end`` (exclusive), and ``item_start``.
    Positions index into ``normalized_words``. Duplicate rows in either table are reported once. An item too short
    for the rule must match in full, and one that is null, empty or shorter than every mask matches nothing.
    """
    return _find_overlaps(docs, benchmark, rule).select(
        "key.doc_id", "item_id", "start", "end", "item_start"
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and ``longest_overlap`` (in words) for each document.

    Null and empty texts are never flagged, and an empty benchmark flags no documents.
    """
    longest = F.max(F.col("end") - F.col("start"))
    stats = (
        _find_overlaps(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n"), longest.alias("longest"))
    )
    return (
        docs.select(document_key().alias("key"))
        .join(stats, "key", "left")
        .select(
            "key.doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.zeroifnull("n").alias("n_overlaps"),
            F.zeroifnull("longest").alias("longest_overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` flags, preserving all columns."""
    contaminated = _find_overlaps(docs, benchmark, rule).select("key").distinct()
    return exclude_documents(docs, materialize(contaminated, "contaminated"))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(
        "item_id", normalized_words(text_or_empty()).alias("words")
    )
    items = items.withColumn(
        "needed", F.least(F.size("words"), F.lit(rule.window - rule.substitutions))
    )
    index = _generate_seeds(items, rule).withColumnsRenamed(
        {"position": "item_position", "around": "item_around"}
    )
    index = materialize(index, "benchmark-seeds")
    corpus = docs.select(
        document_key().alias("key"), normalized_words(text_or_empty()).alias("words")
    )
    candidates = _join_seeds(
        _apply_bloom_filter(_generate_seeds(corpus, rule), index), index
    )

    positions = F.sequence(F.lit(0), F.lit(len(rule.surroundings) - 1))
    matching_positions = F.filter(
        positions, lambda pos: F.get("around", pos) == F.get("item_around", pos)
    )
    # A word starts or ends an overlap if enough other words match within one window after or before it.
    min_other_matches = F.col("needed") - 1
    starts = F.filter(
        "agreeing",
        lambda pos, i: F.get("agreeing", i + min_other_matches) - pos < rule.window,
    )
    ends = F.filter(
        "agreeing",
        lambda pos, i: pos - F.get("agreeing", i - min_other_matches) < rule.window,
    )
    context_start = F.col("position") + rule.surroundings.start
    return (
        candidates.select(
            "*", prevent_filter_pushdown(matching_positions).alias("agreeing")
        )
        .withColumns(
            {
                "start": context_start + F.array_min(starts),
                "end": context_start + F.array_max(ends) + 1,
            }
        )
        .filter(F.col("start").isNotNull())
        .groupBy(
            "key",
            "item_id",
            (F.col("position") - F.col("item_position")).alias("shift"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("item_start", F.col("start") - F.col("shift"))
    )


def _join_seeds(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Join on ``seed``, broadcasting the index if it is small enough.

    Otherwise the join is salted to handle skew, since one leaked passage may appear in most documents.
    """
    if index.count() <= _BROADCAST_SEEDS:
        return seeds.join(F.broadcast(index), "seed")
    joined = salted_left_join(
        materialize(seeds, "document-seeds"), index, ["seed"], spread_by="key"
    )
    return joined.filter(F.col("item_position").isNotNull())


def _generate_seeds(rows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode ``words`` into one row per position and mask, with ``position``, ``seed`` and context in ``around``."""
    pos = F.col("at")

    def hash_seed(mask: str) -> Column:
        hashed = F.xxhash64(
            F.lit(mask), *[F.get("words", pos + k) for k in _hashed_positions(mask)]
        )
        return F.when(pos + len(mask) <= F.size("words"), hashed)

    return (
        explode_chunks(rows, "words", _WORDS_PER_CHUNK, rule.window)
        .select("*", F.explode(F.sequence("first", "last")).alias("at"))
        .select("*", F.explode(F.array(*map(hash_seed, rule.masks))).alias("seed"))
        .filter(F.col("seed").isNotNull())
        .select(
            *[name for name in rows.columns if name != "words"],
            (F.col("offset") + pos).alias("position"),
            "seed",
            F.array(*[F.get("words", pos + k) for k in rule.surroundings]).alias(
                "around"
            ),
        )
    )


def _apply_bloom_filter(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Drop most seeds that are absent from the benchmark before the shuffle, with no false negatives.

    The Bloom filter is stored as a table of 64-bit words. It has at most ``_BLOOM_FILTER_WORDS`` rows regardless of
    the benchmark's size, so it can always be broadcast.
    """
    slot = F.col("seed").bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("cell")
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom = index.groupBy(slot).agg(F.bit_or(bits).alias("bits"))
    candidates = (
        seeds.select("*", slot)
        .join(F.broadcast(bloom), "cell")
        .filter(F.col("bits").bitwiseAND(bits) == bits)
    )
    return candidates.select(*seeds.columns)
