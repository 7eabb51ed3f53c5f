"""Exact deduplication that avoids skew when one text has millions of copies. Spark SQL only.

A Misra-Gries sketch finds the few candidate hot digests, and an exact count verifies them. Their canonical ranks are
broadcast, so their duplicates are resolved map-side. Only the remaining digests, none of which is a hot key, are
shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlattice.llm.documents import text_or_empty
from medlattice.sources.scratch import materialize

HOT_KEY_FRACTION = 0.001

# Cap the number of tasks that count digests, because a single task merges all of their counters.
_COUNTING_TASKS = 2048


def mark_exact_duplicates(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared without normalization, and null equals empty. Each duplicate group keeps the row with the
    largest id; null ids rank lowest, and exactly one row is kept on a tie. ``hot_key_fraction`` is the fraction of
    all rows above which a text is treated as a hot key. It affects performance only, never the result.
    """
    rank = F.struct("doc_id", F.monotonically_increasing_id().alias("row_no"))
    digests = materialize(
        docs.select(F.sha2(text_or_empty(), 256).alias("digest"), rank.alias("rank")),
        "digests",
    )
    return with_canonical_rank(digests, hot_key_fraction).select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, preserving all columns."""
    hashed = docs.select(
        F.sha2(text_or_empty(), 256).alias("digest"),
        F.struct("doc_id").alias("rank"),
        F.struct("*").alias("row"),
    )
    hot_keys = find_hot_digests(
        materialize(hashed.drop("row"), "digests"), hot_key_fraction
    )
    is_candidate = F.col("winner").isNull() | (F.col("rank") == F.col("winner"))
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("rank"))
    )
    candidates = hashed.join(F.broadcast(hot_keys), "digest", "left").filter(
        is_candidate
    )
    return (
        candidates.select("row", row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def with_canonical_rank(
    df: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Add ``winner`` (the maximum ``rank``) and ``group_size`` (the row count) per ``digest``.

    The input is scanned several times, so it should be narrow and materialized.
    """
    hot_keys = F.broadcast(find_hot_digests(df, hot_key_fraction))
    window = Window.partitionBy("digest")
    aggregates = {
        "winner": F.max("rank").over(window),
        "group_size": F.count("*").over(window),
    }
    return df.join(hot_keys, "digest").unionByName(
        df.join(hot_keys, "digest", "left_anti").withColumns(aggregates)
    )


def find_hot_digests(
    df: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``digest``, ``winner`` and ``group_size`` for duplicated digests in over ``hot_key_fraction`` of the rows.

    The result has fewer than ``1 / hot_key_fraction`` rows regardless of the input size. ``freqItems`` keeps that many
    Misra-Gries counters, which can produce false positives but no false negatives.
    """
    frequent_items = (
        df.select("digest")
        .coalesce(_COUNTING_TASKS)
        .stat.freqItems(["digest"], hot_key_fraction)
    )
    candidates = frequent_items.select(F.explode("digest_freqItems").alias("digest"))
    verified = (
        df.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.max("rank").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, hot_key_fraction * df.count()))
    )
    return materialize(verified, "frequent-digests")
