"""Detection of licence notices and licence texts anywhere in a document. Spark SQL only, and no text is shuffled.

Documents are split into overlapping windows of shingles (word bigrams), and templates into pieces short enough that
any occurrence falls entirely within some window. That window and the piece have a known Jaccard similarity, which
determines the number of MinHash bands. A band collision makes the template a candidate, which is verified by exact
containment: the fraction of its shingles that occur around the window.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.columns import collection_literal, prevent_filter_pushdown
from medlattice.llm.banding import LshBanding
from medlattice.llm.documents import (
    document_key,
    explode_chunks,
    normalized_words,
    text_or_empty,
)
from medlattice.llm.license_templates import TEMPLATES
from medlattice.operators.bounded import broadcast_if_small

_WINDOWS_PER_CHUNK = 128
_MAX_BROADCAST_BANDS = 1_000_000
_MAX_BROADCAST_TEMPLATES = 5_000


@dataclass(frozen=True)
class LicenseSearchConfig:
    """Licence search settings. A template matches if at least ``containment`` of its shingles occur in one region.

    Each intact piece in that region makes the template a candidate with a probability of at least ``recall``.
    """

    containment: float = 0.85
    recall: float = 0.9999
    window: int = 10
    max_hashes: int = 128

    def __post_init__(self) -> None:
        if not 0.5 < self.containment <= 1 or self.window < 2:
            raise ValueError(
                "containment must lie in (0.5, 1], and a window needs two shingles or more"
            )

    @property
    def piece(self) -> int:
        """Shingles per piece, chosen so that a match has more pieces than missing shingles and one stays intact."""
        max_size = (
            math.ceil(1 / (1 - self.containment) - 1e-9) - 1
            if self.containment < 1
            else self.window
        )
        return min(max_size, math.ceil(self.window / 3))

    @property
    def stride(self) -> int:
        return self.window - self.piece + 1

    def banding(self, min_piece_size: int) -> LshBanding:
        return LshBanding.for_recall(
            min_piece_size / self.window, self.recall, self.max_hashes
        )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    config: LicenseSearchConfig = LicenseSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` and their supporting ``matches`` for each document.

    A match has the span ``start`` to ``end`` (exclusive) in ``normalized_words``, ``license``, ``containment`` and
    ``margin`` (matched minus missing template shingles). Each template is reported once, at its best match, with ties
    broken by earliest position. When similar templates match the same passage, those with the highest margin are
    kept. Documents without a match, including null or empty ones, get empty arrays.
    """
    verified = _find_verified_matches(
        docs, _shingle_templates(docs.sparkSession, templates), config
    )
    match = F.struct("start", "end", "license", "containment", "margin")
    best_match = F.max_by(match, F.struct("containment", -F.col("start"), "end"))
    by_template = verified.groupBy("key", "template").agg(best_match.alias("match"))
    by_document = by_template.groupBy("key").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    matches = F.coalesce(_suppress_overlapping_matches(F.col("matches")), F.array())
    return (
        docs.select(document_key().alias("key"))
        .join(by_document, "key", "left")
        .select("key.doc_id", matches.alias("matches"))
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
            "matches",
        )
    )


def _find_verified_matches(
    docs: DataFrame, templates: DataFrame, config: LicenseSearchConfig
) -> DataFrame:
    """Return one row per band collision that passes the exact containment check."""
    pieces = _split_templates(templates, config.piece)
    min_piece_size, max_length = pieces.agg(
        F.min(F.size("piece")), F.max("length")
    ).first()
    if not min_piece_size:
        raise ValueError("There must be a template, and each needs two words or more")
    banding = config.banding(min_piece_size)
    index = _with_band_hashes(pieces, "piece", F.lit(0), config.piece, banding)

    words = docs.select(
        document_key().alias("key"), normalized_words(text_or_empty()).alias("words")
    )
    shingled = words.select("key", _shingles("words").alias("shingles"))
    chunks = explode_chunks(
        shingled,
        "shingles",
        _WINDOWS_PER_CHUNK * config.stride,
        2 * max_length + config.window,
    )
    windows = chunks.select(
        "*", F.explode(F.sequence("first", "last", F.lit(config.stride))).alias("at")
    )
    candidates = (
        _with_band_hashes(windows, "shingles", F.col("at"), config.window, banding)
        .join(broadcast_if_small(index, _MAX_BROADCAST_BANDS), "band_hash")
        .filter(
            F.size(
                F.array_except(
                    "piece", F.slice("shingles", F.col("at") + 1, config.window)
                )
            )
            == 0
        )
    )

    # The region is the template's expected span, padded to allow for insertions such as names and clause numbers.
    padding = F.floor(F.col("length") / 4).cast("int")
    start = F.greatest(F.col("at") - F.col("piece_at") - padding, F.lit(0))
    region = F.slice(
        "shingles", start + 1, F.col("length") + config.window + 2 * padding
    )
    regions = candidates.select(
        "key",
        "template",
        (F.col("offset") + start).alias("begin"),
        region.alias("region"),
    )
    return (
        regions.join(
            broadcast_if_small(templates, _MAX_BROADCAST_TEMPLATES), "template"
        )
        .select(
            "*",
            prevent_filter_pushdown(F.array_intersect("region", "wording")).alias(
                "shared"
            ),
        )
        .withColumn("containment", F.size("shared") / F.col("distinct_shingles"))
        .filter(F.col("containment") >= config.containment)
        .withColumn("margin", 2 * F.size("shared") - F.col("distinct_shingles"))
        .withColumn(
            "start",
            F.col("begin") + F.array_position("region", F.element_at("shared", 1)) - 1,
        )
        .withColumn(
            "end",
            F.col("begin") + F.array_position("region", F.element_at("shared", -1)) + 1,
        )
    )


def _shingles(words: str) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: F.xxhash64(left, right),
    )


def _shingle_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    exploded = F.posexplode(
        collection_literal(entries, "array<struct<license: string, text: string>>")
    ).alias("template", "entry")
    return (
        spark.range(1, numPartitions=1)
        .select(exploded)
        .select(
            "template",
            "entry.license",
            normalized_words(F.col("entry.text")).alias("words"),
        )
        .select("template", "license", _shingles("words").alias("wording"))
        .withColumn("distinct_shingles", F.size(F.array_distinct("wording")))
    )


def _split_templates(templates: DataFrame, size: int) -> DataFrame:
    """Split each template into pieces of ``size`` shingles. The last overlaps the previous one to stay full-size."""
    length = F.size("wording")
    offsets = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(size))
    starts = F.transform(
        offsets, lambda offset: F.greatest(F.least(offset, length - size), F.lit(0))
    )
    piece = F.array_distinct(F.slice("wording", F.col("piece_at") + 1, size))
    exploded = templates.select("*", F.explode(starts).alias("piece_at"))
    return exploded.select(
        "template", length.alias("length"), "piece_at", piece.alias("piece")
    )


def _with_band_hashes(
    df: DataFrame, shingles: str, start: Column, count: int, banding: LshBanding
) -> DataFrame:
    """Explode each row into one row per band, with the ``band_hash`` of the ``count`` shingles starting at ``start``.

    The shingles are projected to scalar columns because Spark generates code for ``least`` but interprets
    higher-order array functions. Only their top 31 bits are used, to avoid overflow in the multiplication.
    """
    values = {
        f"value_{k}": F.shiftrightunsigned(F.get(shingles, start + k), 33)
        for k in range(count)
    }
    bands = F.explode(
        collection_literal(banding.multipliers(), "array<array<bigint>>")
    ).alias("multipliers")
    multipliers = [F.get("multipliers", row) for row in range(banding.rows)]

    def minhash(multiplier: Column) -> Column:
        return F.least(
            F.lit(2**32),
            *[(F.col(name) * multiplier).bitwiseAND(2**32 - 1) for name in values],
        )

    band_hash = F.xxhash64(multipliers[0], *map(minhash, multipliers))
    return (
        df.withColumns(values)
        .select("*", bands)
        .select(*df.columns, band_hash.alias("band_hash"))
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop a match if another match with a higher margin covers more than half of its span."""

    def suppresses(other: Column, match: Column) -> Column:
        overlap = F.least(other["end"], match["end"]) - F.greatest(
            other["start"], match["start"]
        )
        return (other["margin"] > match["margin"]) & (
            2 * overlap > match["end"] - match["start"]
        )

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )
