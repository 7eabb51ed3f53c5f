"""Column expressions and transformations shared by the corpus operators. Spark SQL only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that uses a text hash to distinguish documents sharing an id."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``document_key`` is not in the ``key`` column of ``excluded_keys``."""
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed.join(excluded_keys.select("key"), "key", "left_anti").select("row.*")


def normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, ignoring whitespace and punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}\p{M}]+"), "")


def explode_chunks(df: DataFrame, column: str, size: int, context: int) -> DataFrame:
    """Explode an array column into chunks of bounded size, so that later steps never copy an entire long document.

    Each chunk covers at most ``size`` elements, from ``first`` to ``last``, plus up to ``context`` overlapping elements
    on either side. ``offset`` is the index of its element 0 in the original array. Empty arrays produce no rows.
    """
    length = F.size(column)

    def build_chunk(start: Column) -> Column:
        offset = F.greatest(start - context, F.lit(0))
        return F.struct(
            F.slice(column, offset + 1, start - offset + size + context).alias(column),
            offset.alias("offset"),
            (start - offset).alias("first"),
            (F.least(start + size, length) - offset - 1).alias("last"),
        )

    starts = F.when(length > 0, F.sequence(F.lit(0), length - 1, F.lit(size)))
    return df.select(
        *[name for name in df.columns if name != column],
        F.inline(F.transform(starts, build_chunk))
    )
