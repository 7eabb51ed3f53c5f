"""Predefined queries that apply each corpus operator, with its default settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.llm.decontamination import mark_contamination
from medlattice.llm.exact_dedup import mark_exact_duplicates
from medlattice.llm.licenses import scan_licenses
from medlattice.llm.near_duplicates import jaccard_join
from medlattice.llm.secret_scans import RULES, scan_secrets
from medlattice.llm.sentence_pieces import encode_pieces
from medlattice.llm.substring_dedup import remove_repeated_passages
from medlattice.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    is_held_out,
    read_corpus_table,
    read_tokenizer,
)
from medlattice.llm.token_counts import count_tokens
from medlattice.llm.toxicity import fit_toxicity, score_toxicity
from medlattice.llm.warc.pages import archive_pages, read_archived_pages
from medlattice.sources.scratch import create_scratch_dir

CONTEXT_TOKENS = 2048


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which copy of its text is retained and the number of copies."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the number of words removed as repeated passages and a hash of the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained without the held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out())))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their positions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and how many characters fit in the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, read_tokenizer(WORD_TOKENIZER, tokenizer_dir), [CONTEXT_TOKENS]
    )
    limit_cols = {
        "over_limit": F.col("n_tokens") > CONTEXT_TOKENS,
        "chars_within_limit": F.col("cuts")[0]["n_chars"],
    }
    return counts.withColumns(limit_cols).drop("cuts")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with BPE dropout, and whether they decode back to its text."""
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        read_tokenizer(PIECE_MODEL, tokenizer_dir),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents similar to it."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read them back, one row per page."""
    archive_dir = create_scratch_dir(spark, "archive")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of plaintext findings, plus the spans of all findings, encoded or not."""
    scanned = scan_secrets(read_corpus_table(spark, data_dir, "documents"))

    def format_spans(col_name: str) -> Column:
        return F.array_join(
            F.transform(
                col_name, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda finding: finding["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scanned.withColumn(
        "plain", F.filter("findings", lambda finding: F.size(finding["layers"]) == 0)
    ).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in RULES],
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        "complete",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a passage from the benchmark."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark)
