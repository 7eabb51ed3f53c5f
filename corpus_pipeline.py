"""Pipeline that filters, deduplicates and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``labels`` and
``benchmark``, and processes the full output of the previous stage. The four filter stages leave all columns unchanged.
Null text is treated as empty, so the output contains at most one null or empty document, with no tokens. Duplicate
rows are reduced to one, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from medlattice.llm.decontamination import drop_contaminated
from medlattice.llm.exact_dedup import drop_exact_duplicates
from medlattice.llm.near_duplicates import drop_near_duplicates
from medlattice.llm.sentence_pieces import encode_pieces
from medlattice.llm.tables import (
    PIECE_MODEL,
    is_held_out,
    read_corpus_table,
    read_tokenizer,
)
from medlattice.llm.toxicity import drop_toxic, fit_toxicity
from medlattice.session import build_session
from medlattice.sources.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents, excluding the holdout set, and drop those it flags."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (5-gram Jaccard similarity >= 0.8) and keep the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match a benchmark item in at least 11 of 13 aligned words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with BPE dropout, then decode to verify a lossless round trip."""
    return encode_pieces(docs, read_tokenizer(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


@scratch_scope(keep_last=True)
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory.

    A stage's temporary tables are deleted once its output is written. Intermediate outputs are deleted at the end.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(keep_last=True):
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into training tokens."
    )
    parser.add_argument("--data", required=True, metavar="PATH")
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new Parquet folder"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
