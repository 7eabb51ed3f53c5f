"""Schemas for the text corpus tables in a data directory, and readers for those tables and for tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.sources.tables import read_parquet, table_path

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table), TABLES[table])


def read_tokenizer(file_name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file from ``tokenizer_dir`` (default: ``TOKENIZER_DIR``). Executors need no local copy."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name).read_bytes()


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split reserved for evaluation. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
