"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from medlattice.llm.tables import TABLES
from medlattice.sources.tables import table_path
from tests.support import ARROW_TYPES

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "rank",
    "digest",
    "winner",
    "place",
    "scan",
    "words",
    "node",
    "bands",
    "toxic",
    "a.b c",
]


def make_unique_words(seed, length: int) -> list[str]:
    """Generate a random word sequence that shares no passage with those from other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgkmnp", k=2)) + rng.choice("aeioué")
        for _ in range(length)
    ]


def make_corpus(spark, rows, num_partitions: int = 3):
    """Build a corpus from (id, text) pairs, adding ``CONFLICTING_COLUMNS``. Text may be a string or a word list."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_cols = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_cols})
    ).repartition(num_partitions)


def write_tables(data_dir, **rows_by_table) -> str:
    """Write each table to Parquet from tuples of its leading columns. Omitted tables are written empty."""
    for table, columns in TABLES.items():
        schema = pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        records = [dict(zip(columns, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), table)
        )
    return str(data_dir)


def assert_rows_equal(result, expected):
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    assert Counter(map(repr, map(tuple, result.collect()))) == Counter(
        map(repr, map(tuple, expected))
    )


def kept_ids(result, docs) -> Counter:
    """Assert that a filter left the schema and retained rows unchanged, and return the count of each retained ID."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes and Counter(rows) <= Counter(docs.collect())
    return Counter(row.doc_id for row in rows)
