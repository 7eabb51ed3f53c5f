from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from medlattice.llm.exact_dedup import (
    drop_exact_duplicates,
    find_hot_digests,
    mark_exact_duplicates,
)
from tests.llm.support import assert_rows_equal, make_corpus, kept_ids

LONG_TEXT = "long text " * 200_000
ROWS = [
    *[(n, "hot") for n in range(100, 130)],
    *[
        (129, "hot"),
        (None, "hot"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Hot"),
        (5, "é"),
        (6, "e\u0301"),
    ],
    *[
        (7, LONG_TEXT),
        (-8, LONG_TEXT),
        (9, LONG_TEXT + "!"),
        (None, "nameless"),
        (None, "nameless"),
        (4, "same id"),
    ],
]


@pytest.mark.parametrize("hot_share", [0.001, 0.3, 1.0])
def test_keeps_largest_id_regardless_of_hot_digest_threshold(
    spark, many_partitions, hot_share
):
    ids_by_text = {}
    for doc_id, text in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]
    docs = make_corpus(spark, ROWS)
    assert_rows_equal(mark_exact_duplicates(docs, hot_share), expected)
    assert kept_ids(drop_exact_duplicates(docs, hot_share), docs) == Counter(
        ids[0] for ids in ids_by_text.values()
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 30 = 1 THEN 'some' ELSE string(id div 2) END"
    )
    df = spark.range(30_000, numPartitions=7).select(
        digest.alias("digest"), F.col("id").alias("rank")
    )
    assert_rows_equal(
        find_hot_digests(df, 0.03), [("third", 29_997, 10_000), ("some", 29_971, 1_000)]
    )
