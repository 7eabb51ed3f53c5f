import random
from collections import Counter
from itertools import combinations, product

import pytest

from medlattice.llm import decontamination
from medlattice.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    mark_contamination,
)
from medlattice.session import configured
from tests.llm.support import (
    assert_rows_equal,
    make_corpus,
    kept_ids,
    make_unique_words,
)
from tests.support import collect_by_key


def make_benchmark(spark, rows):
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_overlap(doc, item):
    for offset in range(-len(item), len(doc)):
        matches = [
            pos
            for pos, word in enumerate(doc)
            if 0 <= pos - offset < len(item) and item[pos - offset] == word
        ]
        if windows := [
            (first, last)
            for first, last in zip(matches, matches[10:])
            if last - first < 13
        ]:
            yield windows[0][0], windows[-1][1] + 1, windows[0][0] - offset


@pytest.mark.parametrize("broadcast_seeds", [decontamination._BROADCAST_SEEDS, 0])
def test_overlaps_match_brute_force_on_small_vocabulary(
    spark, many_partitions, monkeypatch, broadcast_seeds
):
    monkeypatch.setattr(decontamination, "_BROADCAST_SEEDS", broadcast_seeds)
    rng = random.Random(5)
    docs = [rng.choices("ab", k=length) for length in (5, 11, 13, 40, 40, 600)]
    items = [rng.choices("ab", k=length) for length in (11, 14, 30, 300)]
    pairs = product(enumerate(docs), enumerate(items))
    expected = [
        (d, i, *span)
        for (d, doc), (i, item) in pairs
        for span in brute_force_overlap(doc, item)
    ]
    assert len(expected) > 100
    assert_rows_equal(
        find_benchmark_overlaps(
            make_corpus(spark, enumerate(docs)), make_benchmark(spark, enumerate(items))
        ),
        expected,
    )


def test_large_benchmark_join_spreads_skewed_seed_across_tasks(spark):
    seeds = spark.range(8000).selectExpr("id AS key", "if(id < 6000, 7, -id) AS seed")
    index = spark.range(decontamination._BROADCAST_SEEDS + 1).selectExpr(
        "id AS seed", "0 AS item_position"
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        hits = (
            decontamination._join_seeds(seeds, index)
            .selectExpr("key", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(hit.key for hit in hits) == list(range(6000))
    assert max(Counter(hit.task for hit in hits).values()) < 2000


def test_overlap_allows_at_most_two_substitutions(spark):
    item = make_unique_words("item", 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        make_unique_words(n, 245)
        + ["x" if pos in edit else w for pos, w in enumerate(item)]
        for n, edit in enumerate(edits)
    ]
    marked = mark_contamination(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, [(1, item)])
    )
    assert collect_by_key(marked, "doc_id", "contaminated") == {
        n: len(edit) == 2 for n, edit in enumerate(edits)
    }


def test_handles_edge_case_rows(spark):
    item = make_unique_words("item", 20)
    short_item = make_unique_words("short", 8)
    items = make_benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, short_item),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
    )
    contaminated = [
        (1, make_unique_words(1, 100_000) + item),
        (None, ",\n".join(item).upper()),
        (2, item),
        (2, item),
    ]
    clean = [(2, "too short"), (None, None), (3, ""), (4, short_item[:7])]
    docs = make_corpus(spark, [*contaminated, *clean, (5, short_item)])
    expected = [(doc_id, True, 1, 20) for doc_id, _ in contaminated] + [
        (doc_id, False, 0, 0) for doc_id, _ in clean
    ]
    assert_rows_equal(mark_contamination(docs, items), [*expected, (5, True, 1, 8)])
    assert kept_ids(drop_contaminated(docs, items), docs) == Counter(
        doc_id for doc_id, _ in clean
    )
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == docs.count()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("######",))
