import random
from collections import Counter
from itertools import combinations

import pytest

from medlattice.llm import near_duplicates
from medlattice.llm.banding import LshBanding
from medlattice.llm.components import connected_components
from medlattice.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_similar_pairs,
)
from medlattice.session import configured
from tests.llm.support import (
    assert_rows_equal,
    make_corpus,
    kept_ids,
    make_unique_words,
)

TINY_BLOCKS = SimilarityConfig(block_texts=5)


def edited(words, positions):
    return " ".join(
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def mixed_rows():
    rng = random.Random(3)
    texts = [
        edited(
            make_unique_words("crowd", 150), rng.sample(range(150), rng.randrange(5))
        )
        for _ in range(60)
    ]
    texts += [
        " ".join(make_unique_words("chain", 300)[start : start + 100])
        for start in range(0, 200, 9)
    ]
    texts += [
        edited(make_unique_words("long", 50_000), positions)
        for positions in ({7}, {49_000})
    ]
    texts += [
        " ".join(make_unique_words(n, 60) + make_unique_words("footer", 90))
        for n in range(15)
    ]
    texts += [
        None,
        "",
        " \n",
        "one two",
        "One\ttwo ",
        "two one",
        "one two three",
        *texts[:3] * 3,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, texts[1]),
        (None, "nameless"),
        (None, "nameless"),
        (rows[5][0], "same id"),
    ]


def jaccard(left, right):
    return len(left & right) / len(left | right)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def reference_components(num_nodes, edges):
    components = [{n} for n in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for member in merged:
            components[member] = merged
    return components


@pytest.mark.parametrize("similarity", [SimilarityConfig(), TINY_BLOCKS])
def test_near_duplicates_match_brute_force(spark, similarity):
    rows = mixed_rows()
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    components = reference_components(len(rows), edges)
    class_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in components
    ]
    degrees = Counter(n for edge in edges for n in edge)

    docs = make_corpus(spark, rows)
    assert_rows_equal(
        jaccard_join(docs, similarity),
        [(row[0], class_ids[n], degrees[n]) for n, row in enumerate(rows)],
    )
    expected_ids = Counter(
        class_ids[n] for n, members in enumerate(components) if n == min(members)
    )
    assert kept_ids(drop_near_duplicates(docs, similarity), docs) == expected_ids


def test_counts_links_in_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    partner_counts = []
    original_compare = near_duplicates._CorpusTables.compare

    def compare_spy(corpus, members, *args):
        partner_counts.append(members.selectExpr("explode(partners)").count())
        return original_compare(corpus, members, *args)

    monkeypatch.setattr(near_duplicates._CorpusTables, "compare", compare_spy)
    words = make_unique_words("template", 150)
    docs = make_corpus(
        spark,
        [(n, [*words[: n % 150], f"own{n}", *words[n % 150 :]]) for n in range(3000)],
    )
    assert_rows_equal(jaccard_join(docs), [(n, 0, 2999) for n in range(3000)])
    assert sum(partner_counts) < 3000


@pytest.mark.parametrize("max_huge", [near_duplicates._MAX_HUGE_BUCKETS, 2])
def test_join_spreads_skewed_bucket_across_tasks_without_aqe(
    spark, monkeypatch, max_huge
):
    monkeypatch.setattr(near_duplicates, "_MAX_HUGE_BUCKETS", max_huge)
    bands_expr = "array(if(id < 6000, -1, id div 200)) AS bands"
    texts = spark.range(8000, numPartitions=8).selectExpr(
        "id AS node", "0.01BD AS load", bands_expr
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        members = (
            near_duplicates._bucket_members(texts)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted((row.node, row.blocks) for row in members) == [
        (n, 60 if n < 6000 else 2) for n in range(8000)
    ]
    assert max(Counter(row.task for row in members if row.bucket == -1).values()) < 2000


def test_finds_pairs_at_threshold_and_excludes_pairs_below(spark):
    rows = [
        (3 * n + k, make_unique_words(n, 54)[: (54, 44, 35)[k]])
        for n in range(300)
        for k in range(3)
    ]
    assert_rows_equal(
        find_similar_pairs(make_corpus(spark, rows)),
        [(3 * n, 3 * n + 1, 0.8) for n in range(300)],
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert SimilarityConfig().banding == LshBanding(bands=24, rows=5)
    assert (
        LshBanding(23, 5).collision_probability(0.8)
        < 0.9999
        > LshBanding(21, 6).collision_probability(0.8)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.01, 0.99, 128)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [(n, n + 1) for n in range(100)] + [(299, n) for n in range(200, 300)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(170)]
    roots = map(min, reference_components(500, edges))
    result = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint")
    )
    assert_rows_equal(
        result, [(node, root) for node, root in enumerate(roots) if node != root]
    )
