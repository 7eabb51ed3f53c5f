"""The toxic terms in these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from medlattice.llm.segments import find_maximal_segments
from medlattice.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from medlattice.operators.bounded import TooManyRowsError
from tests.llm.support import make_corpus, kept_ids, make_unique_words
from tests.support import collect_by_key

TOXIC_WORDS = ["zorch", "quux", "xylwort", "xylwash"]
TOXIC_DOCUMENT = make_unique_words("rant", 200) + ["harmless", "teapot", *TOXIC_WORDS]


def brute_force_maximal_segments(scores, start, end):
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *brute_force_maximal_segments(scores, start, a),
        (a, b, total),
        *brute_force_maximal_segments(scores, b, end),
    ]


@given(st.lists(st.integers(-4, 3), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == brute_force_maximal_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            make_unique_words(n, 40)
            + rng.sample(TOXIC_WORDS, 2) * (n % 5 == 0)
            + make_unique_words(-n, 40),
        )
        for n in range(300)
    ]
    rows += [(n, [*TOXIC_DOCUMENT, f"copy{n}"]) for n in range(1000, 1750, 5)]
    rows += [(None, "zorch"), (301, None), (302, ""), rows[0]]
    labels = [(n, int(n % 5 == 0)) for n in range(2000)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (5, 1),
    ]
    return fit_toxicity(
        make_corpus(spark, rows),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )


def test_finds_all_toxic_passages_in_long_document(spark, model):
    text = (
        make_unique_words(1, 50_000)
        + ["ZORCH,", "you", "quux!", *TOXIC_WORDS]
        + make_unique_words(2, 50_000)
        + TOXIC_WORDS
        + make_unique_words(3, 9)
    )
    row = score_toxicity(make_corpus(spark, [(1, text)]), model).first()
    assert row.predicted == 1
    assert [passage[:2] for passage in row.passages] == [
        (50_000, 50_007),
        (100_007, 100_011),
    ]


def test_handles_edge_case_rows_unseen_variants_and_benign_words_from_toxic_near_duplicates(
    spark, model
):
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, make_unique_words(9, 100_000)),
        (None, "harmless teapot"),
        (5, "a"),
        (5, "a"),
    ]
    docs = make_corpus(
        spark,
        [
            *non_toxic_rows,
            (6, "xylwig xylwump"),
            (5, "zorch quux"),
            (None, "quux zorch"),
        ],
    )
    scored_rows = score_toxicity(docs, model).collect()
    assert Counter(row.doc_id for row in scored_rows if row.predicted) == Counter(
        [6, 5, None]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (1, 2)} == {
        min(row.score for row in scored_rows)
    }
    assert kept_ids(drop_toxic(docs, model), docs) == Counter(
        doc_id for doc_id, _ in non_toxic_rows
    )


def test_same_toxic_term_scores_lower_in_longer_documents(spark, model):
    docs = make_corpus(
        spark,
        [
            (length, ["zorch", *make_unique_words(7, length)])
            for length in (10, 100, 1000)
        ],
    )
    scores = collect_by_key(score_toxicity(docs, model), "doc_id", "score")
    assert scores[10] > scores[100] > scores[1000]


def test_oversized_lexicon_raises_instead_of_truncating(spark):
    docs = make_corpus(
        spark,
        [
            (n, make_unique_words(n, 40) + TOXIC_WORDS * (n % 5 == 0))
            for n in range(100)
        ],
    )
    with pytest.raises(TooManyRowsError, match="significant terms"):
        fit_toxicity(
            docs,
            docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"),
            TrainingConfig(max_terms=3),
        )


def test_model_trained_without_toxic_examples_drops_no_documents(spark):
    docs = make_corpus(spark, [(n, make_unique_words(n, 20)) for n in range(9)])
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "0 AS toxic"), TrainingConfig(max_rows=4)
    )
    assert drop_toxic(docs, model).count() == 9
