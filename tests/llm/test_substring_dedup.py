import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from medlattice.llm import substring_dedup
from medlattice.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import assert_rows_equal, make_corpus, make_unique_words
from tests.support import collect_by_key


def brute_force_dedup(rows, window):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, texts, ngrams_by_doc):
        removed = {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(("window", "first_window"), [(35, 9), (11, 3), (1, 9)])
def test_dedup_matches_brute_force(spark, many_partitions, window, first_window):
    rng = random.Random(1)
    shared = make_unique_words("shared", 80)
    texts = [
        make_unique_words(n, n % 7)
        + shared[n : n + 30 + n % 9]
        + make_unique_words(-n, n % 3)
        for n in range(0, 45, 4)
    ]
    texts += [rng.choices("ab", k=rng.randrange(120)) for _ in range(20)]
    texts += [
        make_unique_words("twice", 35) * 2,
        ["x"] * 35,
        ["y"] * 36,
        make_unique_words("long", 60_000) + shared[:35],
    ]
    rows = [
        (n, "".join(w + rng.choice([" ", "\n", "\t\x0b\x0c\r "]) for w in text))
        for n, text in enumerate(texts)
    ]
    rows += [
        (None, None),
        (None, ""),
        (1, " a\u00a0b\x1cc\x00 "),
        *[(2, " ".join(make_unique_words("row", 40)))] * 4,
    ]
    deduped_df = remove_repeated_passages(
        make_corpus(spark, rows), window, first_window, block_bytes=20_000
    )
    assert_rows_equal(deduped_df.drop("removed"), brute_force_dedup(rows, window))


def test_keeps_unique_window_with_duplicate_subwindows_and_merges_adjacent_spans(spark):
    words = make_unique_words("halves", 70)
    rows = [
        (1, words[:35]),
        (2, words[:34]),
        (3, words[1:35]),
        (4, ["-", *make_unique_words("a", 35), *make_unique_words("b", 36), "-"]),
    ]
    deduped_df = remove_repeated_passages(
        make_corpus(
            spark,
            [*rows, (5, make_unique_words("a", 35)), (6, make_unique_words("b", 36))],
        )
    )
    assert collect_by_key(deduped_df, "doc_id", "removed") == {
        1: [],
        2: [],
        3: [],
        4: [(1, 72)],
        5: [(0, 35)],
        6: [(0, 36)],
    }


def test_reports_only_duplicates_when_buckets_outnumber_windows():
    dedup_pass = substring_dedup._DedupPass(length=35, window=35, blocks=20_000_000)
    texts = [
        make_unique_words("a", 50) + make_unique_words("shared", 40),
        make_unique_words("shared", 40) + ["-"],
        make_unique_words("b", 90),
        [],
    ]
    common_columns = {
        "copies": [1],
        "spans": pa.array(
            [[(0, 99)]], pa.list_(pa.struct({"start": "int32", "end": "int32"}))
        ),
    }
    blocks = [
        pa.table({"block": [n], "doc_id": [n], "text": [" ".join(t)], **common_columns})
        for n, t in enumerate(texts)
    ]
    lookups = pa.concat_tables(map(dedup_pass.ask, blocks))
    buckets = (
        lookups.filter(pc.field("bucket") == bucket)
        for bucket in lookups["bucket"].unique()
    )
    duplicates = pa.concat_tables(map(dedup_pass.answer, buckets))
    assert Counter(duplicates["block"].to_pylist()) == {0: 6, 1: 6}
    updated_blocks = [
        dedup_pass.settle(block, duplicates.filter(pc.field("block") == n))
        for n, block in enumerate(blocks)
    ]
    spans = [
        [(span["start"], span["end"]) for span in block["spans"][0].as_py()]
        for block in updated_blocks
    ]
    assert spans == [[(50, 90)], [(0, 40)], [], []]


def test_window_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    passes = []
    original_narrow = substring_dedup._DedupPass.narrow

    def narrow_spy(dedup_pass, candidates_df):
        passes.append((dedup_pass.length, candidates_df.count()))
        return original_narrow(dedup_pass, candidates_df)

    monkeypatch.setattr(substring_dedup._DedupPass, "narrow", narrow_spy)
    docs = make_corpus(
        spark,
        [
            (-1, make_unique_words("own", 90)),
            *[(n, random.Random(n).choices("ab", k=90)) for n in range(3)],
        ],
    )
    assert set(
        collect_by_key(
            remove_repeated_passages(docs, 80, first_window=2), "doc_id", "n_removed"
        ).values()
    ) == {0}
    assert passes == [(2, 4), (4, 3), (8, 3)]
