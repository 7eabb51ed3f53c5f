import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from medlattice.llm.tables import WORD_TOKENIZER, read_tokenizer
from medlattice.llm.token_counts import PrefixCounter, count_tokens
from tests.llm.support import assert_rows_equal, make_corpus, make_unique_words

TOKENIZER_DEFINITION = read_tokenizer(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
COUNTER = PrefixCounter(TOKENIZER_DEFINITION)
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'re",
    "'ll",
    "'s",
    "tion",
    "aaa",
    "...",
    *"\u0301\u0338\u1161",
]
TEXT_FRAGMENTS += list("'reThE .,!-7\n\t\u00a0\x1c\x85\x00İΣЯßé×中ᄀ😀")
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


def library_count(text):
    return len(REFERENCE_TOKENIZER.encode(text, add_special_tokens=False))


@given(TEXTS)
@settings(max_examples=1500, deadline=None)
def test_prefix_counts_match_reference_tokenizer(text):
    normalized = normalizers.NFC().normalize_str(text)
    counts, normalized_counts = COUNTER.counts(pa.array([text, normalized]))
    assert counts[-1] == library_count(text)
    assert normalized_counts.tolist() == [
        library_count(normalized[:end]) for end in range(len(normalized) + 1)
    ]


def test_counts_match_reference_for_single_and_concatenated_vocabulary_words():
    words = sorted(
        token.removesuffix("</w>")
        for token in REFERENCE_TOKENIZER.get_vocab()
        if token.isascii()
    )
    words += [left + right for left, right in zip(words[::3], words[::-3])]
    assert [counts[-1] for counts in COUNTER.counts(pa.array(words))] == list(
        map(library_count, words)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "né"),
        (3, "né"),
        (4, " ".join(make_unique_words(1, 50_000))),
    ]
    rows += [(5, "ab" * 300_000)]
    expected = [
        (doc_id, len((text or "").encode()), library_count(text or ""), [])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(make_corpus(spark, rows), TOKENIZER_DEFINITION), expected
    )


def test_truncation_selects_longest_prefix_within_token_budget(spark):
    text = "Internationalization isn't straightforward."
    counts = [library_count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    row = count_tokens(
        make_corpus(spark, [(1, text)]),
        TOKENIZER_DEFINITION,
        budgets=range(9),
        prefixes=True,
    ).first()
    lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in range(9)
    ]
    assert row.prefix_tokens == counts
    assert row.cuts == [
        (budget, length, counts[length]) for budget, length in enumerate(lengths)
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="are supported"):
        count_tokens(make_corpus(spark, []), read_tokenizer("byte_bpe_50k.json"))
