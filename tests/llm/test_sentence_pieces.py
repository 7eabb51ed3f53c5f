import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from medlattice.llm.batches import mix64
from medlattice.llm.sentence_pieces import (
    SPACE_MARKER,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from medlattice.llm.tables import PIECE_MODEL, read_tokenizer
from tests.llm.support import assert_rows_equal, make_corpus, make_unique_words
from tests.support import collect_by_key

MODEL_FILE = read_tokenizer(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_FILE)
MODEL = PieceModel(MODEL_FILE)
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "tion",
    "<s>",
    "<0x41>",
    " " * 19,
    "=" * 140,
    *"  aer\n\x00é中😀",
    SPACE_MARKER,
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)
SENTENCE = "The international community understands these considerations."


def reference_bpe_encode(text, key, dropout):
    pieces = list(enumerate((" " + text).replace(" ", SPACE_MARKER)))
    skipped = set()
    while True:
        merges = [
            (i, offset, REFERENCE_TOKENIZER.piece_to_id(a + b))
            for i, ((offset, a), (_, b)) in enumerate(zip(pieces, pieces[1:]))
        ]
        candidates = [
            (i, offset, piece_id)
            for i, offset, piece_id in merges
            if piece_id and (offset, piece_id) not in skipped
        ]
        if not candidates:
            return [REFERENCE_TOKENIZER.piece_to_id(piece) for _, piece in pieces]
        i, offset, piece_id = max(
            candidates,
            key=lambda candidate: REFERENCE_TOKENIZER.get_score(candidate[2]),
        )
        position_key, piece_key = (
            mix64(np.array([key + offset, piece_id], np.uint64)) | 1
        ).tolist()
        if position_key * piece_key % 2**32 < int(dropout * 2**32):
            skipped.add((offset, piece_id))
        else:
            pieces[i : i + 2] = [(offset, REFERENCE_TOKENIZER.id_to_piece(piece_id))]


@given(st.lists(TEXTS, min_size=1, max_size=4), st.sampled_from([0.1, 0.5, 1.0]))
@settings(max_examples=150, deadline=None)
def test_encoding_matches_sentencepiece_and_dropout_is_lossless(texts, dropout):
    marker_free_texts = [text.replace(SPACE_MARKER, "") for text in texts]
    assert MODEL.encode(pa.array(marker_free_texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in marker_free_texts
    ]
    ids = MODEL.encode(pa.array(texts), np.arange(len(texts), dtype=np.uint64), dropout)
    assert (
        MODEL.decode(ids).to_pylist()
        == [REFERENCE_TOKENIZER.decode(token_ids) for token_ids in ids.to_pylist()]
        == texts
    )


def test_dropout_matches_reference_bpe_on_short_and_long_runs():
    texts = [SENTENCE] * 20 + [SENTENCE.replace(" ", "").lower()[:-1] * 4, " " * 150]
    keys = np.arange(len(texts), dtype=np.uint64) * 1000
    expected = [
        reference_bpe_encode(text, int(key), 0.3) for text, key in zip(texts, keys)
    ]
    assert MODEL.encode(pa.array(texts), keys, 0.3).to_pylist() == expected


def test_segmentations_vary_with_seed_and_id_but_not_with_partitioning(spark):
    def encode_corpus(seed, num_partitions):
        docs = make_corpus(
            spark, [(n, SENTENCE * 9) for n in range(10)], num_partitions
        )
        return collect_by_key(
            encode_pieces(docs, MODEL_FILE, seed=seed), "doc_id", "ids"
        )

    baseline = encode_corpus(1, 1)
    assert baseline == encode_corpus(1, 4) != encode_corpus(2, 1)
    assert len(set(map(tuple, baseline.values()))) == 10


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "  "),
        (3, "a▁b"),
        (3, "a▁b"),
        (4, " ".join(make_unique_words(1, 300_000))),
    ]
    encoded_df = encode_pieces(make_corpus(spark, rows), MODEL_FILE)
    assert_rows_equal(
        encoded_df.selectExpr("doc_id", "n_tokens > 0", "lossless"),
        [(n, bool(text), True) for n, text in rows],
    )
    assert_rows_equal(
        decode_pieces(encoded_df, MODEL_FILE),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark):
    rows = [
        (1, None),
        (2, [1, *REFERENCE_TOKENIZER.encode("yes"), None, 2]),
        (3, [REFERENCE_TOKENIZER.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>").coalesce(1),
        MODEL_FILE,
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, "yes"), (3, "�")])
