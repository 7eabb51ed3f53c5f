"""End-to-end tests for the corpus pipeline. The toxic words are synthetic."""

from collections import Counter

import corpus_pipeline
from medlattice.llm.sentence_pieces import decode_pieces
from medlattice.llm.tables import PIECE_MODEL, TABLES, read_tokenizer
from tests.llm.support import make_corpus, kept_ids, make_unique_words, write_tables
from tests.support import collect_by_key


def test_each_stage_drops_only_expected_documents(spark, tmp_path, monkeypatch):
    toxic_ids = set(range(0, 100, 5))
    item = make_unique_words("item", 30)
    words = {
        n: make_unique_words(n, 100) + ["zorch", "quux"] * (n in toxic_ids)
        for n in range(100)
    }
    words |= {
        101: words[1],
        102: [*words[2], "more"],
        103: make_unique_words(103, 80) + item,
        None: make_unique_words("nameless", 50_000),
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()} | {
        104: None,
        105: "",
    }
    labels = [(n, int(n in toxic_ids)) for n in range(90)]
    data_dir = write_tables(
        tmp_path,
        documents=[*texts.items(), (3, texts[3])],
        labels=labels,
        benchmark=[(1, " ".join(item))],
    )
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            assert dict(docs.dtypes) == TABLES["documents"]
            stage_inputs.append({row.doc_id for row in docs.collect()})
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    decoded = decode_pieces(
        corpus_pipeline.run(spark, data_dir), read_tokenizer(PIECE_MODEL)
    )
    assert [
        before - after for before, after in zip(stage_inputs, stage_inputs[1:])
    ] == [toxic_ids, {1, 104}, {102}, {103}]
    assert collect_by_key(decoded, "doc_id", "text") == {
        doc_id: texts[doc_id] for doc_id in stage_inputs[-1]
    }


def test_every_stage_handles_null_ids_duplicate_rows_and_conflicting_columns(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, labels=[(None, 1), (1, None)], benchmark=[(None, None)]
    )
    docs = make_corpus(spark, [(None, None), (1, "twice"), (1, "twice")])
    *filtered, encoded = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert [kept_ids(df, docs) for df in filtered] == [
        Counter({None: 1, 1: copies}) for copies in (2, 1, 1, 2)
    ]
    assert [row.lossless for row in encoded.collect()] == [True] * 3


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
