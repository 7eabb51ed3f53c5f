"""Tests for the built-in queries on sample data and empty tables."""

import base64
import hashlib
import re

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from medlattice.llm import queries
from medlattice.llm.__main__ import main
from medlattice.llm.definitions import sql_definition_of
from medlattice.llm.tables import PIECE_MODEL, WORD_TOKENIZER, read_tokenizer
from medlattice.sources.schemas import to_ddl
from medlattice.sources.tables import table_path
from tests.llm.support import assert_rows_equal, write_tables
from tests.support import capture_executed_plans, collect_by_key, roc_auc

FIRST_COLUMNS = {
    queries.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.license_scan: "doc_id bigint, licenses array<string>",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.sampled_pieces: "doc_id bigint, ids array<int>, n_tokens bigint, lossless boolean",
    queries.near_duplicate_classes: "doc_id bigint, class_id bigint, n_links bigint",
    queries.page_archive: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    ),
    queries.secret_findings: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    queries.benchmark_contamination: "doc_id bigint, contaminated boolean",
}


def column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(table_path(data_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize("query", FIRST_COLUMNS)
def test_empty_tables_return_expected_schema_and_no_rows(spark, tmp_path, query):
    result = query(spark, write_tables(tmp_path))
    assert (
        to_ddl(dict(result.dtypes)).startswith(FIRST_COLUMNS[query])
        and result.collect() == []
    )


@pytest.mark.parametrize("query", list(filter(sql_definition_of, FIRST_COLUMNS)))
def test_query_matches_sql_definition(spark, sample_dir, query):
    connection = duckdb.connect().register(
        "documents", pq.read_table(table_path(sample_dir, "documents"))
    )
    assert_rows_equal(
        query(spark, sample_dir), connection.sql(sql_definition_of(query)).fetchall()
    )


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.license_scan, queries.benchmark_contamination],
)
def test_plans_have_no_python_operators_or_cross_joins(spark, sample_dir, query):
    plans, _ = capture_executed_plans(lambda: query(spark, sample_dir))
    assert not re.findall("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)


def test_toxicity_is_accurate_on_held_out_labels(spark, sample_dir, texts):
    scores = collect_by_key(queries.toxicity_scores(spark, sample_dir), "doc_id")
    labels = column_by_id(sample_dir, "labels", "toxic")
    held_out = [
        (scores[doc_id], label)
        for doc_id, label in labels.items()
        if scores[doc_id].held_out
    ]
    assert scores.keys() == texts.keys() and len(held_out) > 80
    assert roc_auc((row.score, label) for row, label in held_out) >= 0.97
    assert sum(row.predicted == label for row, label in held_out) >= 0.94 * len(
        held_out
    )


def test_license_scan_flags_exactly_the_documents_that_mention_a_license(
    spark, sample_dir, texts
):
    result = collect_by_key(
        queries.license_scan(spark, sample_dir).where("size(licenses) > 0"), "doc_id"
    )
    assert result and result.keys() == {
        n for n, text in texts.items() if re.search("(?i)license|reserved", text)
    }


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(WORD_TOKENIZER))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir).drop("chars_within_limit"), expected
    )


def test_sampled_pieces_round_trip_and_approximate_sentencepiece_token_count(
    spark, sample_dir, texts
):
    tokenizer = SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL))
    ids_by_doc = collect_by_key(
        queries.sampled_pieces(spark, sample_dir), "doc_id", "ids"
    )
    assert {
        doc_id: tokenizer.decode(token_ids) for doc_id, token_ids in ids_by_doc.items()
    } == texts
    expected_count = sum(
        len(tokenizer.encode(text, enable_sampling=True, alpha=0.1))
        for text in texts.values()
    )
    assert sum(map(len, ids_by_doc.values())) == pytest.approx(expected_count, rel=0.01)


def test_page_archive_preserves_payload_sizes_and_digests(spark, sample_dir):
    payloads = {
        page_id: html.encode()
        for page_id, html in column_by_id(sample_dir, "pages", "html").items()
    }
    expected = [
        (n, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        for n, html in payloads.items()
    ]
    assert_rows_equal(
        queries.page_archive(spark, sample_dir).select(
            "page_id", "payload_bytes", "payload_digest"
        ),
        expected,
    )


def test_encoded_secrets_add_spans_without_changing_plaintext_counts_or_digest(
    spark, tmp_path
):
    # These keys are fake test values.
    text = f"token={'ab' * 12} %41KIA{'X' * 16}"
    base_spans = "assign:0:30,hex:6:30"
    expected = [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},access:31:53",
            True,
        )
    ]
    expected += [(2, 0, 0, 0, hashlib.sha256().hexdigest(), "", True)]
    assert_rows_equal(
        queries.secret_findings(
            spark, write_tables(tmp_path, documents=[(1, text), (2, None)])
        ),
        expected,
    )


def test_contamination_flags_documents_containing_a_benchmark_item(
    spark, sample_dir, texts
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = list(map(normalize, column_by_id(sample_dir, "benchmark", "text").values()))
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(1, "same"), (2, "same")])
    main(["exact_duplicates", "--data", data_dir, "--output", f"{data_dir}/out"])
    assert collect_by_key(spark.read.parquet(f"{data_dir}/out"), "doc_id", "kept") == {
        1: False,
        2: True,
    }
