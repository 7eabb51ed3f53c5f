"""All archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from medlattice.llm.warc import records
from medlattice.llm.warc.pages import archive_pages, read_archived_pages
from medlattice.llm.warc.source import WarcReader, WarcWriter, read_warc, write_warc
from tests.llm.support import assert_rows_equal
from tests.support import get_physical_plan

NESTED_RECORD = (
    "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
LONG_HTML = "<p>é</p>" * 300_000


def record(
    record_type, block, uri=None, content_type="application/http; msgtype=response"
):
    fields = {
        "warc-type": record_type,
        "WARC-Target-URI": uri,
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.0\r\nX-Note: folded\r\n\tline\r\n{header}\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture
def crawl(tmp_path):
    compressed = gzip.compress(b"<b>hi</b>")
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    first_records = [
        record("warcinfo", b"about", content_type="text/plain"),
        record("response", header + chunked, "http://a/"),
    ]
    second_records = [record("request", b"GET / HTTP/1.1\r\n\r\n", "http://b/")]
    second_records += [
        record(
            "response",
            b"HTTP/1.0 404 Gone\r\nContent-Encoding: gzip\r\n\r\nplain",
            "http://b/",
        )
    ]
    (tmp_path / "first.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_records))
    )
    (tmp_path / "second.warc").write_bytes(b"".join(second_records))
    (tmp_path / "notes.txt").write_text("no archive")
    return str(tmp_path)


@pytest.mark.parametrize(("min_bytes", "compress"), [(0, True), (2, False)])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, min_bytes, compress
):
    rows = [
        (-1, None, None),
        (2, "http://é/\r\nWARC-Type: forged", ""),
        (3, "u", NESTED_RECORD),
    ]
    rows += [(4, "u", LONG_HTML), (5, "", LONG_HTML)]
    rows += [(n, "u", "hot") for n in (6, 6, *range(7, 30), None)] + [
        (None, "u", "nameless")
    ]
    pages_df = spark.createDataFrame(
        rows[::-1], "page_id bigint, url string, html string"
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["rank", "payload", "digest", "date"], F.lit(0))
    )
    archive_pages(pages_df, str(tmp_path), min_bytes, compress)

    expected = []
    first_id_by_payload = {}
    payload_counts = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = payload in first_id_by_payload and len(payload) >= min_bytes
        original_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", original_id) if is_revisit else ("response", None)),
            )
        )
        payload_counts[b"" if is_revisit else payload] += 1
    assert_rows_equal(read_archived_pages(spark, str(tmp_path)).drop("url"), expected)

    stored_rows = read_warc(spark, str(tmp_path)).collect()
    rows_by_id = {row.record_id: row for row in stored_rows}
    assert (
        len(rows_by_id) == len(rows)
        and Counter(bytes(row.payload) for row in stored_rows) == payload_counts
    )
    assert all(
        rows_by_id[row.refers_to].payload_digest == row.payload_digest
        for row in stored_rows
        if row.refers_to
    )


def test_third_party_archives_are_decoded_and_can_be_copied(
    spark, crawl, tmp_path_factory
):
    expected = [
        ("warcinfo", None, b"about"),
        ("response", 200, b"<b>hi</b>"),
        ("request", None, b""),
    ]
    expected = [
        (*row, "folded line") for row in [*expected, ("response", 404, b"plain")]
    ]
    copy_dir = str(tmp_path_factory.mktemp("copy"))
    write_warc(read_warc(spark, crawl), copy_dir, file_bytes=1)
    for directory in (crawl, copy_dir):
        actual_df = read_warc(spark, directory).selectExpr(
            "record_type", "http_status", "payload", "other_fields['x-note']"
        )
        assert_rows_equal(actual_df, expected)


def test_copy_preserves_content_encoding_only_for_undecoded_payloads(spark, tmp_path):
    bodies = {
        b"br": b"\x0b\x01\x80opaque",
        b"deflate": zlib.compress(b"bare stream", wbits=-15),
    }
    messages = [
        b"HTTP/1.1 200 OK\r\nContent-Encoding: %s\r\n\r\n%s" % pair
        for pair in bodies.items()
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(record("response", message) for message in messages)
    )
    write_warc(read_warc(spark, str(tmp_path / "crawl.warc")), str(tmp_path / "copy"))
    actual_df = read_warc(spark, str(tmp_path / "copy")).selectExpr(
        "http_headers['content-encoding']", "payload"
    )
    assert_rows_equal(actual_df, [("br", bodies[b"br"]), (None, b"bare stream")])


def test_decompression_bomb_stays_compressed_and_keeps_content_encoding(monkeypatch):
    monkeypatch.setattr(records, "_LARGEST_INFLATED_BODY", 1000)
    headers = {"content-encoding": "gzip"}
    body_at_limit = gzip.compress(bytes(1000))
    bomb = gzip.compress(bytes(1001))
    assert [records.decoded_body(body, headers) for body in (body_at_limit, bomb)] == [
        bytes(1000),
        bomb,
    ]
    assert records.headers_for_payload(bomb, headers) == {
        **headers,
        "Content-Length": str(len(bomb)),
    }


def test_skips_hidden_subdirectories(spark, tmp_path):
    for subdir in ("2024", "_temporary", "2024/.staging"):
        (tmp_path / "_crawl" / subdir).mkdir(parents=True)
        (tmp_path / "_crawl" / subdir / "part.warc").write_bytes(
            record("request", b"", subdir)
        )
    assert_rows_equal(
        read_warc(spark, str(tmp_path / "_crawl"), ["target_uri"]), [("2024",)]
    )


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (
            "record_type = 'response' AND http_status < 400 AND http_content_type LIKE 'text/%'",
            ["response"],
        ),
        (
            "target_uri NOT IN ('http://a/', 'http://c/') AND content_length > 0",
            ["request", "response"],
        ),
        ("NOT target_uri <=> 'http://b/' AND http_status IS NULL", ["warcinfo"]),
    ],
)
def test_header_predicates_are_pushed_down(spark, crawl, condition, kinds):
    filtered_df = read_warc(spark, crawl, where=condition).select("record_type")
    assert ") Filter" not in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, [(record_type,) for record_type in kinds])


def test_filter_does_not_leak_into_other_queries_on_same_dataframe(spark, crawl):
    for records_df in (read_warc(spark, crawl), spark.read.format("warc").load(crawl)):
        assert (
            records_df.filter("record_type = 'request'").count(),
            records_df.count(),
        ) == (1, 4)


@pytest.mark.parametrize(
    ("columns", "decoded"),
    [({"payload": pa.binary()}, [b"plain"]), ({"file": pa.string()}, [])],
)
def test_filtered_or_pruned_payloads_are_not_decoded(
    crawl, monkeypatch, columns, decoded
):
    bodies = []
    monkeypatch.setattr(
        records, "decoded_body", lambda body, _: bodies.append(body) or body
    )
    reader = WarcReader(
        crawl, pa.schema(columns), partition_bytes=1, min_partitions=1, push_down=True
    )
    assert (
        reader.pushFilters(
            [EqualTo(("record_type",), "response"), EqualTo(("http_status",), 404)]
        )
        == []
    )
    assert [
        sum(map(len, reader.read(partition))) for partition in reader.partitions()
    ] in ([0, 1], [1, 0])
    assert bodies == decoded


def test_ignores_files_from_uncommitted_task_attempts(spark, tmp_path):
    writer = WarcWriter(str(tmp_path), compress=True, file_bytes=1000)
    batch = pa.record_batch({"payload": [b"once"]})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    assert_rows_equal(read_warc(spark, str(tmp_path), ["payload"]), [(b"once",)])


@pytest.mark.parametrize("content", [record("response", b"x" * 99)[:-20], b"<html>"])
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="Cannot read .*damaged.warc"):
        read_warc(spark, str(tmp_path), ["record_type"]).collect()
