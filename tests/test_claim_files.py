"""Tests for loading raw claim lines. All lines, including the malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

from medlattice.jobs.ledger import load_claim_files
from medlattice.sources.claim_lines import parse_claim_lines
from medlattice.sources.schemas import CLAIMS
from medlattice.sources.tables import table_path
from tests.support import append_parquet_files, create_table_df, collect_by_key


def line(**fields):
    return ",".join({"claim_id": "1", **fields}.get(name, "") for name in CLAIMS)


def make_claim_line_rows(texts, first_id=1):
    return [
        {
            "line_id": line_id,
            "file_name": "office.csv",
            "line_no": line_id + 1,
            "line_text": text,
        }
        for line_id, text in enumerate(texts, first_id)
    ]


LINES_BY_STATUS = {
    "good": [
        line(),
        line(claim_id='"-007"'),
        line(billed_amount="-0.5"),
        line(biller_note='"' + '"",' * 50_000 + '"'),
    ],
    "skipped": [""],
    "malformed": [" ", line() + ",", line()[:-1], line(claim_id="")[:-1]]
    + [
        line(biller_note=note)
        for note in ('"open', 'a"b', '"a"b', ' "a"', '"a" ', '"a\\"b"', '"""')
    ],
    "no_claim_id": [line(claim_id=""), line(claim_id='""', payer_id="x")],
    "bad_value": [
        line(claim_id=text)
        for text in (" 1", "+1", "1.0", "-", "٣", "9223372036854775808")
    ]
    + [
        line(billed_amount=text)
        for text in ('"$1,250.00"', "1.234", "1.", ".5", "1e3", "1" * 17)
    ]
    + [
        line(service_date=text)
        for text in (
            "2025-02-30",
            "2025-2-3",
            "2025-01-01T00",
            "0000-01-01",
            "2025-13-01",
        )
    ]
    + [line(days_in_ar="2147483648")],
}


def test_each_line_gets_first_matching_validation_status(spark):
    expected = {
        text: status for status, texts in LINES_BY_STATUS.items() for text in texts
    }
    parsed_df = parse_claim_lines(
        create_table_df(spark, "claim_exports", make_claim_line_rows(expected))
    )
    assert collect_by_key(parsed_df, "line_text", "verdict") == expected


def test_casts_values_and_preserves_text(spark):
    text = line(
        department=" icu ",
        service_line='""',
        status='""""',
        service_date='"2024-02-29"',
        billed_amount="9999999999999999.99",
        biller_note='"a, ""b"" c\\"',
    )
    row = parse_claim_lines(
        create_table_df(spark, "claim_exports", make_claim_line_rows([text]))
    ).first()
    assert (row.department, row.service_line, row.status, row.biller_note) == (
        " icu ",
        None,
        '"',
        'a, "b" c\\',
    )
    assert (row.service_date, row.billed_amount) == (
        date(2024, 2, 29),
        Decimal("9999999999999999.99"),
    )


def test_incremental_loads_upsert_and_compaction_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def load_batch(batch_name, lines):
        source_path = table_path(
            append_parquet_files(tmp_path / batch_name, claim_exports=lines),
            "claim_exports",
        )
        return load_claim_files(spark, source_path, str(tmp_path / "table"))

    service_dates = {"1": "2024-01-05", "2": "2024-02-05", "3": ""}
    january_rows = make_claim_line_rows(
        [
            *[
                line(claim_id=key, service_date=day)
                for key, day in service_dates.items()
            ],
            "broken",
        ]
    )
    march_rows = make_claim_line_rows(
        [line(service_date="2024-03-05"), line(claim_id="2", payer_id="x")], first_id=10
    )
    initial_dirs = load_batch("first", january_rows).store.folders("claims")
    claims = load_batch("second", march_rows)
    assert claims.store.folders("claims") == initial_dirs
    claims.compact()
    assert {
        directory for directory in initial_dirs if "2024-01" not in directory
    } < set(claims.store.folders("claims"))

    claims = load_batch("again", january_rows)
    months = collect_by_key(claims.read(), "claim_id", "service_month")
    assert months == {1: date(2024, 3, 1), 2: date(2024, 2, 1), 3: None}
    assert collect_by_key(claims.store.read("quarantine"), "line_id", "verdict") == {
        4: "malformed",
        11: "bad_value",
    }
