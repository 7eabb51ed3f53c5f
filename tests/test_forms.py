"""Tests for form payload validation. All payloads, including the malformed ones, are synthetic."""

import json
import random

import pytest

from medlattice.jobs.dropout import ingest_forms
from medlattice.sources.forms import validate_forms
from medlattice.sources.inputs import INPUT_NAMES, INPUTS
from medlattice.sources.tables import table_path
from tests.support import (
    DEFAULT_INPUTS,
    append_parquet_files,
    make_form,
    create_table_df,
    collect_by_key,
)

MALFORMED_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"age": 40}]',
        "timed out",
        "{",
        '{"age": 40',
        '{"age": 40,}',
    ],
    *[
        "{'age': 40}",
        "{age: 40}",
        '{"age": 040}',
        '{"bmi": NaN}',
        '{"bmi": -Infinity}',
        '{"age": +40}',
        '{"bmi": 20.}',
    ],
    *[
        '{"age": 40} x',
        '{"age": 40}}',
        "{}{}",
        "{},{}",
        "{}]",
        '{},"x"]',
        "\ufeff{}",
        "{} // comment",
    ],
    *[
        '{"note": tru}',
        '{"note": [1,}',
        '{"note": "\\q"}',
        '{"note": "a\tb"}',
        '{"sex": "x\t,"bmi": 20}',
    ],
    *[
        '{"x": ' + "[" * 1500 + "]" * 1499 + "}",
        '{"x": ' + "[" * 1500 + "NaN" + "]" * 1500 + "}",
    ],
]
INVALID_PAYLOADS = {
    '{"age": 17, "bmi": 45.1, "sex": "male"}': "age,bmi,sex",
    '{"age": "40", "bmi": "NaN", "race": ""}': "age,bmi,race",
    '{"age": 47.5, "bmi": "", "missed_appointments": true}': "age,bmi,missed_appointments",
    '{"sex": ["Male"], "age": {"age": 40}, "bmi": [20], "race": null, "prior_treatments": 2}': "age,bmi,sex",
    '{"age": 4294967336, "bmi": 1e400, "sex": 1}': "age,bmi,sex",
    '{"age": 123456789012345678901234567890123456789012}': "age",
    f'{{"age": {"9" * 5000}, "sex": "{"M" * 5000}", "bmi": {"[" * 1500}{"]" * 1500}}}': "age,bmi,sex",
}
VALID_PAYLOADS = {
    " {\n} \r\n": {},
    '{"age": 18, "bmi": 45, "communication_score": 1}': {
        "age": 18,
        "bmi": 45,
        "communication_score": 1,
    },
    '{"age": 47.0, "prior_treatments": 1e1, "bmi": 2.55E1}': {
        "age": 47,
        "prior_treatments": 10,
        "bmi": 25.5,
    },
    '{"age": null, "sex": null}': {"age": None, "sex": None},
    '{"Age": 3, "device": {"age": "old"}, "_error": "x", "": [[]]}': {},
    '{"\\u0061ge": 30, "sex": "Fem\\u0061le"}': {"age": 30, "sex": "Female"},
    json.dumps({"remark": '}"' * 50_000, "age": 90}): {"age": 90},
    json.dumps({"k" * 60_000: 1, "age": 41}): {"age": 41},
    f'{{"n": {"7" * 1200}, "bmi": 20.{"0" * 1200}, "sex": null}}': {
        "bmi": 20,
        "sex": None,
    },
    '{"age": 42, "x": '
    + '[{"age": ' * 50_000
    + '"]"'
    + "}]" * 50_000
    + "}": {"age": 42},
}


def validate_payloads(spark, payloads):
    forms = [
        make_form(form_id) | {"payload": payload}
        for form_id, payload in enumerate(payloads)
    ]
    validated_by_id = collect_by_key(
        validate_forms(create_table_df(spark, "participant_forms", forms)), "form_id"
    )
    return [validated_by_id[form_id] for form_id in range(len(forms))]


def compute_expected_violations(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid(field, value):
        if not field.is_numeric:
            return value is None or value in field.categories
        is_number = type(value) in (int, float) and (
            field.data_type == "double" or value % 1 == 0
        )
        return (
            value is None or is_number and field.limits[0] <= value <= field.limits[1]
        )

    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return ",".join(
        sorted(
            field.name
            for field in INPUTS
            if not is_valid(field, parsed.get(field.name))
        )
    )


def test_payload_must_be_single_strict_json_object(spark):
    for row in validate_payloads(
        spark,
        MALFORMED_PAYLOADS
        + [payload.ljust(2000) for payload in MALFORMED_PAYLOADS[1:]],
    ):
        assert row.verdict == "malformed", row.payload
        assert {
            row[name] for name in ("violations", "defaults_used", *INPUT_NAMES)
        } == {None}


def test_reports_type_and_domain_violations(spark):
    for row in validate_payloads(spark, INVALID_PAYLOADS):
        assert (row.verdict, row.violations) == (
            "invalid",
            INVALID_PAYLOADS[row.payload],
        )
        assert row.defaults_used == 15 - len(json.loads(row.payload, parse_int=float))
        assert {row[name] for name in INPUT_NAMES} == {None}


def test_defaults_absent_fields_and_preserves_explicit_nulls(spark):
    for row in validate_payloads(spark, VALID_PAYLOADS):
        provided = VALID_PAYLOADS[row.payload]
        assert (row.verdict, row.violations, row.defaults_used) == (
            "accepted",
            "",
            15 - len(provided),
        ), row.payload
        assert {name: row[name] for name in INPUT_NAMES} == DEFAULT_INPUTS | provided


@pytest.mark.parametrize("length", [0, 1100])
def test_validation_matches_strict_parser_on_fuzzed_payloads(spark, length):
    rng = random.Random(3)
    valid_payload = '{"age":40,"sex":"Male","x":[1,{"y":"z"}],"bmi":20.5,"race":null,"missed_appointments":0}'
    payloads = []
    for _ in range(6000):
        characters = list(valid_payload)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randint(0, 1)] = rng.choices(
                '{}[]",:.-\\\t e01', k=rng.randint(0, 1)
            )
        payloads.append("".join(characters).rjust(length))
    violations = {
        row.payload: row.violations for row in validate_payloads(spark, payloads)
    }
    assert violations == {
        payload: compute_expected_violations(payload) for payload in payloads
    }


def test_ingest_is_idempotent_and_quarantines_with_payload_and_reason(spark, tmp_path):
    forms = [
        make_form(1, age=30),
        make_form(1, age=30),
        make_form(2, age=3),
        make_form(3) | {"payload": "{"},
    ]
    source_path = table_path(
        append_parquet_files(tmp_path, participant_forms=forms), "participant_forms"
    )
    for _ in range(2):
        store = ingest_forms(spark, source_path, str(tmp_path / "out"))
    assert collect_by_key(store.read("accepted"), "form_id", "age") == {1: 30}
    quarantined = (
        store.read("quarantine")
        .select("form_id", "verdict", "violations", "payload")
        .collect()
    )
    assert sorted(map(tuple, quarantined)) == [
        (2, "invalid", "age", '{"age": 3}'),
        (3, "malformed", None, "{"),
    ]
