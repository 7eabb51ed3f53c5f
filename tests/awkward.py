"""Generators for a small synthetic test dataset with a high rate of edge cases.

A single hot key accounts for a third of each table, ties are frequent, whole months and quarters have no data, every
optional column has nulls, and strings include characters that sort differently by code point and by UTF-16 code unit.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from medlattice.sources.inputs import INPUTS, VISIT1_INPUTS
from medlattice.sources.schemas import AUTHORIZATIONS, CLAIMS, COVERAGE
from tests.support import (
    append_parquet_files,
    claim,
    leaf,
    make_model,
    node_rows,
    make_outcome,
    split,
)

EDGE_CASE_STRINGS = ["", " ", "Ａ", "\U0001f600", "null", None]
NOTES = [
    'say "hi", then\\',
    "two\nlines",
    "a\r\nb\rc",
    " padded\t",
    "#1",
    "x" * 30_000,
    "",
    None,
    None,
]
DAYS = [
    date(2023, 11, 30),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 12, 31),
    date(2025, 9, 17),
]
DAYS += [
    date(2025, 9, 18),
    date(2025, 10, 2),
    date(2025, 10, 3),
    date(2026, 1, 1),
    date(1970, 1, 1),
    None,
]


def make_edge_case_model():
    deep_tree = leaf(0.25, 3)
    for depth in range(10):
        feature, threshold = [
            ("age", 20 + 6 * depth),
            ("bmi", 16 + depth),
            ("race_\U0001f600", 0.5),
        ][depth % 3]
        deep_tree = split(
            feature,
            threshold,
            *([deep_tree, leaf(depth / 16, 2)][:: 1 if depth % 3 == 2 else -1]),
            depth % 2 == 0,
        )
    adherence_split = split(
        "visit2_adherence_rate", 0.5, leaf(1.5, 2), leaf(0.5, 3), missing_left=True
    )
    return make_model(
        split(
            "visit2_adherence_rate",
            0.75,
            adherence_split,
            split("sex_Male", 0.5, leaf(-1.0, 4), leaf(-0.5, 1)),
        ),
        leaf(-1.25),
        split(
            "age_missing",
            0.5,
            split("sex_male", 0.5, leaf(0.0, 5), leaf(0.0, 1)),
            leaf(0.75, 1),
        ),
        deep_tree,
    )


def write_edge_case_tables(data_dir) -> str:
    rng = random.Random(7)
    tables = {
        "participants": [_random_participant(rng, i) for i in range(-5, 175)],
        "participant_forms": _with_duplicates(
            rng, [_random_form(rng, i) for i in range(200)]
        ),
        "trial_outcomes": _with_duplicates(
            rng, [_random_outcome(rng, i) for i in range(20, 190)]
        ),
        "interventions": _with_duplicates(
            rng, [_random_contact(rng, i) for i in range(150)]
        ),
        "trials": [
            {"trial_id": i, "trial_code": "T", "trial_phase": ["II", "ii", None][i % 3]}
            for i in range(1, 7)
        ],
        "model_nodes": node_rows(make_edge_case_model()),
        "claims": [_random_claim(rng, i) for i in range(-5, 500)],
        "claim_events": _with_duplicates(
            rng, [_random_event(rng, i) for i in range(400)]
        ),
        "claim_exports": [_random_claim_line(rng, i) for i in range(300)],
        "encounters": _with_duplicates(
            rng, [_random_encounter(rng, i) for i in range(1, 400, 2)]
        ),
        "payers": [_random_payer(rng, i) for i in (1, 2, 3, 4, 5, 50, 51)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    periods = _with_duplicates(
        rng, [_random_eligibility_period(rng, i) for i in range(60)]
    )
    tables["authorizations"] = [dict(zip(AUTHORIZATIONS, period)) for period in periods]
    tables["coverage"] = [
        dict(zip(COVERAGE, period[:3] + period[4:])) for period in periods[::4]
    ]
    for part in range(2):
        append_parquet_files(
            data_dir, **{table: rows[part::2] for table, rows in tables.items()}
        )
    return str(data_dir)


def _skewed_key(rng, num_keys, nullable=True):
    return rng.choices([1, rng.randrange(num_keys), None], weights=[4, 7, nullable])[0]


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, 20) + rows[:1] * (len(rows) // 2)


def _random_valid_value(rng, field):
    return rng.choice(
        [*field.limits, field.default, field.default]
        if field.is_numeric
        else field.categories
    )


def _random_participant(rng, participant_id):
    record = {field.name: _random_valid_value(rng, field) for field in INPUTS}
    for field in rng.sample(INPUTS, 4):
        edge_values = {
            "int": [None, -1, 999],
            "double": [None, math.nan, -0.5, 250.0],
            "string": ["male", *EDGE_CASE_STRINGS],
        }
        record[field.name] = rng.choice(edge_values[field.data_type])
    if rng.random() < 0.2:
        record |= dict(zip(VISIT1_INPUTS, (math.nan, None, None)))
    return record | {
        "participant_id": participant_id,
        "trial_id": _skewed_key(rng, 9, nullable=False),
        "enrolled_on": rng.choice(DAYS),
        "retention_arm": rng.choice(["intervention", "control", "Control", None]),
        "coordinator_note": rng.choice(NOTES),
        "prior_treatments": 3,
        "disease_severity": 5.0 if participant_id < 10 else None,
    }


def _random_form(rng, form_id):
    inputs = {
        field.name: _random_valid_value(rng, field)
        for field in rng.sample(INPUTS, rng.randrange(16))
    }
    if rng.random() < 0.4:
        inputs[rng.choice(INPUTS).name] = rng.choice(
            [None, None, "20", 19.5, True, [], {"age": 1}, -1]
        )
    payload = json.dumps(
        inputs | rng.choice([{}, {"Age": 3}, {"device": {"age": "old"}}])
    )
    submitted_at = datetime(2025, 1, 1) + timedelta(hours=rng.randrange(6))
    return {
        "form_id": form_id,
        "participant_id": _skewed_key(rng, 220),
        "submitted_at": submitted_at,
        "received_at": submitted_at + timedelta(days=rng.randrange(30)),
        "payload": rng.choices(
            [payload, payload[:-1], payload + "}", "[]", "", None], [30, 1, 1, 1, 1, 1]
        )[0],
    }


def _random_outcome(rng, participant_id):
    return make_outcome(
        participant_id,
        recorded_on=rng.choice(DAYS[1:6]),
        dropout=rng.choice([0, 0, 1, 1, 2, None]),
    )


def _random_contact(rng, contact_id):
    return {
        "contact_id": contact_id,
        "participant_id": 30 * _skewed_key(rng, 2, nullable=False)
        or rng.randrange(200),
        "contacted_at": datetime.combine(rng.choice(DAYS[:6]), datetime.max.time()),
        "contact_kind": rng.choice(
            ["Check-in call", "Extra support", "Extra support ", None]
        ),
    }


def _random_claim(rng, claim_id):
    service_date = rng.choice(DAYS)
    lag_days = rng.choice([None, None, -3, 0, 30, 31, 90, 91, 102, 103, 104, 105, 400])
    return claim(
        claim_id,
        *(
            rng.choice([None, 0, -20, 50, 50, 100, 100, 0.35, 1_250_000])
            for _ in range(3)
        ),
        encounter_id=_skewed_key(rng, 300),
        patient_id=_skewed_key(rng, 5),
        department=rng.choice(["ICU", "ICU", "icu", "Oncology", *EDGE_CASE_STRINGS]),
        service_line=rng.choice(["Imaging", "", None]),
        payer_id=_skewed_key(rng, 8),
        payer_type=rng.choice(["Medicare", "Self-Pay", "self-pay", None]),
        service_date=service_date,
        decided_date=(
            None
            if lag_days is None
            else (service_date or DAYS[1]) + timedelta(days=lag_days)
        ),
        days_in_ar=rng.choice([None, -4, 30, 31, 120, 121, 121, 500]),
        status=rng.choice(
            ["Paid", "Paid", "Denied", "Denied", "Pending", "Denied ", None]
        ),
        denial_reason=rng.choice(
            [
                "Timely Filing",
                "Duplicate Claim",
                "Patient Eligibility",
                *EDGE_CASE_STRINGS,
            ]
        ),
        appeal_outcome=rng.choice([None, None, "Won", "Lost", "won"]),
        biller_note=rng.choice(NOTES),
    )


def _random_event(rng, event_id):
    event_at = datetime(2026, 1, 1) + timedelta(days=rng.choice([0, 0, 1, 80, 81, 160]))
    return _random_claim(rng, 450 + _skewed_key(rng, 100, nullable=False)) | {
        "event_id": event_id,
        "event_kind": rng.choice(
            ["opened", "opened", "decided", "adjusted", "voided", "Voided"]
        ),
        "event_at": event_at,
        "received_at": event_at + timedelta(days=rng.randrange(300)),
    }


def _random_claim_line(rng, line_id):
    values = _random_claim(rng, _skewed_key(rng, 150)) | {
        "biller_note": rng.choice([NOTES[0], NOTES[3], NOTES[5], None])
    }
    if rng.random() < 0.2:
        values[rng.choice(list(CLAIMS))] = rng.choice(
            ["1,250.00", "2025-02-30", " 1", "9" * 20, "1.234"]
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        values[name] for name in CLAIMS
    )
    line = buffer.getvalue()
    return {
        "line_id": line_id,
        "file_name": f"office{line_id % 3}.csv",
        "line_no": line_id // 3 + 1,
        "line_text": rng.choices(
            [line, line + ",", line + '"', '"' + line, ""], [20, 1, 1, 1, 1]
        )[0],
    }


def _random_encounter(rng, encounter_id):
    return {
        "encounter_id": encounter_id,
        "patient_id": _skewed_key(rng, 5),
        "encounter_date": rng.choice(DAYS),
    }


def _random_payer(rng, payer_id):
    payer_type = rng.choice(["Medicare", "Self-Pay"])
    return {
        "payer_id": payer_id,
        "payer_name": "Same",
        "payer_type": payer_type,
        "renegotiated_on": DAYS[-payer_id % 11],
    }


def _random_eligibility_period(rng, period_id):
    return (
        period_id,
        _skewed_key(rng, 5),
        _skewed_key(rng, 8),
        rng.choice(["Imaging", "", None]),
        *rng.choices(DAYS, k=2),
    )
