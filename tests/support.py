"""Test data builders and assertion helpers. All records built here are synthetic."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from medlattice.model.definition import DropoutModel
from medlattice.model.ensemble import Node, TreeEnsemble
from medlattice.plans.catalog import sql_definition
from medlattice.sources.inputs import INPUTS
from medlattice.sources.schemas import TABLES, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
RESULT_COLUMNS = Path(__file__).with_name("result_columns.txt")
DEFAULT_INPUTS = {field.name: field.default for field in INPUTS}


def make_participant(participant_id, **overrides):
    return {
        "participant_id": participant_id,
        "trial_id": 1,
        **DEFAULT_INPUTS,
        **overrides,
    }


def make_outcome(participant_id, dropout, recorded_on=date(2024, 6, 1)):
    return {
        "participant_id": participant_id,
        "dropout": dropout,
        "recorded_on": recorded_on,
    }


def make_form(form_id, participant_id=1, day=1, **inputs):
    timestamp = datetime(2025, 1, day)
    ids = {"form_id": form_id, "participant_id": participant_id}
    return {
        **ids,
        "submitted_at": timestamp,
        "received_at": timestamp,
        "payload": json.dumps(inputs),
    }


def claim(claim_id, billed=100, allowed=60, paid=60, **overrides):
    amounts = {"billed_amount": billed, "allowed_amount": allowed, "paid_amount": paid}
    return {
        "claim_id": claim_id,
        "encounter_id": claim_id,
        "patient_id": claim_id,
        "department": "Oncology",
        "service_line": "Outpatient",
        "payer_id": 1,
        "payer_type": "Medicare",
        "service_date": date(2025, 7, 15),
        "days_in_ar": 10,
        "status": "Paid",
        **{
            name: None if amount is None else Decimal(str(amount))
            for name, amount in amounts.items()
        },
        **overrides,
    }


def make_event(event_id, claim_id, kind, timestamp, **overrides):
    return {
        "event_id": event_id,
        "event_kind": kind,
        "event_at": timestamp,
        "received_at": timestamp,
        **claim(claim_id, **overrides),
    }


def leaf(value, cover=1.0):
    return {"value": value, "cover": cover}


def split(feature, threshold, left, right, missing_left=False):
    condition = {
        "feature": feature,
        "threshold": threshold,
        "missing_left": missing_left,
    }
    return {
        **condition,
        "left": left,
        "right": right,
        "cover": left["cover"] + right["cover"],
    }


def make_model(*trees, **model_kwargs):
    """Build a model from nested ``split`` and ``leaf`` calls. Child nodes get lower IDs than their parents."""
    nodes = []

    def add_subtree(tree_no, subtree):
        if "value" in subtree:
            fields = (True, "", 0.0, -1, -1, False, subtree["value"])
        else:
            child_ids = add_subtree(tree_no, subtree["left"]), add_subtree(
                tree_no, subtree["right"]
            )
            fields = (
                False,
                subtree["feature"],
                subtree["threshold"],
                *child_ids,
                subtree["missing_left"],
                0.0,
            )
        nodes.append(Node(len(nodes), tree_no, *fields, subtree["cover"]))
        return len(nodes) - 1

    for tree_no, tree in enumerate(trees):
        add_subtree(tree_no, tree)
    return DropoutModel(TreeEnsemble(nodes), **model_kwargs)


# Low risk without missed appointments, moderate with one, and high with more.
APPOINTMENT_TREE = split(
    "missed_appointments",
    1,
    leaf(-3.0),
    split("missed_appointments", 2, leaf(-1.0), leaf(1.0)),
)


def node_rows(model):
    return [node._asdict() for node in model.trees.nodes()]


def arrow_table(table, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}),
    )


def create_table_df(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows), to_ddl(TABLES[table]))


def append_parquet_files(data_dir, **tables) -> str:
    """Append one Parquet file to each named table under ``data_dir``."""
    for table, rows in tables.items():
        table_dir = Path(data_dir) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def collect_by_key(df, key, value=None):
    """Collect a dict mapping ``key`` to each row, or to its ``value`` column if given. Fail on duplicate keys."""
    rows = df.collect()
    by_key = {row[key]: row[value] if value else row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view per table. Tables missing from ``data_dir`` are empty."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.register(
            table, pq.read_table(path) if path.exists() else arrow_table(table, [])
        )
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row):
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def normalize_decimals(rows):
        return [
            [
                value.normalize() + 0 if isinstance(value, Decimal) else value
                for value in row
            ]
            for row in rows
        ]

    actual = sorted(normalize_decimals(actual), key=sort_key)
    expected = sorted(normalize_decimals(expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"


def assert_published_schema(df, name):
    """Check column names, types and order. Downstream systems depend on them, so changes must be deliberate."""
    published_schemas = dict(
        line.split(": ") for line in RESULT_COLUMNS.read_text().splitlines()
    )
    assert to_ddl(dict(df.dtypes)) == published_schemas[name]


def run_query(query, spark, data_dir):
    result_df = query(spark, data_dir)
    assert_published_schema(result_df, query.__name__)
    return result_df


def assert_matches_sql_definition(df, name, data_dir):
    expected = connect_duckdb(data_dir).sql(sql_definition(name))
    assert df.columns == list(expected.columns)
    assert_published_schema(df, name)
    expected_rows = expected.fetchall()
    assert expected_rows, "the data gives this query nothing to return"
    assert_same_rows(df.collect(), expected_rows)


def roc_auc(pairs):
    """Compute ROC AUC from (score, label) pairs by comparing every positive with every negative."""
    pairs = list(pairs)
    positives, negatives = (
        [score for score, label in pairs if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def get_physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def capture_executed_plans(job) -> tuple[str, DataFrame]:
    """Run ``job`` and return the physical plans of all DataFrames it writes, collects or returns, plus its result."""
    plans = []
    original_write = DataFrame.write.fget
    original_collect = DataFrame.collect

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            DataFrame, "collect", lambda df: original_collect(record_plan(df))
        )
        result_df = record_plan(job())
    return "\n".join(plans), result_df
