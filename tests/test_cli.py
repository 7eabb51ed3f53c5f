"""Test that each CLI command runs its job and writes to the requested output path."""

from datetime import date, datetime

import pytest

from medlattice.cli import main
from medlattice.plans.catalog import all_queries
from medlattice.sources.schemas import TABLES
from medlattice.sources.store import Store
from medlattice.sources.tables import table_path
from tests.support import (
    APPOINTMENT_TREE,
    append_parquet_files,
    claim,
    make_event,
    make_form,
    make_model,
    node_rows,
    make_outcome,
    make_participant,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that substitutes paths for the ``{data}``, ``{out}`` and ``{<table>}`` placeholders."""
    data_dir = append_parquet_files(
        tmp_path / "data",
        participants=[
            make_participant(n, missed_appointments=n % 2, enrolled_on=date(2025, 1, 9))
            for n in range(40)
        ],
        trial_outcomes=[make_outcome(n, n % 2, date(2025, 5, 1)) for n in range(40)],
        participant_forms=[make_form(1, participant_id=99), make_form(2, age=3)],
        model_nodes=node_rows(make_model(APPOINTMENT_TREE)),
        claims=[claim(1), claim(2, status="Denied")],
        claim_events=[
            make_event(
                1,
                3,
                "opened",
                datetime(2026, 1, 1),
                status="Pending",
                payer_type="Medicaid",
            )
        ],
        claim_exports=[
            {
                "line_id": 1,
                "file_name": "office.csv",
                "line_no": 2,
                "line_text": "7" + "," * 16,
            }
        ],
    )
    paths = {
        "data": data_dir,
        "out": tmp_path / "out",
        **{table: table_path(data_dir, table) for table in TABLES},
    }

    def run_command(line):
        main([arg.format(**paths) for arg in line.split()])
        return Store(spark, str(tmp_path / "out"))

    return run_command


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("query revenue_funnel --data {data} --format csv", "revenue_funnel", 3),
        (
            "score --participants {participants} --model {model_nodes} --no-explain",
            "scores",
            40,
        ),
        ("intake --forms {participant_forms}", "quarantine", 1),
        ("answer --forms {participant_forms} --model {model_nodes}", "results", 1),
        (
            "retrain 2025-01-01 --participants {participants} --outcomes {trial_outcomes} --models {out}-m",
            "scores",
            40,
        ),
        (
            "refresh --participants {participants} --outcomes {trial_outcomes} --model {model_nodes}",
            "model_nodes",
            5,
        ),
        ("load-claims --lines {claim_exports}", "claims", 1),
        (
            "deploy-cutoff --participants {participants} --outcomes {trial_outcomes} --model {model_nodes}",
            "scores",
            40,
        ),
        ("restate --claims {claims} --events {claim_events}", "monthly_report", 2),
        ("dashboard --claims {claims}", "denials", 1),
        ("stream ar-aging --data {data} --files-per-batch 1", "ar_aging", 2),
    ],
)
def test_command_writes_output_table(run, line, table, rows):
    assert run(line + " --output {out}").read(table).count() == rows


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        (
            "register --participants {participants} --forms {participant_forms} --model {model_nodes}",
            "register",
            41,
        ),
        ("merge-events --claims {claims} --events {claim_events}", "ledger", 3),
    ],
)
def test_compaction_applies_merged_batch_to_base_table(run, line, table, rows):
    assert run(line + " --output {out}").read(table).count() == rows - 1
    assert run(f"compact {table} --output {{out}}").read(table).count() == rows


def test_saved_approval_model_scores_new_claims(run):
    run("train-approval --claims {claims} --model {out}-model")
    store = run(
        "score-claims --events {claim_events} --model {out}-model --output {out}"
    )
    assert store.read("scores").first().probability == pytest.approx(0.5)


def test_export_writes_one_directory_per_format(run, tmp_path):
    run("export claims --data {data} --output {out}")
    assert sorted(directory.name for directory in (tmp_path / "out").iterdir()) == [
        "csv",
        "json",
        "parquet",
    ]


def test_trained_model_can_be_used_for_scoring(run, capsys):
    run(
        "train --participants {participants} --outcomes {trial_outcomes} --model {out}-model --learner forest"
    )
    assert "recall" in capsys.readouterr().out
    store = run(
        "score --participants {participants} --model {out}-model --output {out}"
    )
    assert store.read("scores").first().top_drivers == "missed_appointments"


def test_missing_model_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="Model not found"):
        run("score --participants {participants} --model {out}-absent --output {out}")


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
