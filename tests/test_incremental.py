"""Tests that job and stream results are independent of batching, arrival order, replays and crashes."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from medlattice.jobs import dropout, ledger, reports
from medlattice.model.storage import ModelLoadError, is_saved, load_model, save_model
from medlattice.sources.filesystem import Location
from medlattice.sources.store import Store
from medlattice.sources.tables import (
    split_by_arrival_time,
    read_table,
    stream_table,
    table_path,
)
from medlattice.streaming import revenue, trials
from tests.awkward import make_edge_case_model
from tests.support import (
    APPOINTMENT_TREE,
    append_parquet_files,
    assert_matches_sql_definition,
    claim,
    make_event,
    make_form,
    create_table_df,
    collect_by_key,
    make_model,
)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(when, commit_no=1):
    """Simulate a crash just ``before`` or ``after`` store commit number ``commit_no`` within the block."""
    original_create_text = Location.create_text
    commits = []

    def create_text_with_crash(location, text):
        commits.append(text)
        if len(commits) != commit_no or when == "after":
            original_create_text(location, text)
        if len(commits) == commit_no:
            raise Stopped("Stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (Stopped, StreamingQueryException), match="Stopped"
    ):
        patch.setattr(Location, "create_text", create_text_with_crash)
        yield


def get_batches_newest_first(spark, data_dir, table):
    return list(split_by_arrival_time(read_table(spark, data_dir, table)))[::-1]


def test_interrupted_ledger_merge_is_readable_and_retryable(
    spark, awkward_dir, tmp_path
):
    claims_df = read_table(spark, awkward_dir, "claims")
    batches = get_batches_newest_first(spark, awkward_dir, "claim_events")
    with stopping("before", commit_no=3):
        ledger.update_ledger(
            ledger.claim_ledger(spark, str(tmp_path)), claims_df, batches
        )
    partial_state = collect_by_key(
        ledger.current_claims(ledger.claim_ledger(spark, str(tmp_path))),
        "claim_id",
        "last_event_id",
    )
    assert (
        {None}
        < set(partial_state.values())
        <= {None, *[row.event_id for row in batches[0].collect()]}
    )

    ledger_table = ledger.claim_ledger(spark, str(tmp_path))
    ledger.update_ledger(ledger_table, claims_df, batches)
    ledger.update_ledger(ledger_table, claims_df, batches[-1:])
    assert_matches_sql_definition(
        ledger.current_claims(ledger_table), "claim_ledger_upsert", awkward_dir
    )


def test_event_merge_does_not_rewrite_ledger_files(spark, tmp_path):
    claims_df = create_table_df(spark, "claims", [claim(1), claim(2)])
    ledger_table = ledger.claim_ledger(spark, str(tmp_path))
    ledger.update_ledger(ledger_table, claims_df, [])
    folders = ledger_table.store.folders("ledger")
    ledger.update_ledger(
        ledger_table,
        claims_df,
        [
            create_table_df(
                spark,
                "claim_events",
                [make_event(1, 2, "voided", datetime(2026, 1, 1))],
            )
        ],
    )
    assert ledger_table.store.folders("ledger") == folders
    assert list(collect_by_key(ledger.current_claims(ledger_table), "claim_id")) == [1]


def test_interrupted_risk_register_upsert_is_retryable(spark, awkward_dir, tmp_path):
    inputs = read_table(spark, awkward_dir, "participants"), get_batches_newest_first(
        spark, awkward_dir, "participant_forms"
    )
    with stopping("after", commit_no=2):
        dropout.update_risk_register(
            dropout.risk_register(spark, str(tmp_path)), make_edge_case_model(), *inputs
        )
    register = dropout.risk_register(spark, str(tmp_path))
    dropout.update_risk_register(register, make_edge_case_model(), *inputs)
    assert_matches_sql_definition(
        register.read().drop("submitted_at"), "risk_register_upsert", awkward_dir
    )


def test_incremental_restatement_matches_full_rebuild(spark, awkward_dir, tmp_path):
    claims_df = read_table(spark, awkward_dir, "claims")
    batches = get_batches_newest_first(spark, awkward_dir, "claim_events")
    with stopping("after", commit_no=2):
        reports.restate_monthly_report(Store(spark, str(tmp_path)), claims_df, batches)
    store = Store(spark, str(tmp_path))
    reports.restate_monthly_report(store, claims_df, batches)
    assert_matches_sql_definition(
        reports.read_restatement(store), "monthly_report_restatement", awkward_dir
    )


def test_restatement_overwrites_only_affected_months(spark, tmp_path):
    claims_df = create_table_df(
        spark,
        "claims",
        [claim(month, service_date=date(2025, month, 9)) for month in (1, 2)],
    )
    adjustment_df = create_table_df(
        spark,
        "claim_events",
        [
            make_event(
                1, 2, "adjusted", datetime(2026, 1, 1), service_date=date(2025, 3, 9)
            )
        ],
    )
    store, folders = Store(spark, str(tmp_path)), []
    for batches in ([], [adjustment_df], [adjustment_df]):
        reports.restate_monthly_report(store, claims_df, batches)
        folders.append(store.folders("monthly_report"))
    assert folders[0][0] == folders[1][0] and folders[1] == folders[2]
    assert collect_by_key(store.read("monthly_report"), "service_month", "claims") == {
        date(2025, 1, 1): 1,
        date(2025, 3, 1): 1,
    }


def test_interrupted_refresh_preserves_previous_dashboard(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "dashboard")
    reports.refresh_dashboard(spark, table_path(awkward_dir, "claims"), output_dir)
    with stopping("before"):
        reports.refresh_dashboard(
            spark,
            table_path(append_parquet_files(tmp_path, claims=[claim(1)]), "claims"),
            output_dir,
        )
    assert_matches_sql_definition(
        reports.read_dashboard(Store(spark, output_dir)),
        "revenue_dashboard_refresh",
        awkward_dir,
    )


def test_partially_saved_model_fails_to_load(spark, tmp_path):
    with stopping("before"):
        save_model(spark, make_model(APPOINTMENT_TREE, cutoff=0.6), str(tmp_path))
    assert not is_saved(spark, str(tmp_path))
    with pytest.raises(ModelLoadError):
        load_model(spark, str(tmp_path))


def make_store_reader(table):
    return lambda spark, output_dir: Store(spark, output_dir).read(table)


# Query name -> (start function, input names, output table reader).
STREAMS = {
    "score_stream": (
        trials.start_scoring,
        ["participant_forms", "model"],
        trials.read_scores,
    ),
    "risk_escalation_stream": (
        trials.start_escalation_alerts,
        ["participant_forms", "model"],
        trials.read_escalation_alerts,
    ),
    "outcome_monitor_stream": (
        trials.start_outcome_monitor,
        ["participants", "trial_outcomes", "model"],
        make_store_reader(trials.MONTHLY_PERFORMANCE),
    ),
    "kpi_stream": (
        revenue.start_monthly_kpis,
        ["claims"],
        make_store_reader(revenue.MONTHLY_KPIS),
    ),
    "daily_denial_stream": (
        revenue.start_daily_denials,
        ["claim_events"],
        make_store_reader(revenue.DAILY_DENIALS),
    ),
    "ar_aging_stream": (
        revenue.start_ar_aging,
        ["ledger", "claim_events"],
        make_store_reader(revenue.AR_AGING),
    ),
    "ar_alert_stream": (
        revenue.start_ar_alerts,
        ["claim_events"],
        revenue.read_ar_alerts,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    start_query, input_names, read_output = STREAMS[name]
    static_inputs = {
        "model": make_edge_case_model(),
        "ledger": read_table(spark, awkward_dir, "claims"),
    }
    rows_by_table = {
        n: pq.read_table(table_path(awkward_dir, n)).to_pylist()
        for n in input_names
        if n not in static_inputs
    }
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")

    def append_batch_and_run(batch_index):
        append_parquet_files(
            input_dir,
            **{table: rows[batch_index::3] for table, rows in rows_by_table.items()},
        )
        inputs = [
            (
                static_inputs[n]
                if n in static_inputs
                else stream_table(spark, input_dir, n)
            )
            for n in input_names
        ]
        start_query(*inputs, output_dir).awaitTermination()

    append_batch_and_run(0)
    if name == "score_stream":
        append_batch_and_run(1)
        # Spark's file sink has no store commit to intercept, so simulate a crash just after the sink commit.
        for commit_file in Path(output_dir, "checkpoint", "commits").glob("*1*"):
            commit_file.unlink()
    else:
        with stopping("after"):
            append_batch_and_run(1)
    append_batch_and_run(2)
    assert Path(output_dir, "checkpoint", "commits", "2").exists()
    assert_matches_sql_definition(read_output(spark, output_dir), name, awkward_dir)


def count_rows_read_and_written(query):
    """Return the total rows read from and written to files by the tasks of one streaming query run."""
    sc = SparkSession.active().sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Stage info may be missing: a long-running session evicts skipped stages first, even recent ones.
    executed_stage_ids = [
        stage.stageId
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    ]
    return sum(
        stage.inputRecords() + stage.outputRecords()
        for stage in map(status_store.lastStageAttempt, executed_stage_ids)
    )


@pytest.mark.parametrize(
    "name", ["ar_aging_stream", "ar_alert_stream", "risk_escalation_stream"]
)
def test_incremental_io_does_not_scale_with_state_size(spark, tmp_path, name):
    start_query, input_names, _ = STREAMS[name]
    static_inputs = {
        "model": make_model(APPOINTMENT_TREE),
        "ledger": create_table_df(spark, "claims", []),
    }
    (table,) = set(input_names) - set(static_inputs)

    def run_and_measure_io(data_dir, ids, day):
        opened_event = make_event(
            0, 0, "opened", datetime(2026, 1, day), status="Pending"
        )
        template_df = create_table_df(
            spark,
            table,
            [opened_event if table == "claim_events" else make_form(0, day=day)],
        )
        id_columns = {
            column: F.col("number")
            for column in template_df.columns
            if column.endswith("_id")
        }
        exploded_df = template_df.withColumn(
            "number", F.explode(F.expr(f"sequence({ids[0]}L, {ids[-1]}L)"))
        )
        exploded_df.withColumns(id_columns).write.parquet(
            table_path(data_dir, table), mode="append"
        )
        inputs = [
            static_inputs[n] if n in static_inputs else stream_table(spark, data_dir, n)
            for n in input_names
        ]
        query = start_query(*inputs, f"{data_dir}/output")
        query.awaitTermination()
        return count_rows_read_and_written(query)

    io_counts = []
    for size in (20_000, 200_000):
        assert run_and_measure_io(str(tmp_path / str(size)), range(size), day=1) >= size
        io_counts.append(run_and_measure_io(str(tmp_path / str(size)), [size], day=2))
    assert io_counts[1] <= 1.5 * io_counts[0]


def test_stream_uses_rocksdb_state_store_and_restores_session_config(spark, tmp_path):
    claims_df = stream_table(
        spark, append_parquet_files(tmp_path, claims=[claim(1)]), "claims"
    )
    query = revenue.start_monthly_kpis(claims_df, str(tmp_path / "output"))
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_rejects_store_that_does_not_match_checkpoint(spark, tmp_path):
    with Store(spark, str(tmp_path / "output")).transaction() as store:
        store.notes["last_batch_id"] = 5
    claims_df = stream_table(
        spark, append_parquet_files(tmp_path, claims=[claim(1)]), "claims"
    )
    with pytest.raises(StreamingQueryException, match="holds batch 5"):
        revenue.start_monthly_kpis(claims_df, store.root).awaitTermination()


def test_ar_alert_fires_when_due_and_is_retracted_by_late_arriving_decision(
    spark, tmp_path
):
    opened_at = datetime(2026, 1, 1, 12)
    output_dir = str(tmp_path / "output")
    due_at = opened_at + timedelta(days=80)

    def run_and_collect_alerts(*events):
        events_df = stream_table(
            spark,
            append_parquet_files(tmp_path, claim_events=list(events)),
            "claim_events",
        )
        revenue.start_ar_alerts(events_df, output_dir).awaitTermination()
        return collect_by_key(
            revenue.read_ar_alerts(spark, output_dir), "claim_id", "alert_at"
        )

    opened_events = [
        make_event(claim_id, claim_id, "opened", opened_at) for claim_id in (1, 2)
    ]
    assert (
        run_and_collect_alerts(
            *opened_events,
            make_event(3, 9, "adjusted", due_at - timedelta(microseconds=1)),
        )
        == {}
    )
    assert run_and_collect_alerts(make_event(4, 9, "adjusted", due_at)) == {
        1: due_at,
        2: due_at,
    }
    assert run_and_collect_alerts(
        make_event(5, 1, "decided", due_at),
        make_event(6, 2, "decided", due_at + timedelta(seconds=1)),
    ) == {2: due_at}


def test_late_arriving_forms_insert_update_and_retract_escalations(spark, tmp_path):
    low_risk = {"missed_appointments": 0}
    high_risk = {"missed_appointments": 5}
    output_dir = str(tmp_path / "output")

    def run_and_collect_alerts(*forms):
        forms_df = stream_table(
            spark,
            append_parquet_files(tmp_path, participant_forms=list(forms)),
            "participant_forms",
        )
        trials.start_escalation_alerts(
            forms_df, make_model(APPOINTMENT_TREE), output_dir
        ).awaitTermination()
        return collect_by_key(
            trials.read_escalation_alerts(spark, output_dir),
            "form_id",
            "previous_form_id",
        )

    assert run_and_collect_alerts(
        make_form(1, day=10, **high_risk), make_form(2, day=20, **high_risk)
    ) == {1: None}
    assert run_and_collect_alerts(
        make_form(3, day=15, **low_risk), make_form(4, day=1, **low_risk)
    ) == {1: 4, 2: 3}
    assert run_and_collect_alerts(
        make_form(5, day=5, **high_risk), make_form(1, day=10, **high_risk)
    ) == {5: 4, 2: 3}
