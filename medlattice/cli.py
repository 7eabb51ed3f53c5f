"""Command-line interface for running predefined queries, batch jobs and streaming jobs."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from medlattice.jobs import approval, dropout, exchange, ledger, reports, training
from medlattice.model.storage import ModelError, load_deployed_model, load_model
from medlattice.model.training import BoostedTrees, RandomForest
from medlattice.plans.catalog import all_queries
from medlattice.session import build_session
from medlattice.sources import schemas
from medlattice.sources.formats import FILE_FORMATS
from medlattice.sources.store import Store, publish
from medlattice.sources.tables import (
    read_claims,
    read_parquet,
    read_participants,
    read_table,
    stream_table,
)
from medlattice.streaming import revenue, trials
from medlattice.trials.evaluation import RECALL_TARGET

LEARNERS = {"boosted": BoostedTrees, "forest": RandomForest}
KEYED_TABLES = {
    "ledger": ledger.claim_ledger,
    "claims": ledger.loaded_claims,
    "register": dropout.risk_register,
}

# Maps each stream to its start function and inputs: streaming tables, the static ``ledger`` or the deployed ``model``.
STREAMS = {
    "scores": (trials.start_scoring, ["participant_forms", "model"]),
    "escalations": (trials.start_escalation_alerts, ["participant_forms", "model"]),
    "outcomes": (
        trials.start_outcome_monitor,
        ["participants", "trial_outcomes", "model"],
    ),
    "kpis": (revenue.start_monthly_kpis, ["claims"]),
    "denials": (revenue.start_daily_denials, ["claim_events"]),
    "ar-aging": (revenue.start_ar_aging, ["ledger", "claim_events"]),
    "ar-alerts": (revenue.start_ar_alerts, ["claim_events"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    try:
        options.run(build_session(), options)
    except ModelError as error:
        sys.exit(str(error))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a data directory, and publish the result or show its first rows."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        publish(result, options.output, options.name, options.format)
    else:
        result.show(truncate=False)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score participants and explain the predictions."""
    paths = options.participants, options.model, options.output
    dropout.score_participants(
        spark, *paths, options.format, options.explain, multi_line=options.multi_line
    )


def _run_intake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse submitted forms into typed columns and quarantine invalid ones."""
    dropout.ingest_forms(spark, options.forms, options.output)


def _run_score_forms(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score submitted forms and explain the predictions."""
    dropout.score_forms(spark, options.forms, options.model, options.output)


def _run_update_register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a batch of forms into the risk register."""
    dropout.update_risk_register(
        dropout.risk_register(spark, options.output),
        load_model(spark, options.model),
        read_participants(spark, options.participants),
        [read_parquet(spark, options.forms, schemas.PARTICIPANT_FORMS)],
    )


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, evaluate and save a dropout model."""
    learner = LEARNERS[options.learner](max_training_rows=options.max_training_rows)
    training.train_dropout_model(
        spark,
        options.participants,
        options.outcomes,
        options.model,
        learner,
        options.balance,
    )
    Store(spark, options.model).read(training.HOLDOUT_METRICS).show()


def _run_retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save any missing quarterly models, and score each quarter's new participants."""
    scores = training.retrain_quarterly(
        spark, options.participants, options.outcomes, options.models, options.quarters
    )
    publish(scores, options.output, "scores")


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a copy of a model with its leaf values refitted on the observed outcomes."""
    training.refresh_model(
        spark, options.participants, options.outcomes, options.model, options.output
    )


def _run_deploy_cutoff(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a copy of a model with the highest cutoff that meets the recall target, and rescore all participants."""
    paths = options.participants, options.outcomes, options.model, options.output
    publish(
        training.deploy_cutoff(spark, *paths, options.min_recall),
        options.output,
        "scores",
    )


def _run_train_approval(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save a claim approval model."""
    approval.train_approval_model(spark, options.claims, options.model)


def _run_score_claims(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score newly opened claims with a saved approval model."""
    approval.score_new_claims(spark, options.events, options.model, options.output)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a table to plain CSV, JSON and Parquet directories for downstream systems."""
    exchange.export_files(
        read_table(spark, options.data, options.table), options.output
    )


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact upserted batches into the base table to speed up reads."""
    KEYED_TABLES[options.table](spark, options.output).compact()


def _run_load_claims(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load raw claim lines into a typed table."""
    ledger.load_claim_files(spark, options.lines, options.output)


def _run_merge_events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of change events into the stored ledger."""
    events = read_parquet(spark, options.events, schemas.CLAIM_EVENTS)
    ledger.update_ledger(
        ledger.claim_ledger(spark, options.output),
        read_claims(spark, options.claims),
        [events],
    )


def _run_restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restate the stored monthly report with a batch of change events."""
    events = read_parquet(spark, options.events, schemas.CLAIM_EVENTS)
    reports.restate_monthly_report(
        Store(spark, options.output), read_claims(spark, options.claims), [events]
    )


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the six pages of the revenue dashboard."""
    reports.refresh_dashboard(
        spark,
        options.claims,
        options.output,
        options.format,
        multi_line=options.multi_line,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query on the tables in a data directory."""
    start_query, input_names = STREAMS[options.name]
    loaders = {
        "model": lambda: load_deployed_model(spark, options.data),
        "ledger": lambda: read_table(spark, options.data, "claims"),
    }
    inputs = [
        (
            loaders[name]()
            if name in loaders
            else stream_table(spark, options.data, name, options.files_per_batch)
        )
        for name in input_names
    ]
    start_query(*inputs, options.output, options.interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="medlattice", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="PATH")
        return subparser

    def add_file_options(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="parquet",
            help="of the input files",
        )
        single_line_help = (
            "no CSV value has a line break, so that tasks can share a file"
        )
        subparser.add_argument(
            "--single-line",
            dest="multi_line",
            action="store_false",
            help=single_line_help,
        )
        return subparser

    subparsers.add_parser("list", help="List the ready-made queries.")

    query = add_command("query", _run_query, "data")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--output", metavar="PATH")
    query.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the output"
    )

    score = add_file_options(
        add_command("score", _run_score, "participants", "model", "output")
    )
    score.add_argument("--explain", action=argparse.BooleanOptionalAction, default=True)

    add_command("intake", _run_intake, "forms", "output")
    add_command("answer", _run_score_forms, "forms", "model", "output")
    add_command(
        "register", _run_update_register, "participants", "forms", "model", "output"
    )

    train = add_command("train", _run_train, "participants", "outcomes", "model")
    train.add_argument("--learner", choices=LEARNERS, default="boosted")
    train.add_argument(
        "--balance",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="weigh classes equally",
    )
    train.add_argument(
        "--max-training-rows", type=int, help="learn from a sample of this size"
    )

    retrain = add_command(
        "retrain", _run_retrain, "participants", "outcomes", "models", "output"
    )
    retrain.add_argument(
        "quarters", nargs="+", type=date.fromisoformat, metavar="FIRST_DAY"
    )

    deploy = add_command(
        "deploy-cutoff",
        _run_deploy_cutoff,
        "participants",
        "outcomes",
        "model",
        "output",
    )
    deploy.add_argument(
        "--min-recall", type=float, default=RECALL_TARGET, help="in percent"
    )

    add_command("train-approval", _run_train_approval, "claims", "model")
    add_command("score-claims", _run_score_claims, "events", "model", "output")
    add_command("export", _run_export, "data", "output").add_argument(
        "table", choices=("participants", "claims")
    )
    add_command("compact", _run_compact, "output").add_argument(
        "table", choices=KEYED_TABLES
    )
    add_command("refresh", _run_refresh, "participants", "outcomes", "model", "output")
    add_command("load-claims", _run_load_claims, "lines", "output")
    add_command("merge-events", _run_merge_events, "claims", "events", "output")
    add_command("restate", _run_restate, "claims", "events", "output")
    add_file_options(add_command("dashboard", _run_dashboard, "claims", "output"))

    stream = add_command("stream", _stream, "data", "output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser
