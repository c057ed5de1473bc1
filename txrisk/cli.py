"""Command-line interface."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import AUDITED_COLUMNS, INPUT_COLUMNS, SOURCE_COLUMNS
from txrisk.errors import OptionError, TxRiskError
from txrisk.functions.decisions import RISK_BANDS
from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.models.frozen import FrozenModel, ModelTables
from txrisk.models.tuning import FULL_BUDGET, SearchBudget
from txrisk.operators.review import alert_volume
from txrisk.plans.backtest import BACKTEST_METRICS, run_walk_forward_backtest
from txrisk.plans.cases import (
    CASE_TABLES,
    look_up_case_explanation,
    look_up_case_details,
)
from txrisk.plans.dashboard import refresh_run_dashboard
from txrisk.plans.explain import publish_alert_explanations
from txrisk.plans.ingest import ingest_deliveries
from txrisk.plans.run import STEPS, STEPS_THAT_READ_RAW, choose_steps, run_steps
from txrisk.plans.score import score_for_review, prepare_scoring_rows
from txrisk.plans.select import load_frozen_model
from txrisk.session import build_session
from txrisk.sources import storage
from txrisk.sources.csv_files import CsvFiles
from txrisk.sources.deliveries import count_lines_by_file
from txrisk.sources.workspace import Workspace

MAX_DISPLAY_ROWS = 50

Command = Callable[[Workspace, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its summary and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    spark = spark or build_session(options.master, dict(options.conf))
    workspace = Workspace(spark, options.workspace)
    try:
        options.command(workspace, options).show(MAX_DISPLAY_ROWS, truncate=False)
    except TxRiskError as error:
        print(f"txrisk: {error}", file=sys.stderr)
        return 1
    return 0


def _run(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Go from raw transactions to a frozen, tested and explained model."""
    budget = SearchBudget(
        options.settings, options.folds, options.sample_rows, options.ensemble_scale
    )
    step_codes = choose_steps(options.first, options.last, options.only)
    reads_raw = options.input is not None and step_codes[0] in STEPS_THAT_READ_RAW
    raw_df = _load_raw_transactions(workspace, options) if reads_raw else None
    return run_steps(
        raw_df,
        workspace,
        options.seed,
        budget,
        first=step_codes[0],
        last=step_codes[-1],
    )


def _ingest(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Load CSV files into a typed table, setting bad files and lines aside."""
    csv_files = CsvFiles(workspace.spark, options.input)
    file_names_df = workspace.write_report("delivery_files", csv_files.names())
    columns = AUDITED_COLUMNS if options.without_metadata else SOURCE_COLUMNS
    line_counts_df = count_lines_by_file(
        ingest_deliveries(csv_files.lines(), workspace, columns)
    )
    return (
        file_names_df.join(line_counts_df, "file_id", "left")
        .fillna(0)
        .orderBy("file_id")
    )


def _score(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Score new transactions with a frozen model; rank, queue and explain the alerts."""
    model = _model(workspace, options)
    csv_files = _open_csv_files(workspace, options)
    raw_df = (
        csv_files.records(INPUT_COLUMNS)
        if csv_files
        else workspace.spark.read.parquet(options.input)
    )
    scored_df = score_for_review(raw_df, model, workspace, options.bands)
    publish_alert_explanations(prepare_scoring_rows(scored_df), model, workspace)
    return alert_volume(scored_df, model.threshold)


def _backtest(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Replay fitting, threshold choice and testing month by month."""
    run_walk_forward_backtest(_load_raw_transactions(workspace, options), workspace)
    return workspace.read_report(BACKTEST_METRICS).orderBy("test_month", "segment")


def _dashboard(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Refresh the analysts' views of the test predictions."""
    return refresh_run_dashboard(workspace, options.threshold, options.bands)


def _explain_case(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Show the reasons behind one transaction's score, or its case sheet."""
    lookup_fn = look_up_case_details if options.sheet else look_up_case_explanation
    return lookup_fn(
        workspace, _model(workspace, options), options.row_id, options.table
    )


def _model(workspace: Workspace, options: argparse.Namespace) -> FrozenModel:
    if (options.models is None) != (options.model_name is None):
        raise OptionError("--models and --model-name go together.")
    if options.models is None:
        return load_frozen_model(workspace)
    model_tables = ModelTables.read(workspace.spark, options.models, options.model_name)
    return model_tables.load(options.model_name)


def _load_raw_transactions(
    workspace: Workspace, options: argparse.Namespace
) -> DataFrame:
    """Read labelled input, staging CSV as a Parquet table so it is parsed only once."""
    if csv_files := _open_csv_files(workspace, options):
        return workspace.write_table(
            "raw_transactions", csv_files.transactions(SOURCE_COLUMNS)
        )
    return workspace.spark.read.parquet(options.input)


def _open_csv_files(
    workspace: Workspace, options: argparse.Namespace
) -> CsvFiles | None:
    """Check that the input path exists and return a reader if it is CSV, otherwise None."""
    storage.require_path(workspace.spark, options.input, "the input")
    if options.csv or options.input.endswith(".csv"):
        return CsvFiles(
            workspace.spark, options.input, multi_line=not options.single_line
        )
    return None


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Transaction risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--workspace", required=True, help="folder that holds all output"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="Spark setting, KEY=VALUE",
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_input_args(options: argparse.ArgumentParser, required: bool) -> None:
        options.add_argument(
            "--input", required=required, help="Parquet table or .csv file"
        )
        options.add_argument(
            "--csv", action="store_true", help="read the input folder as CSV"
        )
        options.add_argument(
            "--single-line",
            action="store_true",
            help="no CSV field has a line break, so files can be split",
        )

    def add_model_args(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--models", help="folder of frozen models, if not the workspace's own"
        )
        options.add_argument("--model-name", help="the model to take from that folder")

    def add_bands_arg(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--bands", nargs="+", choices=RISK_BANDS, default=["High"], help="to queue"
        )

    run_parser = add_command("run", _run)
    add_input_args(run_parser, required=False)
    run_parser.add_argument(
        "--from", dest="first", choices=STEPS, help="first step to run"
    )
    run_parser.add_argument("--to", dest="last", choices=STEPS, help="last step to run")
    run_parser.add_argument("--only", choices=STEPS, help="run this step alone")
    run_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    run_parser.add_argument(
        "--settings", type=int, default=FULL_BUDGET.settings, help="draws per model"
    )
    run_parser.add_argument("--folds", type=int, default=FULL_BUDGET.folds)
    run_parser.add_argument(
        "--sample-rows", type=int, default=FULL_BUDGET.sample_rows, help="for tuning"
    )
    run_parser.add_argument(
        "--ensemble-scale", type=float, default=1.0, help="multiplies tree counts"
    )

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument(
        "--input", required=True, help="CSV file or folder of CSV files"
    )
    ingest_parser.add_argument(
        "--without-metadata", action="store_true", help="leave out the bulky text"
    )

    add_input_args(add_command("backtest", _backtest), required=True)

    score_parser = add_command("score", _score)
    add_input_args(score_parser, required=True)
    add_model_args(score_parser)
    add_bands_arg(score_parser)

    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument("--threshold", type=float, help="from 0.01 to 0.99")
    add_bands_arg(dashboard_parser)

    case_parser = add_command("case", _explain_case)
    case_parser.add_argument("row_id", type=int)
    case_parser.add_argument(
        "--sheet", action="store_true", help="show all features, not the reasons"
    )
    case_parser.add_argument(
        "--table", choices=CASE_TABLES, help="by default the first that exists"
    )
    add_model_args(case_parser)
    return parser
