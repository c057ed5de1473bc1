"""End-to-end CLI tests, from CSV ingestion to model explanation."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from tests.builders import collect_column, transactions
from tests.comparison import connect_duckdb
from txrisk.cli import main
from txrisk.plans.ingest import read_delivered_transactions
from txrisk.sources.workspace import Workspace

SMALL_BUDGET_ARGS = ["--settings", "1", "--folds", "2", "--ensemble-scale", "0.02"]


@pytest.fixture(scope="module")
def feed(small_data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed") / "transactions.csv")
    connect_duckdb(small_data).sql(
        "SELECT * EXCLUDE (row_id) FROM raw_transactions"
    ).to_csv(path)
    return path


@pytest.fixture(scope="module")
def finished(spark, feed, tmp_path_factory):
    run_dir = str(tmp_path_factory.mktemp("run"))
    assert (
        main(
            ["run", "--input", feed, "--workspace", run_dir, *SMALL_BUDGET_ARGS], spark
        )
        == 0
    )
    return Workspace(spark, run_dir)


@pytest.fixture
def copy_of_run(finished, workspace):
    shutil.copytree(finished.root, workspace.root)
    return workspace


def test_split_step_is_idempotent_and_leaves_upstream_outputs_untouched(
    spark, copy_of_run
):
    def read_split_assignments():
        return sorted(
            copy_of_run.read_table("splits").select("row_id", "split").collect()
        )

    def get_upstream_mtimes():
        files = Path(copy_of_run.table_folder).glob("[ce]*.parquet/*")
        return {file: file.stat().st_mtime_ns for file in files}

    before = read_split_assignments(), get_upstream_mtimes()
    assert main(["run", "--workspace", copy_of_run.root, "--only", "04"], spark) == 0
    assert (read_split_assignments(), get_upstream_mtimes()) == before


def test_score_case_and_dashboard_commands_work_on_copied_run(
    spark, copy_of_run, tiny_data, capsys
):
    workspace_args = ["--workspace", copy_of_run.root]
    assert (
        main(
            [
                "score",
                "--input",
                f"{tiny_data}/raw_transactions.parquet",
                *workspace_args,
            ],
            spark,
        )
        == 0
    )
    alert_ids = collect_column(
        copy_of_run.read_table("scored_records").where("predicted_label = 1"), "row_id"
    )
    assert collect_column(
        copy_of_run.read_table("alert_explanations"), "row_id"
    ) == sorted(alert_ids * 5)
    assert main(["case", str(alert_ids[0]), *workspace_args], spark) == 0
    assert "Increases risk" in capsys.readouterr().out
    assert main(["case", str(alert_ids[0]), "--sheet", *workspace_args], spark) == 0
    assert "log_abs_balance_change" in capsys.readouterr().out
    false_negative = (
        copy_of_run.read_table("test_predictions")
        .where("outcome = 'False negative'")
        .first()
    )
    assert (
        main(
            [
                "case",
                str(false_negative.row_id),
                "--table",
                "test_predictions",
                *workspace_args,
            ],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out.count(f"\n|{false_negative.row_id} ") == 5
    assert (
        main(
            ["dashboard", "--threshold", "0.25", "--bands", "Low", *workspace_args],
            spark,
        )
        == 0
    )
    assert set(collect_column(copy_of_run.read_report("alert_queue"), "risk_band")) == {
        "Low"
    }
    assert (
        dict(copy_of_run.read_report("dashboard_headline").collect())["threshold"]
        == 0.25
    )


def test_ingest_command_loads_csv_file(spark, feed, workspace):
    command = [
        "ingest",
        "--input",
        feed,
        "--workspace",
        workspace.root,
        "--without-metadata",
    ]
    assert main(command, spark) == 0
    ingested_df = read_delivered_transactions(workspace)
    assert ingested_df.count() == 12_000 and "metadata" not in ingested_df.columns
