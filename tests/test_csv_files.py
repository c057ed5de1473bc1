"""Tests for reading CSV files. All files, including the malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.builders import CSV_HEADER, INF, collect_by_key, collect_column, csv_line
from tests.comparison import connect_duckdb
from txrisk.cli import main
from txrisk.columns import AUDITED_COLUMNS, INPUT_COLUMNS, SOURCE_COLUMNS
from txrisk.errors import MissingInputError, SchemaError
from txrisk.sources.csv_files import CsvFiles


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("multi_line", [False, True])
def test_row_ids_follow_file_order_across_splits(spark, tmp_path, multi_line):
    column_order = SOURCE_COLUMNS[::-1]
    lines = [
        ",".join(column_order),
        *(csv_line(column_order, step=i) for i in range(100)),
    ]
    (tmp_path / "feed.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    files = CsvFiles(spark, str(tmp_path / "feed.csv"), multi_line)
    assert sorted(files.transactions(["step"]).collect()) == [
        (i, i) for i in range(100)
    ]
    assert collect_column(files.transactions(["step"], limit=3), "step") == [0, 1, 2]
    assert files.transactions().columns == ["row_id", *AUDITED_COLUMNS]
    assert collect_column(files.lines(), "line_text", "line_no") == lines


def test_resolves_columns_per_file_and_preserves_quoted_newlines(spark, tmp_path):
    (tmp_path / "a 100%.csv").write_text(
        'type,amount\n"two\n\nlines, ""quoted""\\",1.25e3\n\n x ,NaN'
    )
    (tmp_path / "b.csv").write_bytes(
        '"note","amount","type"\r\n"type,amount\n1",-inf,""\r\n'.encode("utf-8-sig")
    )
    (tmp_path / "c.csv").write_text("amount,type\n")
    (tmp_path / "d.csv.gz").write_bytes(
        gzip.compress(b"amount,type\nInfinity,CARD\n,\n")
    )
    records_df = (
        CsvFiles(spark, str(tmp_path)).records(["type", "amount"]).orderBy("row_id")
    )
    assert records_df.drop("row_id").collect() == [
        (0, 1, 'two\n\nlines, "quoted"\\', 1250.0),
        (0, 2, " x ", None),
        (1, 1, None, -INF),
        (3, 1, "CARD", INF),
        (3, 2, None, None),
    ]


def test_limit_applies_across_files_and_skips_remaining_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("hour\n1\n2.0\n")
    (tmp_path / "b.csv").write_text("hour\n03\nbroken\n")
    files = CsvFiles(spark, str(tmp_path))
    assert collect_column(files.transactions(["hour"], limit=3), "hour") == [1, 2, 3]
    assert files.transactions(["hour"], limit=0).collect() == []


@pytest.mark.parametrize(
    "fault", [{"amount": "ten"}, {"hour": "1.5"}, {"hour": 300}, {"month": "5,6"}]
)
def test_read_raises_on_malformed_record(spark, tmp_path, fault):
    (tmp_path / "line.csv").write_text(
        f"{CSV_HEADER}\n{csv_line()}\n{csv_line(**fault)}\n"
    )
    with pytest.raises(PySparkException, match="malformed record 2"):
        CsvFiles(spark, str(tmp_path / "line.csv")).transactions().select(
            "type"
        ).collect()


def test_missing_file_or_column_fails_fast(spark, tmp_path):
    assert CsvFiles(spark, str(tmp_path)).records().collect() == []
    with pytest.raises(MissingInputError, match="absent.csv"):
        CsvFiles(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "header.csv").write_text(CSV_HEADER.replace(",amount", ""))
    with pytest.raises(SchemaError, match="header.csv: amount"):
        CsvFiles(spark, str(tmp_path / "header.csv")).transactions()


def test_cli_scores_unlabelled_file_with_only_input_columns(
    spark, small_data, tmp_path, workspace
):
    path = str(tmp_path / "today.csv")
    inputs = connect_duckdb(small_data).table("raw_transactions").select(*INPUT_COLUMNS)
    inputs.union(inputs).to_csv(path)
    command = [
        "score",
        "--input",
        path,
        "--workspace",
        workspace.root,
        "--bands",
        "Medium",
    ]
    assert main(command, spark) == 1
    assert (
        main([*command, "--models", small_data, "--model-name", "boosted_v3"], spark)
        == 0
    )

    scored = collect_by_key(workspace.read_table("scored_records"), "record_no")
    assert sorted(scored) == list(range(1, 24_001))
    alerts = [row for row in scored.values() if row.predicted_label]
    alerts.sort(key=lambda row: (-round(row.risk_score, 9), row.record_no))
    assert len(alerts) > 100 and [row.alert_rank for row in alerts] == list(
        range(1, len(alerts) + 1)
    )
    assert sum(row.alert_rank is not None for row in scored.values()) == len(alerts)
    assert set(collect_column(workspace.read_report("scored_queue"), "risk_band")) == {
        "Medium"
    }
