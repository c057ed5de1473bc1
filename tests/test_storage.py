from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import INF, collect_column
from txrisk.errors import MissingInputError, OptionError
from txrisk.frames import create_local_df
from txrisk.sources import storage
from txrisk.sources.tables import (
    CSV,
    read_optional_table,
    read_table,
    detect_table_format,
    write_table,
)
from txrisk.sources.versioned import VersionedTable

SCHEMA = "row_id bigint, text string"


def test_csv_round_trip_preserves_types_precision_and_special_characters(
    spark, tmp_path
):
    texts = [
        " a ",
        "a,b",
        '"',
        '""',
        'x"",',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        "#",
        "é",
        None,
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, INF, -INF, None] * 2
    rows = [
        (row_id, *values, -128)
        for row_id, values in enumerate(zip(texts, numbers, strict=True))
    ]
    df = create_local_df(
        spark, rows, f"{SCHEMA}, number double, small tinyint"
    ).coalesce(1)
    write_table(df, str(tmp_path), "table", CSV)
    stored_df = read_table(spark, str(tmp_path), "table")
    assert stored_df.dtypes == df.dtypes
    assert sorted(map(tuple, stored_df.collect())) == rows


def test_read_table_prefers_parquet_over_csv(spark, tmp_path):
    write_table(
        create_local_df(spark, [(0, "from csv")], SCHEMA), str(tmp_path), "table", CSV
    )
    assert detect_table_format(spark, str(tmp_path), "table") == "csv"
    write_table(
        create_local_df(spark, [(0, "from parquet")], SCHEMA), str(tmp_path), "table"
    )
    assert collect_column(read_table(spark, str(tmp_path), "table"), "text") == [
        "from parquet"
    ]


def test_read_table_infers_schema_for_external_csv(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(b'row_id,text\r\n1,"a, b"\r\n')
    df = read_table(spark, str(tmp_path), "table")
    assert df.first().asDict() == {"row_id": 1, "text": "a, b"}


def test_missing_table_raises_only_when_required(spark, tmp_path):
    assert read_optional_table(spark, str(tmp_path), "absent") is None
    with pytest.raises(MissingInputError, match="absent"):
        read_table(spark, str(tmp_path), "absent")


def test_write_table_does_not_overwrite_external_table(spark, tmp_path):
    (tmp_path / "table.csv").write_text("row_id\n1\n")
    with pytest.raises(OptionError, match="will not be replaced"):
        write_table(spark.range(1), str(tmp_path), "table", CSV)
    assert (tmp_path / "table.csv").read_text() == "row_id\n1\n"


def test_failed_write_is_not_read_as_empty_table(spark, workspace):
    with pytest.raises(PySparkException):
        workspace.write_table(
            "table", spark.range(1).selectExpr("int(raise_error('stop')) AS id")
        )
    with pytest.raises(MissingInputError, match="never finished"):
        workspace.read_table("table")
    assert workspace.write_table("table", spark.range(2)).count() == 2


def test_partitioned_table_can_be_overwritten_with_empty_dataframe(spark, workspace):
    workspace.write_table(
        "table", create_local_df(spark, [(1, "a")], SCHEMA), ["row_id"]
    )
    workspace.write_table("table", create_local_df(spark, [], SCHEMA), ["row_id"])
    stored_df = workspace.read_table("table")
    assert (stored_df.columns, stored_df.count()) == (["row_id", "text"], 0)


def test_write_report_overwrites_single_csv_with_header(spark, workspace):
    for text in ("old", "new"):
        workspace.write_report("report", create_local_df(spark, [(1, text)], SCHEMA))
    (file,) = Path(workspace.report_folder, "report.csv").glob("*.csv")
    assert file.read_text() == "row_id,text\n1,new\n"


def test_write_json_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_json_atomic(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        storage.write_json_atomic(spark, f"{tmp_path}/1.json", "second")
    assert storage.read_json(spark, f"{tmp_path}/1.json") == "first"


@pytest.fixture
def versioned(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, "row_id div 10")
    table.replace(create_local_df(spark, [(1, "a"), (2, "b"), (11, "c")], SCHEMA))
    return table


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(
    spark, versioned
):
    snapshot_df = versioned.read()
    untouched_files = versioned.read({1}).inputFiles()
    versioned.upsert(create_local_df(spark, [(2, "B"), (21, "d")], SCHEMA), ["row_id"])
    assert collect_column(versioned.read(), "text") == ["a", "B", "c", "d"]
    assert versioned.read({1}).inputFiles() == untouched_files
    assert collect_column(snapshot_df, "text") == ["a", "b", "c"]


def test_failed_replace_keeps_last_committed_version(spark, versioned):
    failing_df = spark.range(30).selectExpr(
        "id AS row_id", "IF(id = 29, raise_error('stopped'), 'x') AS text"
    )
    with pytest.raises(PySparkException):
        versioned.replace(failing_df)
    assert (versioned.version(), collect_column(versioned.read(), "text")) == (
        1,
        ["a", "b", "c"],
    )
