"""Tests for parsing CSV deliveries. All lines, including the malformed ones, are synthetic."""

import pytest

from tests.builders import CSV_HEADER, INF, collect_by_key, collect_column, csv_line
from txrisk.columns import AUDITED_COLUMNS, DELIVERY_SCHEMA, SOURCE_COLUMNS
from txrisk.errors import MissingInputError
from txrisk.frames import create_local_df
from txrisk.plans.ingest import (
    read_delivered_transactions,
    ingest_deliveries,
    read_quarantined_lines,
)
from txrisk.queries.loading import ingest_csv_deliveries
from txrisk.sources.deliveries import (
    FileLayouts,
    check_headers,
    parse_deliveries,
    parse_lines,
)

UNPARSEABLE = object()
FIELD_CASES = [
    ("hour", "07", 7),
    ("hour", "7.0", 7),
    ("hour", " -128 ", -128),
    ("hour", '"7"', 7),
    ("hour", "", None),
    ("hour", "NaN", None),
    ("hour", "7.5", UNPARSEABLE),
    ("hour", "128", UNPARSEABLE),
    ("hour", "1e1", UNPARSEABLE),
    ("hour", "inf", UNPARSEABLE),
    ("step", "2147483647", 2**31 - 1),
    ("step", "2147483648", UNPARSEABLE),
    ("amount", "1.25e3", 1250.0),
    ("amount", ".5", 0.5),
    ("amount", "inf", INF),
    ("amount", " -inf", -INF),
    ("amount", "NaN", None),
    ("amount", "1f", UNPARSEABLE),
    ("amount", "0x1p3", UNPARSEABLE),
    ("amount", '"1,200.5"', UNPARSEABLE),
    ("category", " Rent ", " Rent "),
    ("category", "NaN", "NaN"),
    ("category", '""', None),
    ("category", '"a, ""b"""', 'a, "b"'),
    ("category", '"ends in \\"', "ends in \\"),
    ("category", 'st"ray', UNPARSEABLE),
    ("category", '"closed" early', UNPARSEABLE),
    ("category", '"unclosed', UNPARSEABLE),
    ("category", "one,too many", UNPARSEABLE),
    ("month", '5"', UNPARSEABLE),
    ("month", '5,"', UNPARSEABLE),
    ("metadata", '"' + 'long "" text, ' * 20_000 + '"', 'long " text, ' * 20_000),
]


def make_delivery(spark, *files):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines)
        if text is not None
    ]
    return create_local_df(spark, rows, DELIVERY_SCHEMA)


@pytest.fixture(scope="module")
def parsed_cases(spark):
    lines = [CSV_HEADER, *(csv_line(**{name: text}) for name, text, _ in FIELD_CASES)]
    return collect_by_key(parse_deliveries(make_delivery(spark, lines)), "line_no")


@pytest.mark.parametrize(
    "number",
    range(len(FIELD_CASES)),
    ids=[f"{name}={text[:16]}" for name, text, _ in FIELD_CASES],
)
def test_field_is_parsed_or_rejected(parsed_cases, number):
    name, _, expected = FIELD_CASES[number]
    row = parsed_cases[number + 1]
    if expected is UNPARSEABLE:
        assert row.status == "bad_line"
        assert all(row[column] is None for column in SOURCE_COLUMNS)
    else:
        assert (row.status, row[name]) == ("loaded", expected)


def test_header_check_requires_exact_names_in_any_order(spark):
    files = (
        [",".join(reversed(SOURCE_COLUMNS)) + ',"x,y",z,z', "a", "", "b"],
        [CSV_HEADER.replace("nameOrig", "nameorig").replace("step", " step")],
        [None, "a"],
    )
    checks = collect_by_key(check_headers(make_delivery(spark, *files)), "file_id")
    assert checks[0][1:] == (True, 20, "none", "x,y, z, z", True, 2)
    assert checks[1][1:] == (True, 17, "step, nameOrig", " step, nameorig", False, 0)
    assert checks[2][1:] == (False, 0, ", ".join(SOURCE_COLUMNS), "none", False, 1)


def test_shuffle_fallback_matches_broadcast_result(spark):
    lines_df = make_delivery(
        spark, [CSV_HEADER, csv_line(), "cut,off"], ["step", "1"], [None, csv_line()]
    )
    data_df = lines_df.where("line_no > 0")
    headers_df = lines_df.where("line_no = 0")
    shuffle_rows = parse_lines(
        FileLayouts(headers_df, max_broadcast=0).attach(data_df)
    ).collect()
    assert sorted(shuffle_rows) == sorted(parse_deliveries(lines_df).collect())
    assert [row.status for row in sorted(shuffle_rows)] == [
        "loaded",
        "bad_line",
        *["bad_file"] * 2,
    ]


def test_ingest_overwrites_tables_and_quarantines_raw_lines(spark, workspace):
    lines_df = make_delivery(spark, [CSV_HEADER, csv_line(), "cut,off"], ["step", "1"])
    for _ in range(2):
        ingest_deliveries(lines_df.union(lines_df), workspace, AUDITED_COLUMNS)
    loaded_df = read_delivered_transactions(workspace)
    assert loaded_df.columns == ["file_id", "line_no", *AUDITED_COLUMNS]
    assert [row[:2] for row in loaded_df.collect()] == [(0, 1)]
    assert sorted(read_quarantined_lines(workspace).collect()) == [
        (0, 2, "bad_line", "cut,off"),
        (1, 1, "bad_file", "1"),
    ]
    report_df = workspace.read_report("delivery_schema_check")
    assert collect_column(report_df, "accepted", "file_id") == [True, False]


def test_missing_input_error_names_the_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="delivery_lines"):
        ingest_csv_deliveries(spark, str(tmp_path))
