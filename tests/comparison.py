"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_glob)).create_view(table_path.stem)
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the schema and rows match DuckDB's output for ``sql`` over ``data_dir``."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _close(
            actual_row, expected_row
        ), f"{tuple(actual_row)} differs from {tuple(expected_row)}"


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the mean precision, using each positive example's score as a threshold."""
    return np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )


def _normalize_schema(table) -> list[tuple[str, str]]:
    """Return ``(name, type)`` pairs, unwrapping arrays as the engines' element names differ."""
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by strings and integers first, so floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if isinstance(value, (str, int))]
    float_values = [
        value if isinstance(value, float) and value == value else -math.inf
        for value in row
    ]
    return exact_values, float_values


def _close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
