"""Small DataFrame helpers shared by all jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.errors import SchemaError, SizeLimitError
from txrisk.functions.missing import null_if_non_finite, null_if_nan
from txrisk.functions.sql import array_of, literal, quote_identifier, struct_of

FLOATING_TYPES = ("float", "double")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(frame: DataFrame, max_rows: int, what: str) -> pa.Table:
    """Collect ``frame`` as an Arrow table, raising ``SizeLimitError`` above ``max_rows`` rows."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise SizeLimitError(f"There are more than {max_rows:,} {what}.")
    return table


def require_columns(frame: DataFrame, columns: Iterable[str], what: str) -> None:
    """Raise ``SchemaError`` if ``frame`` is missing any of ``columns`` (case-sensitive)."""
    existing = set(frame.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise SchemaError(f"Columns missing from {what}: {', '.join(missing)}.")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, frames)


def with_sql_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over ``frame``."""
    columns = {name: quote_identifier(name) for name in frame.columns}
    columns.update(
        {
            name: f"{sql} AS {quote_identifier(name)}"
            for name, sql in expressions.items()
        }
    )
    return frame.selectExpr(*columns.values())


def expand_rows(
    frame: DataFrame, rows: Iterable[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per ``{column: SQL expression}`` mapping."""
    structs = array_of(struct_of(**row) for row in rows)
    return frame.selectExpr(*map(quote_identifier, keep), f"inline({structs})")


def aggregate_rows(frame: DataFrame, rows: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute one row per ``{column: SQL aggregate}`` mapping in a single scan."""
    structs = array_of(struct_of(**row) for row in rows)
    return frame.selectExpr(f"{structs} AS results").selectExpr("inline_outer(results)")


def unpivot_columns(
    frame: DataFrame, columns: Iterable[str], value_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, with names in ``column_name`` and values in ``value_col``."""
    return expand_rows(
        frame,
        (
            {"column_name": literal(name), value_col: quote_identifier(name)}
            for name in columns
        ),
        keep,
    )


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return with_sql_columns(
        frame,
        **{
            name: null_if_nan(quote_identifier(name))
            for name in _floating_point_columns(frame)
        },
    )


def non_finite_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return with_sql_columns(
        frame,
        **{
            name: null_if_non_finite(quote_identifier(name))
            for name in _floating_point_columns(frame)
        },
    )


def _floating_point_columns(frame: DataFrame) -> list[str]:
    return [name for name, data_type in frame.dtypes if data_type in FLOATING_TYPES]
