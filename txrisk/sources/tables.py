"""Read and write named tables stored in a folder as ``NAME.parquet`` or ``NAME.csv``.

Each table written here stores its schema in a hidden file, which preserves column types for CSV
and for empty partitioned tables. A hidden marker file records that this library wrote the table;
paths without a marker are never overwritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk.errors import MissingInputError, OptionError
from txrisk.functions.sql import quote_identifier
from txrisk.sources import storage

PARQUET, CSV = "parquet", "csv"
FORMATS_BY_PREFERENCE = (PARQUET, CSV)

_SCHEMA_FILE = "_schema.json"

# Standard CSV that preserves surrounding whitespace, escaped quotes and line breaks in values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An explicit line separator preserves carriage returns inside values.
_INTERNAL_CSV_OPTIONS = {**_CSV_DIALECT, "lineSep": "\n"}
# Empty strings are written quoted and nulls unquoted. The reader only distinguishes them when
# nullValue is set to something other than the empty string.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0"}


def table_path(folder: str, name: str, form: str = PARQUET) -> str:
    """Return the path of a table in the given file format."""
    return f"{folder.rstrip('/')}/{name}.{form}"


def detect_table_format(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the format that :func:`read_table` would read, or ``None`` if the table is missing."""
    for file_format in FORMATS_BY_PREFERENCE:
        if storage.exists(spark, table_path(folder, name, file_format)):
            return file_format
    return None


def read_table(
    spark: SparkSession, folder: str, name: str, keep_empty_text: bool = False
) -> DataFrame:
    """Read a table from Parquet, falling back to CSV; raise if neither exists.

    Empty strings in CSV are read as null unless ``keep_empty_text`` is set.
    """
    file_format = detect_table_format(spark, folder, name)
    if file_format is None:
        raise MissingInputError(
            f"Cannot find the table '{name}' in {folder}, as Parquet or CSV."
        )
    path = table_path(folder, name, file_format)
    if not storage.exists(spark, f"{path}/{_SCHEMA_FILE}"):
        if storage.exists(spark, _write_marker_path(folder, name, file_format)):
            raise MissingInputError(
                f"Writing {path} never finished; run its step again."
            )
        if file_format == PARQUET:
            return spark.read.parquet(path)
        return spark.read.options(inferSchema=True, **_CSV_DIALECT).csv(path)

    schema = StructType.fromJson(storage.read_json(spark, f"{path}/{_SCHEMA_FILE}"))
    options = (
        {
            **_INTERNAL_CSV_OPTIONS,
            **(_KEEP_EMPTY_STRING_OPTIONS if keep_empty_text else {}),
        }
        if file_format == CSV
        else {}
    )
    # Restore the column order, since Spark moves partition columns to the end.
    return spark.read.load(path, file_format, schema, **options).selectExpr(
        *map(quote_identifier, schema.names)
    )


def read_optional_table(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    """Read a table, or return ``None`` if it does not exist in either format."""
    return (
        read_table(spark, folder, name)
        if detect_table_format(spark, folder, name)
        else None
    )


def write_table(
    frame: DataFrame,
    folder: str,
    name: str,
    form: str = PARQUET,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a table in the given format, overwriting only data that this library wrote."""
    spark = frame.sparkSession
    path = table_path(folder, name, form)
    if not storage.exists(spark, _write_marker_path(folder, name, form)):
        if storage.exists(spark, path):
            raise OptionError(
                f"{path} was not written by this library and will not be replaced."
            )
        storage.write_json(spark, _write_marker_path(folder, name, form), {})
    if frame.isLocal():
        frame = frame.coalesce(1)
    options = _INTERNAL_CSV_OPTIONS if form == CSV else {}
    writer = frame.write.options(partitionOverwriteMode="static", **options)
    writer.save(path, form, mode="overwrite", partitionBy=list(partition_by) or None)
    storage.write_json(spark, f"{path}/{_SCHEMA_FILE}", frame.schema.jsonValue())


def _write_marker_path(folder: str, name: str, form: str) -> str:
    return table_path(f"{folder.rstrip('/')}/_written", name, form)
