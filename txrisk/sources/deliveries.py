"""Parsing of CSV deliveries stored as a table of ``file_id``, ``line_no`` and ``line_text``.

Line 0 of each file is its header. Column order can differ between files, so fields are resolved
by name. Lines are parsed in parallel, without shuffling a whole file into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.columns import LABEL, SOURCE_COLUMNS, SOURCE_TYPES
from txrisk.errors import SchemaError
from txrisk.frames import with_sql_columns
from txrisk.functions.csv_fields import (
    has_parse_error,
    is_well_formed,
    parse_value,
    split_fields,
    unquote,
)
from txrisk.functions.sql import literal_array, to_aliased_columns
from txrisk.runtime import materialize

LINE_KEY = ["file_id", "line_no"]
LOADED = "loaded"
BAD_LINE = "bad_line"
BAD_FILE = "bad_file"

IS_HEADER = "line_no = 0"
IS_DATA = "line_no <> 0 AND line_text <> ''"

# Each layout is under 150 bytes, so this limit keeps the broadcast below 32 MB.
MAX_BROADCAST_LAYOUTS = 200_000
LINES_PER_BLOCK = 100_000

_EXPECTED_COLUMNS_EXPR = literal_array(SOURCE_COLUMNS)


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines by ``file_id`` and ``line_no``."""
    return lines_df.dropDuplicates(LINE_KEY)


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header against the expected columns and count its data lines."""
    # Replace the text of data lines with a flag to reduce the size of the deduplication shuffle.
    projected_df = lines_df.selectExpr(
        *LINE_KEY,
        f"IF({IS_HEADER}, line_text, NULL) AS header",
        f"{IS_DATA} AS is_data",
    )
    files_df = (
        projected_df.distinct()
        .groupBy("file_id")
        .agg(*to_aliased_columns(header="max(header)", data_lines="count_if(is_data)"))
    )
    schema_diff_df = with_sql_columns(
        with_sql_columns(files_df, names=_header_names_expr("header")),
        missing=f"array_except({_EXPECTED_COLUMNS_EXPR}, names)",
        unexpected=f"filter(names, name -> NOT array_contains({_EXPECTED_COLUMNS_EXPR}, name))",
    )
    return schema_diff_df.select(
        "file_id",
        *to_aliased_columns(
            has_header="header IS NOT NULL",
            columns_in_file="size(names)",
            missing_columns=_join_names_expr("missing"),
            unexpected_columns=_join_names_expr("unexpected"),
            accepted="size(missing) = 0",
        ),
        "data_lines",
    )


class FileLayouts:
    """Per-file positions of the source columns, built from at most one header line per file.

    Any additional columns in ``headers_df`` are also joined to the lines by :meth:`attach`.
    """

    def __init__(
        self, headers_df: DataFrame, max_broadcast: int = MAX_BROADCAST_LAYOUTS
    ) -> None:
        positions_df = with_sql_columns(
            with_sql_columns(headers_df, names=_header_names_expr("line_text")),
            width="size(names)",
            positions=f"transform({_EXPECTED_COLUMNS_EXPR}, name -> int(array_position(names, name)) - 1)",
        )
        layouts_df = with_sql_columns(
            positions_df, accepted="array_min(positions) >= 0"
        )
        self._layouts = materialize(layouts_df.drop("line_no", "line_text", "names"))
        self._are_few = self._layouts.count() <= max_broadcast

    def attach(self, lines_df: DataFrame) -> DataFrame:
        """Left join each line to its file's layout; ``accepted`` is null if there is no header."""
        if self._are_few:
            return lines_df.join(F.broadcast(self._layouts), "file_id", "left")
        # Salt the join key with a block number so that a very large file does not cause skew.
        salted_key = ["file_id", "block"]
        lines_df = with_sql_columns(lines_df, block=f"line_no div {LINES_PER_BLOCK}")
        block_layouts_df = (
            lines_df.select(*salted_key).distinct().join(self._layouts, "file_id")
        )
        return lines_df.join(block_layouts_df, salted_key, "left").drop("block")


def parse_deliveries(
    lines_df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Deduplicate data lines and parse each using its file's header; see :func:`parse_lines`."""
    layouts = FileLayouts(deduplicate_lines(lines_df.where(IS_HEADER)))
    return parse_lines(
        layouts.attach(deduplicate_lines(lines_df.where(IS_DATA))), columns
    )


def parse_lines(
    lines_df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Parse data lines joined with their layouts into a ``status`` and the typed ``columns``.

    The status is ``bad_file`` if the file's header is missing or lacks a source column, and
    ``bad_line`` if the line has invalid quoting, the wrong field count or an unparseable number,
    regardless of which ``columns`` are requested. Rejected lines retain ``line_text`` and have
    null ``columns``; loaded lines have a null ``line_text``.
    """
    unknown_columns = [name for name in columns if name not in SOURCE_TYPES]
    if unknown_columns:
        raise SchemaError(f"Not source columns: {', '.join(unknown_columns)}.")

    lines_df = with_sql_columns(
        lines_df, fields=f"IF(accepted, {split_fields('line_text')}, NULL)"
    )
    lines_df = with_sql_columns(
        lines_df,
        intact=f"size(fields) = width AND {is_well_formed('line_text', 'fields')}",
        texts=f"transform(positions, position -> {unquote('get(fields, position)')})",
    )
    field_exprs = {name: f"texts[{index}]" for index, name in enumerate(SOURCE_COLUMNS)}
    lines_df = with_sql_columns(
        lines_df,
        **{
            name: parse_value(field_exprs[name], SOURCE_TYPES[name])
            for name in field_exprs
        },
    )

    parse_error_expr = has_parse_error(
        {
            field_exprs[name]: name
            for name in field_exprs
            if SOURCE_TYPES[name] != "string"
        }
    )
    status_expr = f"IF(loads, '{LOADED}', IF(accepted, '{BAD_LINE}', '{BAD_FILE}'))"
    return with_sql_columns(
        lines_df, loads=f"intact AND NOT {parse_error_expr}"
    ).selectExpr(
        *LINE_KEY,
        "IF(loads, NULL, line_text) AS line_text",
        f"{status_expr} AS status",
        *(f"IF(loads, {name}, NULL) AS {name}" for name in columns),
    )


def count_lines_by_file(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by ``status``, along with its loaded lines with a positive label."""
    return lines_df.groupBy("file_id").agg(
        *to_aliased_columns(
            loaded_lines=f"count_if(status = '{LOADED}')",
            bad_lines=f"count_if(status = '{BAD_LINE}')",
            bad_file_lines=f"count_if(status = '{BAD_FILE}')",
            positives=f"count_if({LABEL} = 1)",
        )
    )


def _header_names_expr(header_col: str) -> str:
    # If the header has invalid quoting, split on every comma so the malformed names are reported.
    names_expr = f"transform({split_fields(header_col)}, field -> {unquote('field')})"
    return f"""CASE WHEN coalesce({header_col}, '') = '' THEN array()
                    WHEN {is_well_formed(header_col, split_fields(header_col))} THEN {names_expr}
                    ELSE split({header_col}, ',') END"""


def _join_names_expr(names_col: str) -> str:
    return f"IF(size({names_col}) = 0, 'none', array_join({names_col}, ', '))"
