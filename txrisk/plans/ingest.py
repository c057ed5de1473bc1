"""Ingest CSV deliveries into a typed table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from txrisk.columns import SOURCE_COLUMNS
from txrisk.frames import require_columns
from txrisk.runtime import run_concurrently
from txrisk.sources.deliveries import LINE_KEY, LOADED, check_headers, parse_deliveries
from txrisk.sources.workspace import Workspace

DELIVERED_LINES = "delivered_lines"


def ingest_deliveries(
    lines_df: DataFrame, workspace: Workspace, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Overwrite the loaded and quarantined records, and return every line with its status.

    Both are stored in one table partitioned by status, so each line is written once. Loaded rows
    are keyed by ``file_id`` and ``line_no``, which are stable across runs. Quarantined lines keep
    their raw text. ``columns`` selects the typed columns to store, for example to exclude the
    large metadata column.
    """
    require_columns(lines_df, [*LINE_KEY, "line_text"], "the deliveries")

    def parse_and_write() -> DataFrame:
        return workspace.write_table(
            DELIVERED_LINES, parse_deliveries(lines_df, columns), ["status"]
        )

    write_schema_report = partial(
        workspace.write_report, "delivery_schema_check", check_headers(lines_df)
    )
    parsed_df, _ = run_concurrently(
        workspace.spark, [parse_and_write, write_schema_report]
    )
    return parsed_df.drop("line_text")


def read_delivered_transactions(workspace: Workspace) -> DataFrame:
    """Read the successfully parsed transactions."""
    lines_df = workspace.read_table(DELIVERED_LINES)
    return lines_df.where(f"status = '{LOADED}'").drop("line_text", "status")


def read_quarantined_lines(workspace: Workspace) -> DataFrame:
    """Read the quarantined lines with their raw text."""
    lines_df = workspace.read_table(DELIVERED_LINES)
    return lines_df.where(f"status <> '{LOADED}'").select(
        *LINE_KEY, "status", "line_text"
    )
