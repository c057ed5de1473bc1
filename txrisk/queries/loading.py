"""Queries for ingesting, exporting and reading back tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import SOURCE_COLUMNS
from txrisk.frames import nan_to_null, union_all
from txrisk.functions.sql import literal
from txrisk.plans.ingest import ingest_deliveries
from txrisk.plans.train import export_predictions
from txrisk.queries.inputs import scored_transactions, validation_scores
from txrisk.runtime import run_concurrently
from txrisk.sources.deliveries import check_headers
from txrisk.sources.tables import (
    CSV,
    PARQUET,
    read_table,
    detect_table_format,
    write_table,
)
from txrisk.sources.workspace import Workspace


def ingest_csv_deliveries(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Ingest delivered CSV lines by column name, quarantining invalid files and lines."""
    lines_df = read_table(spark, data_dir, "delivery_lines")
    return ingest_deliveries(lines_df, Workspace.scratch(spark, "ingest"), columns)


def delivery_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header before ingestion."""
    return check_headers(read_table(spark, data_dir, "delivery_lines"))


def artifact_fallback_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored table as Parquet plus CSV and as CSV only, then read both back by name."""
    workspace = Workspace.scratch(spark, "artifacts")
    table_dir = workspace.table_folder
    scored_df = nan_to_null(scored_transactions(spark, data_dir))
    formats_by_table = {"scored_with_twin": (PARQUET, CSV), "scored_as_text": (CSV,)}
    write_actions = (
        partial(write_table, scored_df, table_dir, table_name, file_format)
        for table_name, file_formats in formats_by_table.items()
        for file_format in file_formats
    )
    run_concurrently(spark, write_actions)
    return union_all(
        workspace.read_table(table_name).selectExpr(
            f"{literal(detect_table_format(spark, table_dir, table_name))} AS read_from",
            "*",
        )
        for table_name in formats_by_table
    )


def export_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's validation predictions to a separate CSV table."""
    scores_df = validation_scores(spark, data_dir)
    return export_predictions(scores_df, Workspace.scratch(spark, "exports"))
