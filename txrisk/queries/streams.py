"""Queries that run each streaming job by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import CLEANED_SCHEMA, DELIVERY_SCHEMA, SCORED_SCHEMA
from txrisk.operators.review import REVIEW_THRESHOLD
from txrisk.queries.inputs import DEPLOYED_MODEL, frozen_model
from txrisk.sources.tables import table_path
from txrisk.sources.workspace import Workspace
from txrisk.streaming.deliveries import DeliveryIngestionStream
from txrisk.streaming.job import replay_table
from txrisk.streaming.scores import AlertQueueStream, DailyAlertsStream
from txrisk.streaming.transactions import AlertStream, CleaningStream


def stream_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of delivered CSV lines and return the line counts per file."""
    lines_df = replay_table(
        spark, table_path(data_dir, "delivery_lines"), DELIVERY_SCHEMA
    )
    return DeliveryIngestionStream(Workspace.scratch(spark, "stream")).catch_up(
        lines_df
    )


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unlabelled rows from the transaction stream and deduplicate it."""
    job = CleaningStream(Workspace.scratch(spark, "stream"))
    return job.catch_up(_read_transaction_stream(spark, data_dir))


def stream_score_alerts(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Score the transaction stream with a frozen model and emit each alert once."""
    job = AlertStream(
        Workspace.scratch(spark, "stream"), frozen_model(spark, data_dir, model_name)
    )
    return job.catch_up(_read_transaction_stream(spark, data_dir))


def stream_daily_alerts(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Incrementally update daily alert and confusion counts, including late-arriving scores."""
    job = DailyAlertsStream(Workspace.scratch(spark, "stream"), threshold)
    return job.catch_up(_read_score_stream(spark, data_dir))


def stream_alert_queue(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Incrementally update the queue of highest-risk transactions as scores arrive."""
    job = AlertQueueStream(Workspace.scratch(spark, "stream"), threshold)
    return job.catch_up(_read_score_stream(spark, data_dir))


def _read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, "raw_transactions"), CLEANED_SCHEMA)


def _read_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(
        spark, table_path(data_dir, "scored_transactions"), SCORED_SCHEMA
    )
