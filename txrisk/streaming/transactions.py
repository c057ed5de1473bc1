"""Streaming jobs that clean and score transactions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txrisk.columns import CLEANED_SCHEMA, INPUT_COLUMNS, ROW_ID, source_schema
from txrisk.frames import with_sql_columns
from txrisk.functions.decisions import is_alert
from txrisk.functions.sql import literal, to_aliased_columns
from txrisk.models.frozen import FrozenModel
from txrisk.models.scoring import score
from txrisk.operators.cleaning import DEDUP_KEY, select_model_inputs
from txrisk.operators.features import engineer_features
from txrisk.sources.workspace import Workspace
from txrisk.streaming.job import StreamingJob

_ALERT_DETAIL_COLUMNS = ("type", "category", "amount")


class CleaningStream(StreamingJob):
    """Deduplicates labelled transactions across all batches and appends each one once.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, causing skew. Aggregating
    combines them before the shuffle; a row is new if all its occurrences are in the same batch.
    """

    name = "cleaning"
    has_large_state = True

    def read(self) -> DataFrame:
        return self._read_appended("cleaned", CLEANED_SCHEMA).drop("batch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        timestamped_df = with_sql_columns(
            select_model_inputs(stream_df), arrival="current_timestamp()"
        )
        deduplicated_df = timestamped_df.groupBy(*DEDUP_KEY).agg(
            *to_aliased_columns(
                row_id=f"min({ROW_ID})", is_new="min(arrival) = max(arrival)"
            )
        )
        new_rows_df = deduplicated_df.where("is_new").select(ROW_ID, *DEDUP_KEY)
        writer = new_rows_df.writeStream.outputMode("update")
        return writer.foreachBatch(partial(self._append, "cleaned"))


class AlertStream(StreamingJob):
    """Scores every transaction with a frozen model and appends each alert exactly once."""

    name = "alerts"

    def __init__(self, workspace: Workspace, model: FrozenModel) -> None:
        super().__init__(workspace)
        self._model = model

    def read(self) -> DataFrame:
        schema = f"{ROW_ID} bigint, model_name string, risk_score double"
        return self._read_appended(
            "alerts", f"{schema}, {source_schema(_ALERT_DETAIL_COLUMNS)}"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = score(
            engineer_features(stream_df.select(ROW_ID, *INPUT_COLUMNS)), self._model
        )
        alerts_df = scored_df.where(is_alert(self._model.threshold)).selectExpr(
            ROW_ID,
            f"{literal(self._model.name)} AS model_name",
            "risk_score",
            *_ALERT_DETAIL_COLUMNS,
        )
        # The file sink's metadata log tracks each batch's files, so retries are not read twice.
        return alerts_df.writeStream.format("parquet").option(
            "path", self._path("alerts")
        )
