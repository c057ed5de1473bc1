"""Streaming jobs that update the daily alert metrics and the alert queue as scores arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txrisk.columns import ROW_ID, source_schema
from txrisk.functions.decisions import HAS_SCORE, is_alert, queue_band
from txrisk.functions.ratios import ratio
from txrisk.functions.sql import to_aliased_columns
from txrisk.operators.review import QUEUE_SIZE, REVIEW_THRESHOLD, get_top_scores
from txrisk.sources.versioned import VersionedTable
from txrisk.sources.workspace import Workspace
from txrisk.streaming.job import StreamingJob

_DAY_COLUMNS = ["month", "day_of_month"]
_DAILY_SCHEMA = f"""{source_schema(_DAY_COLUMNS)}, transactions bigint, alerts bigint,
    alerts_per_10k_transactions double, true_positives bigint, false_positives bigint,
    false_negatives bigint"""

_QUEUE_DETAIL_COLUMNS = ("type", "category", "amount")
_QUEUE_SCHEMA = f"queue_rank int, {ROW_ID} bigint, risk_score double, {source_schema(_QUEUE_DETAIL_COLUMNS)}"


class DailyAlertsStream(StreamingJob):
    """Aggregates alert volume and confusion counts per booking day; null date parts become 0.

    Each batch upserts the running totals of the days it changed, so retries are idempotent.
    """

    name = "daily_alerts"

    def __init__(
        self, workspace: Workspace, threshold: float = REVIEW_THRESHOLD
    ) -> None:
        super().__init__(workspace)
        self._threshold = threshold
        self._days = VersionedTable(self.spark, self._path("days"), _DAILY_SCHEMA)

    def read(self) -> DataFrame:
        return self._days.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        alert_expr = is_alert(self._threshold)
        daily_totals_df = (
            stream_df.where(HAS_SCORE)
            .fillna(0, _DAY_COLUMNS)
            .groupBy(*_DAY_COLUMNS)
            .agg(
                *to_aliased_columns(
                    transactions="count(*)",
                    alerts=f"count_if({alert_expr})",
                    alerts_per_10k_transactions=ratio(
                        f"count_if({alert_expr})", "count(*)", 10_000
                    ),
                    true_positives=f"count_if({alert_expr} AND true_label = 1)",
                    false_positives=f"count_if({alert_expr} AND true_label = 0)",
                    false_negatives=f"count_if(NOT {alert_expr} AND true_label = 1)",
                )
            )
        )
        return daily_totals_df.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )

    def _upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._days.upsert(batch_df, _DAY_COLUMNS)


class AlertQueueStream(StreamingJob):
    """Overwrites the alert queue with the top N High-band scores after every batch.

    The queue is the only state needed, because an evicted row can never re-enter the top N.
    """

    name = "alert_queue"

    def __init__(
        self,
        workspace: Workspace,
        threshold: float = REVIEW_THRESHOLD,
        size: int = QUEUE_SIZE,
    ) -> None:
        super().__init__(workspace)
        self._threshold, self._size = threshold, size
        self._queue = VersionedTable(self.spark, self._path("queue"), _QUEUE_SCHEMA)

    def read(self) -> DataFrame:
        return self._queue.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        high_risk_df = stream_df.where(
            f"{HAS_SCORE} AND {queue_band(self._threshold)} = 'High'"
        )
        entries_df = high_risk_df.select(ROW_ID, "risk_score", *_QUEUE_DETAIL_COLUMNS)
        return entries_df.writeStream.foreachBatch(self._publish)

    def _publish(self, batch_df: DataFrame, _batch_id: int) -> None:
        batch_top_df = get_top_scores(batch_df, self._size, "queue_rank")
        # Deduplicate, since a batch replayed after a restart may contain rows already in the queue.
        candidates_df = (
            batch_top_df.unionByName(self.read())
            .drop("queue_rank")
            .dropDuplicates([ROW_ID])
        )
        self._queue.replace(get_top_scores(candidates_df, self._size, "queue_rank"))
