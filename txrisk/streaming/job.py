"""Common infrastructure for streaming jobs: sources, checkpoints and triggers."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txrisk.frames import require_columns, create_local_df
from txrisk.runtime import new_scratch_path
from txrisk.sources import storage
from txrisk.sources.workspace import Workspace

REPLAY_BATCHES = 3

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_session_conf_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream with an explicit schema."""
    storage.require_path(spark, folder, "the folder to watch")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``num_batches`` batches, e.g. for a backfill.

    A file cannot span batches, so a table with too few files is first copied into smaller files.
    """
    storage.require_path(spark, path, "the table to replay")
    df = spark.read.parquet(path)
    columns = StructType.fromDDL(schema).names
    require_columns(df, columns, "the table to replay")
    if len(df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / num_batches)
        df.select(*columns).write.option("maxRecordsPerFile", rows_per_file).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark, path, schema, max(round(len(df.inputFiles()) / num_batches), 1)
    )


class StreamingJob(ABC):
    """Base class for streaming queries with a checkpoint and output under ``streams/<name>/``."""

    name: str
    # Set when state grows with the data, to keep it in RocksDB instead of on the executor heap.
    has_large_state = False

    def __init__(self, workspace: Workspace) -> None:
        self.spark = workspace.spark
        self._workspace = workspace

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", self._path("progress")
        )
        with _apply_default_conf(
            self.spark, _ROCKSDB_STATE_STORE_CONF if self.has_large_state else {}
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the output."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _path(self, *parts: str) -> str:
        return self._workspace.path("streams", self.name, *parts)

    def _append(
        self,
        table_name: str,
        df: DataFrame,
        batch_id: int,
        partition_by: str | None = None,
    ) -> None:
        """Write each batch to its own partition, overwriting it so that retries are idempotent."""
        batch_path = self._path(table_name, f"batch={batch_id}")
        df.write.parquet(batch_path, mode="overwrite", partitionBy=partition_by)

    def _read_appended(self, table_name: str, schema: str) -> DataFrame:
        if not storage.exists(self.spark, self._path(table_name)):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self._path(table_name))


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session; a query copies them on start."""
    with _session_conf_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
