"""A versioned Parquet table with snapshot isolation for concurrent readers."""

import uuid
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import ROW_ID
from txrisk.frames import collect_bounded, with_sql_columns, create_local_df
from txrisk.runtime import materialize
from txrisk.sources import storage

MAX_PARTITIONS = 100_000

# IDs increase in arrival order, so a batch touches few range partitions regardless of table size.
IDS_PER_PARTITION = 2**22
ID_RANGE_PARTITION_EXPR = f"{ROW_ID} div {IDS_PER_PARTITION}"

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class VersionedTable:
    """A partitioned copy-on-write table whose updates rewrite only the affected partitions.

    Each update writes to a new folder, then atomically commits a manifest that maps each partition
    to its current folder. Readers see a consistent snapshot, and a failed write leaves the table
    unchanged. Superseded folders are retained for in-flight readers. Concurrent writers are not
    supported.

    ``partition`` is an integer SQL expression whose value must be non-null and stable on update.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str | None = None

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""

        def is_uncommitted(version: int) -> bool:
            return not storage.exists(self.spark, self._version_path(version))

        # Versions are contiguous; exponential search avoids listing them all in long-lived streams.
        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the given partitions."""
        partition_paths = [
            f"{self.path}/{folder}"
            for partition, folder in self._folders(self.version()).items()
            if partitions is None or int(partition) in partitions
        ]
        if not partition_paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        if self.partition is None:
            return {0}
        partitions_df = df.selectExpr(self.partition).distinct()
        return set(
            collect_bounded(partitions_df, MAX_PARTITIONS, "partitions")[0].to_pylist()
        )

    def replace(self, df: DataFrame, whole_table: bool = False) -> None:
        """Overwrite the partitions present in ``df``, or all data if ``whole_table`` is set."""
        version = self.version()
        base_manifest = {} if whole_table else self._folders(version)
        manifest = base_manifest | self._write(df, f"data/{uuid.uuid4().hex}")
        storage.write_json_atomic(self.spark, self._version_path(version + 1), manifest)

    def upsert(self, df: DataFrame, keys: list[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same non-null ``keys``."""
        df = materialize(df)
        existing_df = self.read(self.partitions_of(df))
        self.replace(existing_df.join(df, keys, "left_anti").unionByName(df))

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        output_path = f"{self.path}/{folder}"
        if self.partition is None:
            df.write.parquet(output_path)
            return {"0": folder}
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = with_sql_columns(
            df, **{_PARTITION_COLUMN: self.partition}
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(output_path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in storage.list_names(self.spark, output_path)
        }

    def _folders(self, version: int) -> dict[str, str]:
        return (
            storage.read_json(self.spark, self._version_path(version))
            if version
            else {}
        )

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}.json"
