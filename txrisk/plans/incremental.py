"""Incrementally merge raw batches into the cleaned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.columns import CLEANED_SCHEMA, ROW_ID, SOURCE_COLUMNS
from txrisk.frames import with_sql_columns, require_columns
from txrisk.functions.sql import to_aliased_columns
from txrisk.operators.cleaning import DEDUP_KEY, select_model_inputs
from txrisk.runtime import materialize
from txrisk.sources.versioned import ID_RANGE_PARTITION_EXPR, VersionedTable
from txrisk.sources.workspace import Workspace


class CleanedTable:
    """Deduplicated transactions, with ``copies`` counting the raw rows that each row represents.

    The table is range-partitioned by ``row_id``. A merge rewrites only the partitions containing
    new rows or their existing duplicates, which it finds by filtering on the batch's booking dates.
    Duplicates are soft-deleted: they stay in storage with ``copies = 0`` and are hidden from reads.
    This lets a merge detect redelivered rows regardless of batch boundaries.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.stored = VersionedTable(
            workspace.spark,
            workspace.path("cleaned_incrementally"),
            f"{CLEANED_SCHEMA}, copies bigint",
            ID_RANGE_PARTITION_EXPR,
        )

    def read(self) -> DataFrame:
        """Read the deduplicated rows as of the last committed merge."""
        return self.stored.read().where("copies > 0")

    def merge(self, batch_df: DataFrame) -> None:
        """Insert new transactions and update ``row_id`` and ``copies`` for existing ones."""
        require_columns(batch_df, (ROW_ID, *SOURCE_COLUMNS), "the batch")
        incoming_df = select_model_inputs(batch_df)
        existing_df = self.stored.read(self.stored.partitions_of(incoming_df))
        new_df = materialize(
            incoming_df.join(existing_df, ROW_ID, "left_anti").distinct()
        )
        if new_df.isEmpty():
            return
        combined_df = materialize(self._look_alikes(new_df)).unionByName(
            with_sql_columns(new_df, copies="1L")
        )
        deduplicated_df = (
            combined_df.groupBy(*DEDUP_KEY)
            .agg(*to_aliased_columns(row_id=f"min({ROW_ID})", copies="sum(copies)"))
            .select(ROW_ID, "copies")
        )
        merged_df = combined_df.drop("copies").join(deduplicated_df, ROW_ID, "left")
        self.stored.upsert(merged_df.fillna({"copies": 0}), [ROW_ID])

    def _look_alikes(self, df: DataFrame) -> DataFrame:
        """Return the active stored rows that share a deduplication key with a row in ``df``."""
        existing_df = self.read()
        # Date filters are pushed down to Parquet. Both columns are one byte, bounding the collect.
        dates = df.select("month", "day_of_month").distinct().collect()
        for name in ("month", "day_of_month"):
            values = {date[name] for date in dates}
            in_batch = F.col(name).isin(*values - {None})
            existing_df = existing_df.where(
                in_batch | F.isnull(name) if None in values else in_batch
            )
        join_key = F.struct(*DEDUP_KEY).alias("key")
        return (
            existing_df.select("*", join_key)
            .join(df.select(join_key).distinct(), "key", "left_semi")
            .drop("key")
        )
