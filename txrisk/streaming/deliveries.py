"""Streaming ingestion of CSV deliveries whose lines may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txrisk.columns import DELIVERY_SCHEMA, SOURCE_COLUMNS, source_schema
from txrisk.frames import with_sql_columns
from txrisk.functions.sql import literal
from txrisk.runtime import run_concurrently, materialize
from txrisk.sources.deliveries import (
    BAD_FILE,
    IS_DATA,
    IS_HEADER,
    LINE_KEY,
    LOADED,
    FileLayouts,
    parse_lines,
    count_lines_by_file,
)
from txrisk.streaming.job import StreamingJob

_PARSED_SCHEMA = f"{DELIVERY_SCHEMA}, {source_schema()}, batch bigint, status string"
_HELD_SCHEMA = f"{DELIVERY_SCHEMA}, batch bigint, status string"
_PENDING_SCHEMA = f"{DELIVERY_SCHEMA}, batch bigint"

_HEADER, _BLANK = "header", "blank"

# Pending lines are fetched with an IN filter for up to this many files, else with a semi join.
MAX_TRACKED_FILES = 10_000


class DeliveryIngestionStream(StreamingJob):
    """Deduplicates lines, parses or quarantines each one, and reports line counts per file.

    Parsed lines go to one table, partitioned by status, and headers to another. Lines that arrive
    before their header are buffered in a partition per file, which is read only by the batch
    containing that header; until then they are counted as part of a bad file.
    """

    name = "deliveries"
    has_large_state = True

    def read(self) -> DataFrame:
        """Return line counts per file, computed from the stored lines so they stay consistent."""
        unparsed_df = self._held().unionByName(self._without_header())
        return count_lines_by_file(
            self._parsed().unionByName(unparsed_df, allowMissingColumns=True)
        )

    def loaded(self) -> DataFrame:
        """Read the successfully parsed rows as typed columns."""
        return (
            self._parsed()
            .where(f"status = '{LOADED}'")
            .select(*LINE_KEY, *SOURCE_COLUMNS)
        )

    def quarantined(self) -> DataFrame:
        """Read the quarantined lines with their raw text."""
        columns = [*LINE_KEY, "status", "line_text"]
        rejected_df = self._parsed().where(f"status <> '{LOADED}'")
        return rejected_df.select(*columns).union(
            self._without_header().select(*columns)
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.dropDuplicates(LINE_KEY).writeStream.foreachBatch(
            self._load_batch
        )

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        headers_df = self._headers().join(
            batch_df.select("file_id").distinct(), "file_id", "left_semi"
        )
        prior_lines_df = headers_df.drop("status").unionByName(
            self._waiting_for(batch_df.where(IS_HEADER))
        )
        prior_lines_df = prior_lines_df.where(f"batch < {batch_id}").select(
            *batch_df.columns
        )
        lines_df = with_sql_columns(batch_df, is_new="TRUE").unionByName(
            with_sql_columns(prior_lines_df, is_new="FALSE")
        )
        layouts = FileLayouts(
            lines_df.where(IS_HEADER).withColumnRenamed("is_new", "has_new_header")
        )
        lines_df = layouts.attach(lines_df)

        can_parse = f"{IS_DATA} AND accepted IS NOT NULL"
        parsed_df = parse_lines(
            lines_df.where(f"{can_parse} AND (is_new OR has_new_header)")
        )
        non_data_df = with_sql_columns(
            batch_df.where(f"NOT ({IS_DATA})"),
            status=f"IF({IS_HEADER}, '{_HEADER}', '{_BLANK}')",
        )
        pending_df = lines_df.where(
            f"is_new AND {IS_DATA} AND accepted IS NULL"
        ).select(*batch_df.columns)
        write_tasks = [
            partial(self._append, "parsed", parsed_df, batch_id, partition_by="status"),
            partial(self._append, "held", non_data_df, batch_id, partition_by="status"),
            partial(
                self._append, "waiting", pending_df, batch_id, partition_by="file_id"
            ),
        ]
        run_concurrently(batch_df.sparkSession, write_tasks)

    def _parsed(self) -> DataFrame:
        return self._read_appended("parsed", _PARSED_SCHEMA)

    def _held(self) -> DataFrame:
        return self._read_appended("held", _HELD_SCHEMA)

    def _headers(self) -> DataFrame:
        return self._held().where(f"status = '{_HEADER}'")

    def _waiting(self) -> DataFrame:
        return self._read_appended("waiting", _PENDING_SCHEMA)

    def _waiting_for(self, headers_df: DataFrame) -> DataFrame:
        file_ids = [
            row.file_id
            for row in headers_df.select("file_id").take(MAX_TRACKED_FILES + 1)
        ]
        if len(file_ids) > MAX_TRACKED_FILES:
            return self._waiting().join(headers_df, "file_id", "left_semi")
        return self._waiting().where(
            f"file_id IN ({', '.join(map(literal, file_ids)) or 'NULL'})"
        )

    def _without_header(self) -> DataFrame:
        headerless_df = self._waiting().join(self._headers(), "file_id", "left_anti")
        return with_sql_columns(headerless_df, status=f"'{BAD_FILE}'")
