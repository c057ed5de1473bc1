"""Streaming job tests covering restarts between micro-batches and replay of the last batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CSV_HEADER,
    NAN,
    collect_column,
    csv_line,
    scored_transactions,
    transactions,
)
from tests.comparison import assert_matches_sql
from txrisk.columns import DELIVERY_SCHEMA, LABEL, RAW_SCHEMA, SCORED_SCHEMA
from txrisk.frames import create_local_df
from txrisk.queries.inputs import frozen_model, raw_transactions
from txrisk.queries.sql import load_sql
from txrisk.queries.streams import stream_clean_transactions
from txrisk.streaming.deliveries import DeliveryIngestionStream
from txrisk.streaming.job import replay_table, read_parquet_stream
from txrisk.streaming.scores import AlertQueueStream, DailyAlertsStream
from txrisk.streaming.transactions import AlertStream, CleaningStream


@pytest.fixture
def deliver(spark, tmp_path, workspace):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batch(job, schema, df, simulate_crash=False):
        batch_id = len(list(landing_dir.iterdir()))
        pq.write_table(df.toArrow(), landing_dir / f"{batch_id}.parquet")
        result_df = job.catch_up(read_parquet_stream(spark, str(landing_dir), schema))
        if simulate_crash:
            # Delete the commit file to force a replay, as if the job crashed right after writing.
            for commit_file in Path(workspace.root).glob(
                f"streams/*/progress/commits/*{batch_id}*"
            ):
                commit_file.unlink()
        return result_df

    return run_batch


def test_replay_table_streams_all_rows_in_multiple_batches(spark, tiny_data, workspace):
    stream_df = replay_table(
        spark, f"{tiny_data}/scored_transactions.parquet", SCORED_SCHEMA
    )
    query = DailyAlertsStream(workspace).start(stream_df)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        160,
        160,
        160,
    ]


def test_streaming_cleaning_matches_batch_cleaning(spark, odd_data):
    expected_sql = f"SELECT * EXCLUDE (row_id) FROM ({load_sql('cleaned_rows')})"
    cleaned_df = stream_clean_transactions(spark, odd_data)
    assert_matches_sql(cleaned_df.drop("row_id"), odd_data, expected_sql)


def test_cleaning_deduplicates_across_restarts(spark, workspace, deliver):
    amounts = [1.0, 1.0, NAN, 0.0, 1.0, None, -0.0, 2.0]
    raw_df = transactions(
        spark, *({"amount": amount} for amount in amounts), {LABEL: None}
    )
    deliver(
        CleaningStream(workspace),
        RAW_SCHEMA,
        raw_df.where("row_id < 4"),
        simulate_crash=True,
    )
    cleaned_df = deliver(
        CleaningStream(workspace), RAW_SCHEMA, raw_df.where("row_id >= 4")
    )
    assert collect_column(cleaned_df, "row_id") == [0, 2, 3, 7]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_alerts_are_written_exactly_once(spark, tiny_data, workspace, deliver):
    raw_df = raw_transactions(spark, tiny_data)
    model = frozen_model(spark, tiny_data)
    deliver(
        AlertStream(workspace, model),
        RAW_SCHEMA,
        raw_df.where("hour < 12"),
        simulate_crash=True,
    )
    remaining_df = raw_df.where("hour >= 12 OR hour IS NULL")
    alerts_df = deliver(AlertStream(workspace, model), RAW_SCHEMA, remaining_df)
    assert_matches_sql(alerts_df, tiny_data, load_sql("deployed_alerts"))


def test_late_scores_are_aggregated_by_event_date(spark, workspace, deliver):
    early_df = scored_transactions(
        spark, {"risk_score": 0.99, "true_label": 1}, {"month": 9}
    )
    late_df = scored_transactions(
        spark, {"true_label": 1}, {"month": None}, {"risk_score": NAN}
    )
    deliver(DailyAlertsStream(workspace), SCORED_SCHEMA, early_df, simulate_crash=True)
    assert sorted(
        deliver(DailyAlertsStream(workspace), SCORED_SCHEMA, late_df).collect()
    ) == [
        (0, 1, 1, 0, 0.0, 0, 0, 0),
        (5, 1, 2, 1, 5000.0, 1, 0, 1),
        (9, 1, 1, 0, 0.0, 0, 0, 0),
    ]


def test_alert_queue_breaks_ties_by_row_id_across_batches(spark, workspace, deliver):
    def make_batch(*pairs):
        return scored_transactions(
            spark, *({"row_id": row_id, "risk_score": score} for row_id, score in pairs)
        )

    job = AlertQueueStream(workspace, threshold=0.5, size=3)
    first_df = deliver(
        job,
        SCORED_SCHEMA,
        make_batch((7, 0.9), (8, 0.6), (9, 0.5)),
        simulate_crash=True,
    )
    assert collect_column(first_df, "row_id", "queue_rank") == [7, 8]
    second_df = deliver(job, SCORED_SCHEMA, make_batch((2, 0.6), (1, 0.6), (3, NAN)))
    assert collect_column(second_df, "row_id", "queue_rank") == [7, 1, 2]


def test_lines_are_buffered_until_header_arrives(spark, workspace, deliver):
    # Synthetic lines, one of them deliberately truncated.
    positive_line = csv_line(**{LABEL: 1})
    batches = [
        [
            (1, 1, positive_line),
            (1, 2, "cut,off"),
            (2, 1, csv_line()),
            (3, 0, CSV_HEADER),
            (4, 1, ""),
        ],
        [(1, 0, CSV_HEADER), (1, 1, positive_line)],
        [(1, 0, CSV_HEADER), (1, 3, csv_line())],
    ]
    job = DeliveryIngestionStream(workspace)
    for batch_id, lines in enumerate(batches):
        lines_df = create_local_df(spark, lines, DELIVERY_SCHEMA)
        counts_df = deliver(
            job, DELIVERY_SCHEMA, lines_df, simulate_crash=batch_id == 1
        )
    assert sorted(counts_df.collect()) == [
        (1, 2, 1, 0, 1),
        (2, 0, 0, 1, 0),
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]
    assert collect_column(job.loaded(), LABEL, "line_no") == [1, 0]
    assert sorted(job.quarantined().collect()) == [
        (1, 2, "bad_line", "cut,off"),
        (2, 1, "bad_file", csv_line()),
    ]


def test_buffered_line_is_not_reread_after_parsing(spark, workspace, tmp_path):
    landing_dir = tmp_path / "landing"
    job = DeliveryIngestionStream(workspace)
    landing_dir.mkdir()

    def ingest_batch(batch_id, *lines):
        pq.write_table(
            create_local_df(spark, lines, DELIVERY_SCHEMA).toArrow(),
            landing_dir / f"{batch_id}.parquet",
        )
        job.start(
            read_parquet_stream(spark, str(landing_dir), DELIVERY_SCHEMA)
        ).awaitTermination()

    ingest_batch(0, (1, 1, csv_line()), (2, 1, csv_line()))
    ingest_batch(1, (1, 0, CSV_HEADER))
    # Corrupt the first file's buffered line so that any further read of it fails.
    (buffer_file,) = Path(workspace.root).glob(
        "streams/*/waiting/*/file_id=1/*.parquet"
    )
    buffer_file.write_text("unreadable")
    ingest_batch(2, (1, 2, csv_line()), (2, 0, CSV_HEADER))
    assert sorted(row[:2] for row in job.loaded().collect()) == [(1, 1), (1, 2), (2, 1)]
