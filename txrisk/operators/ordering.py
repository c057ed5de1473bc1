"""Compute running totals and row numbers without a single-partition window.

A plain window would send all of a model's scores, or an entire class, to one task. Here the rows
are range-partitioned into chunks of similar size. Each chunk is summed independently, and only
the per-chunk totals are combined across chunks.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from txrisk.frames import with_sql_columns
from txrisk.functions.sql import to_aliased_columns, over, quote_identifier
from txrisk.runtime import materialize, get_parallelism

CHUNK_COLUMN = "_chunk"
CHUNKS_PER_TASK = 4
ROWS_PER_CHUNK = 1_000_000
MAX_CHUNKS = 50_000
SAMPLES_PER_CHUNK = 100

_GROUP_COLUMN = "_group"


def add_running_totals(
    chunked_df: DataFrame,
    order_by: str,
    value_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals per group, in ascending order of ``CHUNK_COLUMN``, then ``order_by``.

    For each value column X, add ``running_X`` (cumulative sum including the current row),
    ``total_X`` (group total) and ``next_X`` (value in the next row). ``order_by`` must be unique
    within a group. Null group keys form their own group.
    """
    group_keys = [_GROUP_COLUMN] if by else []
    if by:
        chunked_df = with_sql_columns(
            chunked_df,
            **{_GROUP_COLUMN: f"struct({', '.join(map(quote_identifier, by))})"},
        )
    chunk_keys = [CHUNK_COLUMN, *group_keys]

    def expand_templates(**templates: str) -> dict[str, str]:
        return {
            f"{prefix}_{name}": template.replace("<X>", name)
            for prefix, template in templates.items()
            for name in value_columns
        }

    def cumulative_window(partition_by: Sequence[str], order_by: str) -> str:
        return over(partition_by, f"{order_by} ROWS UNBOUNDED PRECEDING")

    cross_chunk_exprs = expand_templates(
        offset=f"sum(sum_<X>) {cumulative_window(group_keys, CHUNK_COLUMN)} - sum_<X>",
        after=f"lead(first_<X>) {over(group_keys, CHUNK_COLUMN)}",
    )
    chunk_totals_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(
            *to_aliased_columns(
                **expand_templates(sum="sum(<X>)", first=f"min_by(<X>, {order_by})")
            )
        )
        .select(
            *chunk_keys,
            *to_aliased_columns(
                **cross_chunk_exprs,
                **expand_templates(total=f"sum(sum_<X>) {over(group_keys)}"),
            ),
        )
    )
    within_chunk_exprs = expand_templates(
        running=f"sum(<X>) {cumulative_window(chunk_keys, order_by)}",
        next=f"lead(<X>) {over(chunk_keys, order_by)}",
    )
    combined_exprs = expand_templates(
        running="running_<X> + offset_<X>", next="coalesce(next_<X>, after_<X>)"
    )
    joined_df = with_sql_columns(chunked_df, **within_chunk_exprs).join(
        chunk_totals_df, chunk_keys
    )
    return with_sql_columns(joined_df, **combined_exprs).drop(
        *chunk_keys, *cross_chunk_exprs
    )


def compute_chunk_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return boundaries that split a numeric column into similar-sized chunks, even under skew.

    They are estimated from a sample proportional to the chunk count, because ``approxQuantile``
    would merge a large sketch from every input partition in a single task.
    """
    row_count = df.count()
    chunk_count = _choose_chunk_count(df, row_count)
    sample_size = SAMPLES_PER_CHUNK * chunk_count
    sample_df = df.select(column).sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    values = np.sort(sample_df.toArrow()[column].to_numpy())
    step = max(len(values) // chunk_count, 1)
    return np.unique(values[step::step]).tolist()


def assign_descending_chunks(
    df: DataFrame, column: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``CHUNK_COLUMN``, with chunk IDs that increase as ``column`` decreases."""
    splits = [float("-inf"), *(boundaries or [0.0]), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=CHUNK_COLUMN
    ).transform(df)
    # A non-nullable join key lets both sides of the later join reuse one shuffle.
    return with_sql_columns(
        bucketed_df, **{CHUNK_COLUMN: f"coalesce(-int({CHUNK_COLUMN}), 0)"}
    )


def add_random_positions(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based ``position`` per group, ordered by a unique, uniform bigint ``key``."""
    low_bits = 64 - _choose_chunk_count(df).bit_length()
    chunked_df = with_sql_columns(
        df, _key=key, _one="1", **{CHUNK_COLUMN: f"shiftright({key}, {low_bits})"}
    )
    numbered_df = with_sql_columns(
        add_running_totals(chunked_df, "_key", ["_one"], by),
        position="running__one - 1",
    )
    return numbered_df.select(*df.columns, "position")


def add_sorted_positions(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a zero-based ``position`` in ascending order of expressions that form a unique key.

    The chunks are Spark's range partitions over the full key, so rows that tie on the first
    expression are also distributed across chunks.
    """
    keyed_df = with_sql_columns(df, _key=f"struct({', '.join(order_by)})", _one="1")
    chunked_df = materialize(
        with_sql_columns(
            keyed_df.repartitionByRange("_key"),
            **{CHUNK_COLUMN: "spark_partition_id()"},
        )
    )
    numbered_df = with_sql_columns(
        add_running_totals(chunked_df, "_key", ["_one"]), position="running__one - 1"
    )
    return numbered_df.select(*df.columns, "position")


def _choose_chunk_count(df: DataFrame, row_count: int = 0) -> int:
    """Return enough chunks to saturate the cluster and, given ``row_count``, keep each small."""
    min_chunks = CHUNKS_PER_TASK * get_parallelism(df.sparkSession)
    return min(max(min_chunks, row_count // ROWS_PER_CHUNK), MAX_CHUNKS)
