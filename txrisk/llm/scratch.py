"""Materialization of intermediate tables in the scratch directory shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from txrisk.runtime import new_scratch_path


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet and read it back.

    Like a checkpoint, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives Spark accurate size statistics.
    """
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, purpose))


@contextmanager
def materialize_temporarily(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block, then delete its directory."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    materialized_df = _write_and_read(frame, path)
    try:
        yield materialized_df
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path, mode="errorifexists", compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
