"""Small-file I/O and folder listing via the Hadoop FileSystem API that Spark itself uses."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from txrisk.errors import MissingInputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}.")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to a path that does not exist yet."""
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of an optionally compressed UTF-8 file without reading the rest."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    hadoop_compress = spark._jvm.org.apache.hadoop.io.compress
    codec = hadoop_compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    ).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        decompressed_stream = (
            stream if codec is None else codec.createInputStream(stream)
        )
        line = java_io.BufferedReader(
            java_io.InputStreamReader(decompressed_stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()
    return (line or "").removeprefix("\ufeff")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document atomically by renaming a temp file; ``path`` must not exist yet."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, document)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has already published {path}.")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
