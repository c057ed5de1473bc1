"""Reader for transaction CSV files with per-file headers.

All files are read in a single scan, regardless of column order. Fields are read by position as
strings, then mapped to columns using each file's header.
"""

import csv
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from txrisk.columns import AUDITED_COLUMNS, ROW_ID, SOURCE_TYPES
from txrisk.errors import SchemaError
from txrisk.frames import collect_bounded, with_sql_columns, create_local_df, union_all
from txrisk.functions.missing import null_if_nan
from txrisk.functions.sql import literal, to_aliased_columns, over
from txrisk.runtime import run_concurrently, materialize
from txrisk.sources import storage

# Each file split is a path and a few numbers, so this limit caps the broadcast at about 50 MB.
MAX_BROADCAST_SPLITS = 200_000
MAX_FILES = 2_000_000
MAX_RECORDS_PER_FILE = 2**38
CONCURRENT_HEADER_READS = 32

_FILE_SPLIT_KEY = ["file_no", "split_start"]
_PROVENANCE_EXPRS = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS split_start",
    "monotonically_increasing_id() AS serial",
)


class CsvFiles:
    """Reader for the CSV file at ``path``, or for all files under that directory.

    Files are numbered from 0 in path order, unless ``file_id`` is given to derive an ID from the
    path. Disabling ``multi_line`` lets Spark read a large file in parallel splits, but fields must
    then not contain line breaks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        multi_line: bool = True,
        file_id: Callable[[str], int] | None = None,
    ) -> None:
        storage.require_path(spark, path, "the CSV input")
        self._spark = spark
        self._root = path
        self._multi_line = multi_line
        paths_df = self._reader().load(path, "binaryFile").select("_metadata.file_path")
        self._paths = sorted(
            collect_bounded(paths_df, MAX_FILES, "CSV files")[0].to_pylist(),
            key=file_id,
        )
        file_rows = (
            (file_no, file_id(file_path) if file_id else file_no, file_path)
            for file_no, file_path in enumerate(self._paths)
        )
        self._files = create_local_df(
            spark, file_rows, "file_no bigint, file_id bigint, path string"
        )

    def names(self) -> DataFrame:
        """Return each file's ``file_id`` and ``path``."""
        return self._files.drop("file_no")

    def lines(self) -> DataFrame:
        """Return the raw lines in the delivery schema: ``file_id``, ``line_no``, ``line_text``."""
        text_df = (
            self._reader()
            .text(self._root)
            .selectExpr(*_PROVENANCE_EXPRS, "value AS line_text")
        )
        numbered_df = self._numbered(
            self._per_file(text_df, self._files, "path").drop("path", "file_id")
        )
        return numbered_df.selectExpr("file_id", "position AS line_no", "line_text")

    def transactions(
        self, columns: Sequence[str] = AUDITED_COLUMNS, limit: int | None = None
    ) -> DataFrame:
        """Return :meth:`records` as a raw transactions table, keyed only by ``row_id``."""
        return self.records(columns, limit).drop("file_id", "record_no")

    def records(
        self, columns: Sequence[str] = AUDITED_COLUMNS, limit: int | None = None
    ) -> DataFrame:
        """Return ``row_id``, ``file_id``, ``record_no`` (1-based) and the typed ``columns``.

        Only ``columns`` are required, and the default excludes the large metadata field. A file
        missing any of them raises ``SchemaError`` immediately. Empty fields and NaN become null.
        A record with an unparseable number or an extra field raises an error when it is read.
        ``row_id`` increases in file and record order; for a single file it is the 0-based record
        index. If ``limit`` is set, only the first ``limit`` records are read.
        """
        layouts_df, used_positions = self._layouts(columns)
        # Add one unused column so that the parser skips its per-record field count check.
        schema = ", ".join(
            f"_{position} string"
            for position in range(max(map(max, used_positions)) + 2)
        )
        read_whole_files = self._multi_line or limit is not None
        fields_df = self._reader().csv(
            self._root, schema, header=True, escape='"', multiLine=read_whole_files
        )

        def parse_fields(df: DataFrame) -> DataFrame:
            return _cast_fields(
                self._per_file(
                    df.selectExpr(*_PROVENANCE_EXPRS, "*"), layouts_df, "path"
                ),
                columns,
                used_positions,
            )

        parsed_dfs = [
            (
                parse_fields(fields_df)
                if limit is None
                else parse_fields(fields_df).limit(0)
            )
        ]
        remaining = limit or 0
        for path in self._paths:
            if remaining <= 0:
                break
            parsed_dfs.append(
                materialize(
                    parse_fields(
                        fields_df.where(f"_metadata.file_path = {literal(path)}")
                    ).limit(remaining)
                )
            )
            remaining -= parsed_dfs[-1].count()

        row_id_expr = f"file_no * {literal(MAX_RECORDS_PER_FILE)} + position"
        error_message_expr = (
            "format_string('File %d has a malformed record %d.', file_id, position + 1)"
        )
        # Wrap the check in explode() so that it still runs when row_id is pruned downstream.
        validated_id_expr = f"explode(IF(malformed, raise_error({error_message_expr}), array({row_id_expr})))"
        return self._numbered(union_all(parsed_dfs)).selectExpr(
            f"{validated_id_expr} AS {ROW_ID}",
            "file_id",
            "position + 1 AS record_no",
            *columns,
        )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.option("recursiveFileLookup", True)

    def _layouts(self, columns: Sequence[str]) -> tuple[DataFrame, list[set[int]]]:
        """Return each file's ``positions`` array and the distinct values at each array index.

        ``positions`` holds the header index of each of ``columns``, followed by the first index
        past the end of the header, which is used to detect extra fields.
        """
        if unknown_columns := [name for name in columns if name not in SOURCE_TYPES]:
            raise SchemaError(f"Not source columns: {', '.join(unknown_columns)}.")
        read_actions = (
            partial(storage.first_line, self._spark, unquote(path))
            for path in self._paths
        )
        header_lines = run_concurrently(
            self._spark, read_actions, CONCURRENT_HEADER_READS
        )
        layouts = []
        for file_no, (path, line) in enumerate(
            zip(self._paths, header_lines, strict=True)
        ):
            header = next(csv.reader([line]), [])
            if missing_columns := [name for name in columns if name not in header]:
                raise SchemaError(
                    f"Columns missing from {path}: {', '.join(missing_columns)}."
                )
            layouts.append((file_no, path, [*map(header.index, columns), len(header)]))
        used_positions = [
            {layout[2][index] for layout in layouts} or {0}
            for index in range(len(columns) + 1)
        ]
        schema = "file_no bigint, path string, positions array<int>"
        return create_local_df(self._spark, layouts, schema), used_positions

    def _per_file(self, df: DataFrame, files_df: DataFrame, join_key: str) -> DataFrame:
        return df.join(
            (
                F.broadcast(files_df)
                if len(self._paths) <= MAX_BROADCAST_SPLITS
                else files_df
            ),
            join_key,
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Add ``file_id`` and each row's 0-based ``position`` within its file.

        The position is the row's index in its file split plus the row count of all earlier splits.
        The input is checkpointed first because a second scan could split the files differently.
        """
        df = materialize(df)
        split_sizes_df = df.groupBy(*_FILE_SPLIT_KEY).agg(
            *to_aliased_columns(size="count(*)", first="min(serial)")
        )
        offset_expr = f"sum(size) {over(['file_no'], 'split_start')} - size - first"
        offsets_df = materialize(
            self._per_file(
                split_sizes_df.select(
                    *_FILE_SPLIT_KEY, *to_aliased_columns(shift=offset_expr)
                ),
                self._files.drop("path"),
                "file_no",
            )
        )
        if offsets_df.count() <= MAX_BROADCAST_SPLITS:
            offsets_df = F.broadcast(offsets_df)
        return with_sql_columns(
            df.join(offsets_df, _FILE_SPLIT_KEY), position="serial + shift"
        )


def _cast_fields(
    fields_df: DataFrame, columns: Sequence[str], used_positions: list[set[int]]
) -> DataFrame:
    """Select each column by its per-file position, cast it and flag ``malformed`` records."""

    def build_field_expr(index: int) -> str:
        when_clauses = " ".join(
            f"WHEN {position} THEN _{position}"
            for position in sorted(used_positions[index])
        )
        return f"nullif(CASE positions[{index}] {when_clauses} END, '')"

    strings_df = with_sql_columns(
        fields_df,
        **{
            name: build_field_expr(index)
            for index, name in enumerate([*columns, "surplus"])
        },
    )
    cast_exprs = {}
    error_conditions = ["surplus IS NOT NULL"]
    for name in columns:
        if (data_type := SOURCE_TYPES[name]) != "string":
            double_expr = f"try_cast({name} AS double)"
            integer_expr = f"IF({double_expr} = rint({double_expr}), try_cast({double_expr} AS {data_type}), NULL)"
            cast_exprs[name] = (
                null_if_nan(double_expr) if data_type == "double" else integer_expr
            )
            error_conditions.append(
                f"({cast_exprs[name]} IS NULL AND trim({name}) <> '' AND NOT isnan({double_expr}))"
            )
    typed_df = with_sql_columns(
        strings_df, **cast_exprs, malformed=" OR ".join(error_conditions)
    )
    return typed_df.select(*_FILE_SPLIT_KEY, "serial", "malformed", *columns)
