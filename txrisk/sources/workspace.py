"""The output folder of a pipeline run."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txrisk.runtime import run_concurrently, new_scratch_path
from txrisk.sources import storage, tables

Report = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Workspace:
    """Shared storage where jobs write their outputs and read those of upstream jobs.

    ``tables/`` holds intermediate tables, ``reports/`` CSV reports, ``records/`` small JSON
    documents and ``models/`` fitted models. Writing to an existing name overwrites its previous
    contents.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Return an empty scratch workspace in the cluster's shared storage."""
        return cls(spark, new_scratch_path(spark, purpose))

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join((self.root.rstrip("/"), *parts))

    @property
    def table_folder(self) -> str:
        """The folder for intermediate tables passed between pipeline steps."""
        return self.path("tables")

    @property
    def report_folder(self) -> str:
        """The folder for CSV reports."""
        return self.path("reports")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and read it back."""
        tables.write_table(df, self.table_folder, name, tables.PARQUET, partition_by)
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        """Read a table, raising ``MissingInputError`` if it does not exist."""
        return tables.read_table(self.spark, self.table_folder, name)

    def write_report(
        self, name: str, report: Report, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a report as CSV with a header and read it back."""
        df = report if isinstance(report, DataFrame) else report()
        tables.write_table(df, self.report_folder, name, tables.CSV, partition_by)
        return self.read_report(name)

    def write_reports(self, **reports: Report) -> dict[str, DataFrame]:
        """Write several reports concurrently and read them back.

        Pass a callable if building a report triggers Spark jobs, so those run concurrently too.
        """
        write_tasks = (
            partial(self.write_report, name, report) for name, report in reports.items()
        )
        return dict(
            zip(reports, run_concurrently(self.spark, write_tasks), strict=True)
        )

    def read_report(self, name: str) -> DataFrame:
        """Read a report, raising ``MissingInputError`` if it does not exist."""
        return tables.read_table(
            self.spark, self.report_folder, name, keep_empty_text=True
        )

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON record."""
        storage.write_json(self.spark, self.path("records", f"{name}.json"), record)

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a JSON record, raising ``MissingInputError`` if it does not exist."""
        path = self.path("records", f"{name}.json")
        storage.require_path(self.spark, path, f"the record '{name}'")
        return storage.read_json(self.spark, path)
