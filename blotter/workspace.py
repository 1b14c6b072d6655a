"""The storage layout for a deployment's tables, and the result type returned by jobs."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from blotter.filesystem import FileSystem
from blotter.operators.columns import display_name
from blotter.schema import (
    CLEANED_SCHEMA,
    DATE,
    RESPONSE_SCHEMA,
    make_schema,
    concat_schemas,
)
from blotter.scratch import materialize, new_scratch_path
from blotter.sources.csv_files import CSV
from blotter.sources.folders import (
    AppendOnlyTable,
    FileFormat,
    OverwriteTable,
    RunPartitionedTable,
)
from blotter.sources.staging import StagingTable
from blotter.sources.warehouse import FolderWarehouse, Warehouse

# Warehouse table names.
INCIDENTS_TABLE = "incidents"
RAW_REPORTS_TABLE = "raw_reports"

# By default Parquet checks row group size every 100 rows, too rarely for multi-megabyte rows.
_LARGE_ROW_PARQUET = FileFormat(
    "parquet", write_options={"parquet.page.size.row.check.min": "1"}
)

_log = logging.getLogger("blotter")


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and run metrics."""

    rows: DataFrame
    figures: Mapping[str, Any]


class Workspace:
    """Defines every table that the jobs write, all under ``root`` on shared cluster storage.

    ``archive`` holds rows staged before this workspace existed. ``warehouse`` defaults to a
    directory inside the workspace.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: DataFrame | None = None,
        warehouse: Warehouse | None = None,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.staging = StagingTable(spark, self.root, archive)
        self.warehouse = warehouse or FolderWarehouse(spark, self.path("warehouse"))

    @classmethod
    def fresh(
        cls, spark: SparkSession, archive: DataFrame | None = None
    ) -> "Workspace":
        """Create an empty workspace in the session's shared scratch directory."""
        root = new_scratch_path(spark, "workspace")
        _log.info("Tables are written to %s", root)
        return cls(spark, root, archive)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: tuple[str, ...] = ()) -> OverwriteTable:
        """Return a typed output table that each run overwrites, such as a snapshot or a report."""
        return OverwriteTable(
            self.spark, self.path(f"tables/{name}"), partition_by=partition_by
        )

    def csv(self, name: str) -> OverwriteTable:
        """Return a CSV output with a header row that each run overwrites."""
        return OverwriteTable(self.spark, self.path(f"csv/{name}"), file_format=CSV)

    def run_csv(self) -> RunPartitionedTable:
        """Return the cleaned CSV output of scheduled runs, with display names as headers."""
        display_columns = {
            display_name(field.name): field.dataType for field in CLEANED_SCHEMA
        }
        return RunPartitionedTable(
            self.spark,
            self.path("csv/runs"),
            make_schema(run_date=DATE, **display_columns),
            CSV,
        )

    def history(self) -> RunPartitionedTable:
        """Return the cleaned Parquet output of backfills, partitioned by run."""
        schema = concat_schemas(make_schema(run_date=DATE), CLEANED_SCHEMA)
        return RunPartitionedTable(self.spark, self.path("history"), schema)

    def feed_replies(self) -> AppendOnlyTable:
        """Return the table of raw responses fetched from the source API."""
        return AppendOnlyTable(
            self.spark,
            self.path("feed_replies"),
            RESPONSE_SCHEMA,
            file_format=_LARGE_ROW_PARQUET,
        )

    def rejects(self, reject_type: str) -> AppendOnlyTable:
        """Return the quarantine table that holds one type of rejected input for manual review."""
        return AppendOnlyTable(self.spark, self.path(f"rejects/{reject_type}"))

    def set_aside(self, reject_type: str, rows: DataFrame) -> DataFrame:
        """Quarantine ``rows``, skipping those already stored. Return all input rows, materialized."""
        table = AppendOnlyTable(self.spark, self.rejects(reject_type).path, rows.schema)
        if not table.commits():
            return table.read([table.append(rows)])
        rows = materialize(rows)
        row_hash = xxhash64(*rows.columns).alias("_digest")
        hash_matches_df = (
            table.read()
            .select("*", row_hash)
            .join(rows.select(row_hash), "_digest", "left_semi")
        )
        new_rows_df = materialize(rows.exceptAll(hash_matches_df.select(rows.columns)))
        if not new_rows_df.isEmpty():
            table.append(new_rows_df)
        return rows

    def superseded(self) -> list[str]:
        """List the directories of overwritten tables and outputs, for the storage retention policy."""
        fs = FileSystem(self.spark, self.root)
        commits = fs.glob(self.path("{warehouse,tables,csv}/*/commit=*-replace"))
        table_paths = {commit.rpartition("/")[0] for commit in commits}
        tables = [
            self.run_csv(),
            self.history(),
            *(OverwriteTable(self.spark, p) for p in table_paths),
        ]
        return [directory for table in tables for directory in table.superseded()]

    def finish(self, job: str, rows: DataFrame, **metrics: Any) -> JobResult:
        """Log a job's metrics, write them to ``figures/<job>/<time>.json`` and return the result."""
        metrics_json = json.dumps(metrics, default=str)
        now = datetime.now(UTC)
        _log.info("%s finished: %s", job, metrics_json)
        metrics_path = self.path(f"figures/{job}/{now:%Y%m%dT%H%M%S.%f}Z.json")
        FileSystem(self.spark, metrics_path).write_text(metrics_path, metrics_json)
        return JobResult(rows, metrics)
