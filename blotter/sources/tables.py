"""Readers for a data folder's input tables, each stored as ``<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from blotter import schema
from blotter.sources.csv_files import get_archived_data_lines
from blotter.sources.staging import StagingTable

SCHEMAS = {
    "staged_reports": schema.STAGING_SCHEMA,
    "weekly_updates": schema.UPDATE_SCHEMA,
    "feed_replies": schema.RESPONSE_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "area_residents": schema.RESIDENTS_SCHEMA,
}
_BYTES_PER_BATCH = 500 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def staged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table, the input to most reports. ``data_dir`` may also be a workspace."""
    staging = StagingTable(spark, data_dir)
    return (
        staging.read()
        if staging.exists()
        else read_table(spark, data_dir, "staged_reports")
    )


def weekly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source's weekly releases."""
    return read_table(spark, data_dir, "weekly_updates")


def feed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored responses from the source API."""
    return read_table(spark, data_dir, "feed_replies")


def read_export_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the archived CSV exports, excluding headers."""
    return get_archived_data_lines(read_table(spark, data_dir, "export_lines"))


def stream_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land at ``path``, using the schema of ``table_name``.

    A backlog is split into micro-batches, by size by default, so an interruption loses at most one batch's work.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).format(file_format)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).load(path)
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).load(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream. The braces make the path a glob, which may match a single file."""
    return stream_files(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)
