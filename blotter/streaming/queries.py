"""Streaming queries that each process all available input from a table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import SOURCE_COLUMNS
from blotter.sources.tables import staged_reports, stream_table
from blotter.streaming import ingest, monitors
from blotter.workspace import Workspace


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weekly releases and return the cleaned records that were not already staged."""
    workspace = Workspace.fresh(spark, archive=staged_reports(spark, data_dir))
    return ingest.ingest_reports(
        stream_table(spark, data_dir, "weekly_updates"), workspace
    )


def stream_feed_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's pages into a staging table and return the deduplicated records."""
    responses_df = stream_table(spark, data_dir, "feed_replies")
    return ingest.ingest_feed(responses_df, Workspace.fresh(spark)).select(
        *SOURCE_COLUMNS
    )


def stream_weekly_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged reports and return incident and late-report counts per area and week."""
    reports_df = stream_table(spark, data_dir, "staged_reports")
    return monitors.count_weeks(reports_df, Workspace.fresh(spark))


def stream_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all releases and return each report's first and current case status."""
    updates_df = stream_table(spark, data_dir, "weekly_updates")
    return monitors.follow_cases(updates_df, Workspace.fresh(spark))


def stream_release_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all weekly releases and return row counts and data quality metrics for each."""
    updates_df = stream_table(spark, data_dir, "weekly_updates")
    return monitors.watch_releases(updates_df, Workspace.fresh(spark))
