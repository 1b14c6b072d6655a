"""Entry points that run each batch job on the tables in a data directory, in a new workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.operators import profiling, sampling
from blotter.plans.etl import exports, merges, samples, transform
from blotter.runs import ReportWindow
from blotter.sources import csv_files
from blotter.sources.tables import (
    read_export_data_lines,
    feed_replies,
    staged_reports,
    weekly_updates,
)
from blotter.workspace import Workspace


def clean_incidents_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all staged incidents with the ETL rules."""
    return transform.clean_staging(
        staged_reports(spark, data_dir), Workspace.fresh(spark)
    ).rows


def clean_incidents_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all staged incidents with the analysis rules and return the published snapshot."""
    return transform.publish_snapshot(
        staged_reports(spark, data_dir), Workspace.fresh(spark)
    ).rows


def transform_window_to_csv(
    spark: SparkSession, data_dir: str, run_date: date | str = "2023-12-01"
) -> DataFrame:
    """Clean the staged reports in one run's date window and write them as that run's CSV output."""
    staged_df = staged_reports(spark, data_dir)
    return transform.transform_window(staged_df, Workspace.fresh(spark), run_date).rows


def publish_run_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two runs' CSV outputs, newest first, and return the warehouse's incidents table."""
    workspace = Workspace.fresh(spark)
    run_dates = ["2023-11-01", "2023-12-01"]
    for run_date in run_dates:
        transform.transform_window(staged_reports(spark, data_dir), workspace, run_date)
    transform.publish_run(workspace, run_dates[1])
    return transform.publish_run(workspace, run_dates[0]).rows


def backfill_windows(
    spark: SparkSession,
    data_dir: str,
    first_run: date | str = "2020-02-01",
    last_run: date | str = "2024-01-01",
) -> DataFrame:
    """Backfill every monthly run in a date range and return the stored history."""
    staged_df = staged_reports(spark, data_dir)
    return transform.backfill(
        staged_df, Workspace.fresh(spark), first_run, last_run
    ).rows


def init_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a staging table, rerun the creation, and return its schema profile."""
    staging = Workspace.fresh(spark).staging
    staging.create()
    staging.append(staged_reports(spark, data_dir))
    staging.create()
    return profiling.profile_schema(staging.read())


def load_csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and return the warehouse's raw reports table."""
    return exports.load_exports(
        read_export_data_lines(spark, data_dir), Workspace.fresh(spark)
    ).rows


def csv_clean_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV exports with the ETL rules, write them out and return the published rows."""
    return exports.clean_exports(
        read_export_data_lines(spark, data_dir), Workspace.fresh(spark)
    ).rows


def analysis_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all frequency reports from the CSV exports in one run."""
    lines_df = read_export_data_lines(spark, data_dir)
    return exports.build_report_pack(lines_df, Workspace.fresh(spark)).rows


def sample_and_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of the export lines as string columns, each with a random ID."""
    lines_df = read_export_data_lines(spark, data_dir).filter(col("line_text") != "")
    return samples.tag_sample(
        csv_files.parse_text_fields(lines_df), Workspace.fresh(spark)
    ).rows


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of reports, with all staged duplicates and versions."""
    staged_df = staged_reports(spark, data_dir).drop("_c0")
    return sampling.keyed_sample(
        staged_df, "dr_no", samples.SAMPLE_FRACTION, samples.SAMPLE_SEED
    )


def head_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 10,000 staged rows to CSV and return the written rows."""
    return samples.export_head_csv(
        staged_reports(spark, data_dir), Workspace.fresh(spark)
    ).rows


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident a sequential surrogate key, ordered by report date."""
    return transform.assign_surrogate_ids(staged_reports(spark, data_dir))


def latest_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly releases into the staged reports and return each one's latest version."""
    current_reports = merges.CurrentReports(Workspace.fresh(spark))
    current_reports.start_from(staged_reports(spark, data_dir))
    current_reports.merge(weekly_updates(spark, data_dir))
    return current_reports.read()


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the weekly releases into the staged reports and return the full version history."""
    history = merges.VersionHistory(Workspace.fresh(spark))
    history.start_from(staged_reports(spark, data_dir))
    history.merge(weekly_updates(spark, data_dir))
    return history.read()


def monthly_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per area and month after merging in the weekly releases."""
    counts = merges.MonthlyCounts(Workspace.fresh(spark))
    counts.start_from(staged_reports(spark, data_dir))
    counts.merge(weekly_updates(spark, data_dir))
    return counts.read()
