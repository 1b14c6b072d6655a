"""Profiling and audit queries that run against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import sketches
from blotter.plans.quality import profiles, source_audits, staging_audits
from blotter.schema import SOURCE_COLUMNS
from blotter.sources.tables import read_export_data_lines, feed_replies, staged_reports
from blotter.workspace import Workspace


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staging table's shape before and after deduplication."""
    return profiles.audit_duplicates(staged_reports(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null percentage before and after applying the ETL cleaning rules."""
    return profiles.profile_nulls(staged_reports(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for numeric and date columns."""
    return profiles.describe_incidents(staged_reports(spark, data_dir))


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each coded column, before decoding."""
    return profiles.count_raw_codes(staged_reports(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct values in each cleaned column."""
    return profiles.count_distinct_cleaned_values(staged_reports(spark, data_dir))


def cleaning_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, count the incidents that the ETL and analysis rules clean differently."""
    return profiles.compare_cleaning_rules(staged_reports(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw offence, weapon and premises description to its cleaned labels."""
    return profiles.map_raw_labels(staged_reports(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap approximate distinct count for each source column."""
    return sketches.estimate_distinct_counts(
        staged_reports(spark, data_dir).select(*SOURCE_COLUMNS)
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of victim age and reporting delay for each offence code."""
    return profiles.estimate_quartiles(staged_reports(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for addresses that account for at least 0.1% of incidents with a location."""
    return profiles.find_frequent_addresses(staged_reports(spark, data_dir))


def incident_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with values that cleaning would set to null, skip or leave undecoded."""
    return staging_audits.validate_staged_rows(staged_reports(spark, data_dir))


def report_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report numbers with multiple staged versions and show how the versions differ."""
    return staging_audits.find_version_conflicts(staged_reports(spark, data_dir))


def code_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the code-to-label mappings in the reports and flag codes with multiple labels."""
    return staging_audits.audit_code_labels(staged_reports(spark, data_dir))


def source_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and pages in the window of every possible run date, for sizing extracts."""
    return staging_audits.compute_window_sizes(staged_reports(spark, data_dir))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly run's row counts before and after deduplication, and its daily rate."""
    return staging_audits.summarise_runs(staged_reports(spark, data_dir))


def drop_empty_columns(
    spark: SparkSession, data_dir: str, run_date: date | str = "2023-12-01"
) -> DataFrame:
    """Write one run's window without its empty columns, and list empty columns per monthly run."""
    staged = staged_reports(spark, data_dir)
    staging_audits.write_window_without_empty_columns(
        staged, Workspace.fresh(spark), run_date
    )
    return staging_audits.find_empty_columns_by_run(staged)


def extract_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each extract's pages contain the record count reported by the feed."""
    return source_audits.check_extract_completeness(feed_replies(spark, data_dir))


def feed_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields, cast failures and over-length strings in the feed, per run."""
    return source_audits.validate_feed_fields(feed_replies(spark, data_dir))


def feed_staging_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records that match, differ from or are missing in staging, per report date."""
    return source_audits.reconcile_with_staging(
        feed_replies(spark, data_dir), staged_reports(spark, data_dir)
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each CSV export, report the lines a load would reject and the values it would nullify."""
    return source_audits.audit_export_files(read_export_data_lines(spark, data_dir))


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type that schema inference would assign to each column of each CSV export."""
    return source_audits.infer_column_types(read_export_data_lines(spark, data_dir))
