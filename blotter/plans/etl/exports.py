"""Jobs that ingest CSV exports.

Each job takes CSV data lines, read either from a directory (`csv_files.read_data_lines`) or from
the archive table (`csv_files.get_archived_data_lines`).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from blotter.operators.cleaning import ETL_RULES
from blotter.operators.columns import display_name, rename_columns
from blotter.operators.profiling import value_counts
from blotter.operators.ranking import rank_labels
from blotter.plans.etl.transform import ObservedCleaning, publish_snapshot
from blotter.sources import csv_files
from blotter.sources.warehouse import publish
from blotter.workspace import INCIDENTS_TABLE, RAW_REPORTS_TABLE, JobResult, Workspace

# Maps the column counted by each frequency report to its top-N limit (None keeps all labels).
FREQUENCY_REPORTS = {
    "age_group": None,
    "victim_gender": None,
    "victim_descent": None,
    "case_status": None,
    "area_name": 10,
    "crime_description": 10,
    "weapon_description": 10,
    "crime_location": 200,
}


def load_exports(lines: DataFrame, workspace: Workspace) -> JobResult:
    """Overwrite the warehouse's raw reports table with the parsed lines, keeping duplicates."""
    reports_df, malformed_count = _quarantine_malformed_lines(lines, workspace)
    loaded_df = workspace.warehouse.replace(RAW_REPORTS_TABLE, reports_df)
    location = workspace.warehouse.location(RAW_REPORTS_TABLE)
    return workspace.finish(
        "load_exports", loaded_df, broken_lines=malformed_count, table=location
    )


def clean_exports(lines: DataFrame, workspace: Workspace) -> JobResult:
    """Clean the exports with the ETL rules, write them as CSV and publish the output."""
    reports_df, malformed_count = _quarantine_malformed_lines(lines, workspace)
    cleaning = ObservedCleaning(reports_df, ETL_RULES, with_nulls=True)
    written_df = workspace.csv("cleaned_exports").replace(
        rename_columns(cleaning.rows, display_name)
    )
    published_df = publish(
        workspace.warehouse, INCIDENTS_TABLE, written_df.toDF(*cleaning.rows.columns)
    )
    location = workspace.warehouse.location(INCIDENTS_TABLE)
    return workspace.finish(
        "clean_exports",
        published_df,
        broken_lines=malformed_count,
        table=location,
        **cleaning.figures()
    )


def build_report_pack(lines: DataFrame, workspace: Workspace) -> JobResult:
    """Snapshot and publish the exports with the analysis rules, then write the frequency reports.

    All reports are computed in a single scan of the snapshot and committed together, each to its
    own ``report=<column>`` Parquet partition.
    """
    reports_df, malformed_count = _quarantine_malformed_lines(lines, workspace)
    snapshot = publish_snapshot(reports_df, workspace)
    output_table = workspace.table("frequency_reports", partition_by=("report",))
    written_df = output_table.replace(frequency_reports(snapshot.rows))
    return workspace.finish(
        "build_report_pack",
        written_df,
        broken_lines=malformed_count,
        **snapshot.figures
    )


def frequency_reports(cleaned_df: DataFrame) -> DataFrame:
    """Return the ranked label counts for all `FREQUENCY_REPORTS` in one DataFrame."""
    counts_df = value_counts(cleaned_df.select(*FREQUENCY_REPORTS)).toDF(
        "report", "label", "incidents"
    )
    limit = coalesce(
        *(when(col("report") == r, n) for r, n in FREQUENCY_REPORTS.items())
    )
    return (
        rank_labels(counts_df, "label", per=("report",))
        .filter(limit.isNull() | (col("rank_no") <= limit))
        .select("report", "label", "rank_no", "incidents")
    )


def _quarantine_malformed_lines(
    lines: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Quarantine malformed lines and return the parsed valid reports and the malformed count."""
    malformed_df = workspace.set_aside(
        "broken_lines", lines.filter(~csv_files.is_well_formed())
    )
    return csv_files.parse_typed_reports(lines), malformed_df.count()
