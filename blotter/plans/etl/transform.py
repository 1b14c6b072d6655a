"""Jobs that clean staged reports for a single run window, a range of runs, or the full history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, lit

from blotter.functions.times import month_start
from blotter.operators.cleaning import (
    ANALYSIS_RULES,
    ETL_RULES,
    CleaningRules,
    clean_reports,
)
from blotter.operators.columns import display_name, rename_columns
from blotter.operators.incidents import deduplicate_reports, incidents_with_first_id
from blotter.operators.ordering import with_row_number
from blotter.operators.profiling import null_percentages, date_span_and_daily_rate
from blotter.runs import ReportWindow, add_months, as_date, monthly_run_dates
from blotter.schema import CLEANED_COLUMNS, SOURCE_COLUMNS
from blotter.sources.warehouse import publish
from blotter.workspace import INCIDENTS_TABLE, JobResult, Workspace


class ObservedCleaning:
    """Deduplicate and clean reports into ``rows``, collecting run metrics as they are written."""

    def __init__(
        self, reports: DataFrame, rules: CleaningRules, with_nulls: bool = False
    ):
        self._counts = Observation()
        self._nulls = {}
        deduplicated = deduplicate_reports(reports).observe(
            self._counts,
            coalesce(F.sum("copies"), lit(0)).alias("rows_before"),
            *date_span_and_daily_rate("date_occ", count="rows_after"),
        )
        if with_nulls:
            deduplicated = self._watch_nulls(
                "null_pct_before", deduplicated, SOURCE_COLUMNS
            )
        self.rows = clean_reports(deduplicated, rules)
        if with_nulls:
            self.rows = self._watch_nulls("null_pct_after", self.rows, CLEANED_COLUMNS)

    def figures(self) -> dict:
        """Return the observed metrics, including pre- and post-deduplication counts and date range.

        Blocks until ``rows`` has been written.
        """
        return {
            **self._counts.get,
            **{name: obs.get for name, obs in self._nulls.items()},
        }

    def _watch_nulls(
        self, metric_name: str, df: DataFrame, columns: tuple[str, ...]
    ) -> DataFrame:
        self._nulls[metric_name] = Observation()
        return df.observe(self._nulls[metric_name], *null_percentages(columns))


def write_run_csv(
    workspace: Workspace, cleaned: DataFrame, run_dates: list[date]
) -> None:
    """Overwrite the given runs' CSV outputs. ``cleaned`` must have a ``run_date`` column."""
    workspace.run_csv().replace(
        rename_columns(cleaned, display_name, keep=["run_date"]), run_dates
    )


def read_run_csv(workspace: Workspace, run_dates: list[date]) -> DataFrame:
    """Read the given runs' CSV outputs with the cleaned schema plus a ``run_date`` column."""
    return workspace.run_csv().read(run_dates).toDF("run_date", *CLEANED_COLUMNS)


def transform_window(
    staged: DataFrame, workspace: Workspace, run_date: date | str
) -> JobResult:
    """Clean the reports in one run's window and overwrite that run's CSV output."""
    window = ReportWindow.of_run(run_date)
    cleaning = ObservedCleaning(staged.filter(window.holds()), ETL_RULES)
    write_run_csv(
        workspace, cleaning.rows.withColumn("run_date", lit(window.end)), [window.end]
    )
    written = read_run_csv(workspace, [window.end]).drop("run_date")
    output_path = workspace.run_csv().folders()[window.end]
    return workspace.finish(
        "transform_window", written, output=output_path, **cleaning.figures()
    )


def publish_run(workspace: Workspace, run_date: date | str) -> JobResult:
    """Overwrite the warehouse incidents table with one run's CSV. Empty strings become null."""
    run_date = as_date(run_date)
    if run_date not in workspace.run_csv().folders():
        raise FileNotFoundError(f"The run of {run_date} has no finished CSV output")
    published = publish(
        workspace.warehouse,
        INCIDENTS_TABLE,
        read_run_csv(workspace, [run_date]).drop("run_date").replace("", None),
    )
    table_location = workspace.warehouse.location(INCIDENTS_TABLE)
    return workspace.finish(
        "publish_run", published, run_date=run_date, table=table_location
    )


def backfill(
    staged: DataFrame,
    workspace: Workspace,
    first_run: date | str,
    last_run: date | str,
    only_missing: bool = False,
) -> JobResult:
    """Write one cleaned partition per monthly run in a range, in a single pass over staging.

    Each backfilled run covers exactly the previous calendar month, so no incident appears in two
    partitions. Partitions outside the range are preserved; with ``only_missing``, so are existing
    partitions inside it. Returns the full history.
    """
    history = workspace.history()
    existing_runs = history.folders() if only_missing else {}
    run_dates = [
        day
        for day in monthly_run_dates(first_run, last_run)
        if day not in existing_runs
    ]
    if run_dates:
        window = ReportWindow(
            add_months(run_dates[0], -1), run_dates[-1] - timedelta(days=1)
        )
        run_date = F.add_months(month_start("date_rptd"), 1)
        reports = deduplicate_reports(
            staged.filter(window.holds() & run_date.isin(run_dates))
        )
        cleaned = clean_reports(
            reports.withColumn("run_date", run_date), ETL_RULES, keep=("run_date",)
        )
        history.replace(cleaned, run_dates)
    return workspace.finish("backfill", history.read(), runs_written=len(run_dates))


def clean_staging(staged: DataFrame, workspace: Workspace) -> JobResult:
    """Clean all staged reports with the ETL rules and overwrite the ``cleaned_staging`` table."""
    cleaning = ObservedCleaning(staged, ETL_RULES)
    cleaned = workspace.table("cleaned_staging").replace(cleaning.rows)
    return workspace.finish("clean_staging", cleaned, **cleaning.figures())


def publish_snapshot(reports: DataFrame, workspace: Workspace) -> JobResult:
    """Clean reports with the analysis rules, write the typed ``snapshot`` table, and publish it."""
    cleaning = ObservedCleaning(reports, ANALYSIS_RULES)
    snapshot = workspace.table("snapshot").replace(cleaning.rows)
    published = publish(workspace.warehouse, INCIDENTS_TABLE, snapshot)
    table_location = workspace.warehouse.location(INCIDENTS_TABLE)
    return workspace.finish(
        "publish_snapshot", published, table=table_location, **cleaning.figures()
    )


def assign_surrogate_ids(staged: DataFrame) -> DataFrame:
    """Assign each incident a consecutive ``row_id``, ordered by report date then staging order."""
    reports = incidents_with_first_id(staged, "dr_no", "date_rptd")
    numbered = with_row_number(
        reports, "row_id", [asc_nulls_last("date_rptd"), "first_id"]
    )
    return numbered.select("first_id", "row_id", "dr_no", "date_rptd")
