"""Command-line interface with one subcommand per scheduled or ad hoc task."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from blotter.catalog import QUERIES
from blotter.operators.forecasting import DEFAULT_HORIZON, DEFAULT_ORDER
from blotter.operators.sarima import SarimaOrder
from blotter.plans.etl import exports, extract, merges, samples, transform
from blotter.plans.forecasts import outlook
from blotter.runs import ReportWindow, add_months, as_date
from blotter.schema import RESPONSE_SCHEMA, UPDATE_SCHEMA
from blotter.scratch import tidied_up
from blotter.session import build_session
from blotter.sources import csv_files, paged, tables
from blotter.sources.database import DatabaseStaging
from blotter.sources.warehouse import ConnectorWarehouse
from blotter.streaming import ingest, monitors
from blotter.workspace import Workspace

JobMetrics = Mapping[str, Any]
Arguments = argparse.Namespace

# Stream name -> (job function, table that defines the schema of its input files).
_STREAMING_JOBS = {
    "reports": (ingest.ingest_reports, "weekly_updates"),
    "feed": (ingest.ingest_feed, "feed_replies"),
    "weekly-counts": (monitors.count_weeks, "staged_reports"),
    "case-status": (monitors.follow_cases, "weekly_updates"),
    "releases": (monitors.watch_releases, "weekly_updates"),
}
_MERGED_TABLES = (merges.CurrentReports, merges.VersionHistory, merges.MonthlyCounts)


class _Job(NamedTuple):
    run: Callable[[Workspace, Arguments], JobMetrics]
    arguments: Mapping[str, Mapping[str, Any]]


def _run_setup(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Create the staging table if it does not exist, and optionally append rows to it."""
    staging = _get_database_staging(workspace, args) or workspace.staging
    staging.create()
    if not args.append:
        return {"appended_rows": 0}
    append_df = workspace.spark.read.parquet(args.append)
    staging.append(append_df)
    return {"appended_rows": append_df.count()}


def _run_fetch(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Fetch a run's date window from the web service and store the responses."""
    service = paged.HttpService(args.url, dict(args.header))
    return extract.fetch_run(service, workspace, args.run_date, args.batch_size).figures


def _run_stage(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Append valid extracts to the staging table, skipping those already staged."""
    responses_df = _read_feed_responses(workspace, args)
    database = _get_database_staging(workspace, args)
    return extract.stage_extracts(responses_df, workspace, database).figures


def _run_monthly(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Stage, clean, export and publish one run, or all runs in the responses if no date is given."""
    responses_df = _read_feed_responses(workspace, args)
    database = _get_database_staging(workspace, args)
    if args.run_date:
        return extract.run_month(
            responses_df, workspace, args.run_date, database
        ).figures
    return extract.run_months(responses_df, workspace, database).figures


def _run_direct_load(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Clean one run's feed pages and load them directly into the warehouse."""
    responses_df = _read_feed_responses(workspace, args)
    return extract.publish_from_feed(
        responses_df, workspace, args.execution_time
    ).figures


def _run_transform(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Clean the staged rows in a run's date window and write them as that run's CSV output."""
    staging = _get_database_staging(workspace, args) or workspace.staging
    staged_df = staging.read(ReportWindow.of_run(args.run_date))
    return transform.transform_window(staged_df, workspace, args.run_date).figures


def _run_publish(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Overwrite the warehouse incidents table with the CSV output of one run."""
    return transform.publish_run(workspace, args.run_date).figures


def _run_backfill(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Backfill the cleaned output for every monthly run in a date range."""
    first_run = args.first_run
    last_run = args.last_run
    staged_df = workspace.staging.read(
        ReportWindow(add_months(first_run, -1), last_run)
    )
    return transform.backfill(
        staged_df, workspace, first_run, last_run, args.only_missing
    ).figures


def _run_snapshot(workspace: Workspace, _args: Arguments) -> JobMetrics:
    """Apply the analysts' cleaning rules to all staged rows, then save and publish the snapshot."""
    return transform.publish_snapshot(workspace.staging.read(), workspace).figures


def _run_load_csv(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Overwrite the warehouse raw reports table with a directory of CSV exports."""
    return exports.load_exports(_read_csv_lines(workspace, args), workspace).figures


def _run_clean_csv(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Clean a directory of CSV exports, write the result as CSV and publish it."""
    return exports.clean_exports(_read_csv_lines(workspace, args), workspace).figures


def _run_report_pack(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Build the snapshot and the frequency reports from a directory of CSV exports."""
    return exports.build_report_pack(
        _read_csv_lines(workspace, args), workspace
    ).figures


def _run_sample(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Sample any CSV file with a header, add random IDs, save the result and show ten rows."""
    return samples.sample_csv(
        args.path, workspace, args.fraction, args.infer_types
    ).figures


def _run_head(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Export the earliest staged rows as a small CSV extract."""
    return samples.export_head_csv(
        workspace.staging.read(), workspace, args.rows
    ).figures


def _run_merge(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Merge weekly updates into the current reports, version history and monthly counts tables."""
    updates_df = workspace.spark.read.schema(UPDATE_SCHEMA).parquet(args.path)
    for table in (table_cls(workspace) for table_cls in _MERGED_TABLES):
        table.start_from(workspace.staging.read())
        table.merge(updates_df)
    return {"released_rows": updates_df.count()}


def _run_forecast(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Publish a forecast of the citywide rate, or of counts grouped by the given columns."""
    staged_df = workspace.staging.read()
    model_params = {"order": args.order, "horizon": args.horizon}
    if args.by:
        return outlook.forecast_counts(
            staged_df, workspace, args.by, **model_params
        ).figures
    result = outlook.forecast_city_rate(
        staged_df, workspace, population=args.population, **model_params
    )
    return result.figures


def _run_stream(workspace: Workspace, args: Arguments) -> JobMetrics:
    """Run a streaming job over the files added to a directory since its last run."""
    job, table = _STREAMING_JOBS[args.name]
    stream_df = tables.stream_files(
        workspace.spark, args.path, table, args.format, args.batch_files
    )
    return {"rows": job(stream_df, workspace, args.every).count()}


def _list_superseded(workspace: Workspace, _args: Arguments) -> JobMetrics:
    """List directories superseded by later writes, so a retention policy can expire them."""
    stores = [workspace, *(table_cls(workspace) for table_cls in _MERGED_TABLES)]
    return {
        "folders": sorted(
            directory for store in stores for directory in store.superseded()
        )
    }


def _get_database_staging(
    workspace: Workspace, args: Arguments
) -> DatabaseStaging | None:
    return DatabaseStaging(workspace.spark, args.database) if args.database else None


def _read_feed_responses(workspace: Workspace, args: Arguments) -> DataFrame:
    if args.replies:
        return workspace.spark.read.schema(RESPONSE_SCHEMA).parquet(args.replies)
    return workspace.feed_replies().read()


def _read_csv_lines(workspace: Workspace, args: Arguments) -> DataFrame:
    return csv_files.read_data_lines(workspace.spark, args.path)


def _parse_order(text: str) -> SarimaOrder:
    return SarimaOrder(*map(int, text.split(",")))


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_DATE_ARG = {"type": as_date}
_SETTINGS_ARG = {
    "type": _parse_setting,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_REPLIES_OPTION = {
    "--replies": {
        "help": "Parquet table of feed replies (default: those fetched so far)"
    }
}
_DATABASE_OPTION = {"--database": {"help": "JDBC URL of a database that holds staging"}}
_JOBS = {
    "setup": _Job(
        _run_setup,
        {"--append": {"help": "Parquet table of staged rows"}, **_DATABASE_OPTION},
    ),
    "fetch": _Job(
        _run_fetch,
        {
            "run_date": _DATE_ARG,
            "--url": {"required": True},
            "--header": {"help": "an HTTP header to send", **_SETTINGS_ARG},
            "--batch-size": {"type": int, "default": paged.DEFAULT_BATCH_SIZE},
        },
    ),
    "stage": _Job(_run_stage, {**_REPLIES_OPTION, **_DATABASE_OPTION}),
    "monthly": _Job(
        _run_monthly,
        {
            "run_date": {**_DATE_ARG, "nargs": "?"},
            **_REPLIES_OPTION,
            **_DATABASE_OPTION,
        },
    ),
    "direct": _Job(_run_direct_load, {"execution_time": _DATE_ARG, **_REPLIES_OPTION}),
    "transform": _Job(_run_transform, {"run_date": _DATE_ARG, **_DATABASE_OPTION}),
    "publish": _Job(_run_publish, {"run_date": _DATE_ARG}),
    "backfill": _Job(
        _run_backfill,
        {
            "first_run": _DATE_ARG,
            "last_run": _DATE_ARG,
            "--only-missing": {"action": "store_true"},
        },
    ),
    "snapshot": _Job(_run_snapshot, {}),
    "load-csv": _Job(_run_load_csv, {"path": {}}),
    "clean-csv": _Job(_run_clean_csv, {"path": {}}),
    "report-pack": _Job(_run_report_pack, {"path": {}}),
    "sample": _Job(
        _run_sample,
        {
            "path": {},
            "--fraction": {"type": float, "default": samples.SAMPLE_FRACTION},
            "--infer-types": {"action": "store_true"},
        },
    ),
    "head": _Job(_run_head, {"--rows": {"type": int, "default": samples.HEAD_ROWS}}),
    "merge": _Job(_run_merge, {"path": {"help": "Parquet table of released rows"}}),
    "forecast": _Job(
        _run_forecast,
        {
            "--by": {"nargs": "+", "metavar": "COLUMN"},
            "--order": {
                "type": _parse_order,
                "default": DEFAULT_ORDER,
                "metavar": "p,d,q,P,D,Q,s",
            },
            "--horizon": {"type": int, "default": DEFAULT_HORIZON},
            "--population": {"type": int, "default": outlook.CITY_POPULATION},
        },
    ),
    "stream": _Job(
        _run_stream,
        {
            "name": {"choices": _STREAMING_JOBS},
            "path": {},
            "--format": {"default": "parquet"},
            "--batch-files": {
                "type": int,
                "help": "most files to take in one micro-batch",
            },
            "--every": {
                "help": 'keep running, with a batch at this interval, such as "5 minutes"'
            },
        },
    ),
    "superseded": _Job(_list_superseded, {}),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: as submitted, or local)"
    )
    parser.add_argument("--conf", help="a Spark setting", **_SETTINGS_ARG)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a data folder or a workspace."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )

    for name, job in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.run.__doc__, description=job.run.__doc__
        )
        for argument, options in job.arguments.items():
            job_parser.add_argument(argument, **options)
        job_parser.add_argument(
            "--workspace", required=True, help="folder that holds the tables"
        )
        job_parser.add_argument(
            "--connector", help="Spark format of an outside warehouse"
        )
        job_parser.add_argument(
            "--option", help="an option of that connector", **_SETTINGS_ARG
        )
    return parser


def _run_query(spark: SparkSession, args: Arguments) -> None:
    logging.basicConfig()
    logging.getLogger("blotter").setLevel(logging.INFO)
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _run_job(spark: SparkSession, args: Arguments) -> None:
    external_warehouse = ConnectorWarehouse(spark, args.connector, dict(args.option))
    workspace = Workspace(
        spark, args.workspace, warehouse=external_warehouse if args.connector else None
    )
    print(json.dumps(_JOBS[args.command].run(workspace, args), indent=2, default=str))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Jobs print their metrics as JSON."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(query)}" for name, query in QUERIES.items()
            )
        )
        return
    spark = build_session(args.master, dict(args.conf))
    handler = _run_query if args.command == "query" else _run_job
    with tidied_up(spark):
        handler(spark, args)
