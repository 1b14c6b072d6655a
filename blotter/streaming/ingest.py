"""Streaming jobs that append previously unseen reports to the staging table."""

from pyspark.sql import DataFrame

from blotter.operators.cleaning import ETL_RULES, clean_reports
from blotter.schema import CLEANED_SCHEMA, SOURCE_COLUMNS
from blotter.sources import feed
from blotter.sources.folders import AppendOnlyTable
from blotter.streaming.batches import run_micro_batches
from blotter.workspace import Workspace


def ingest_reports(
    reports: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Stage a stream's new reports, clean and append them to the cleaned table, and return that table.

    The cleaned table is updated incrementally from these staging commits. If the job stops between
    the two writes, the next batch detects the unprocessed commit and backfills its cleaned rows.
    """
    staging = workspace.staging
    cleaned_table = AppendOnlyTable(
        workspace.spark, workspace.path("cleaned_loads"), CLEANED_SCHEMA
    )

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        staging.append_new(batch_df)
        pending = cleaned_table.unfollowed(staging.commits_of_new_rows())
        if pending:
            cleaned_table.append(
                clean_reports(staging.read_commits(pending), ETL_RULES),
                pending[-1].follower_label(),
            )

    staging.create()
    run_micro_batches(
        reports.select(*SOURCE_COLUMNS),
        workspace,
        "ingest_reports",
        process_batch,
        every,
    )
    return cleaned_table.read()


def ingest_feed(
    replies: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Stage new records from feed pages as they arrive, and return the staging table.

    A failed response is quarantined; the other pages of its extract are still ingested.
    """

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        workspace.set_aside("failed_replies", feed.failed_replies(batch_df))
        workspace.staging.append_new(feed.page_records(batch_df))

    workspace.staging.create()
    run_micro_batches(replies, workspace, "ingest_feed", process_batch, every)
    return workspace.staging.read()
