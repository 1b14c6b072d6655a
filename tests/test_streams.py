"""Check that streaming results are independent of input order, batching and restarts."""

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.sources.tables import (
    staged_reports,
    stream_files,
    stream_table,
    weekly_updates,
)
from blotter.streaming import ingest, monitors, queries
from blotter.workspace import Workspace
from tests.comparison import SQL_BY_QUERY, assert_same_table, run_sql
from tests.factories import write_parquet_file
from tests.stops import run_with_crash_at_write

STREAMS = {
    "incremental_ingest": (ingest.ingest_reports, "weekly_updates"),
    "stream_feed_to_staging": (ingest.ingest_feed, "feed_replies"),
    "stream_weekly_area_counts": (monitors.count_weeks, "staged_reports"),
    "stream_case_status": (monitors.follow_cases, "weekly_updates"),
    "stream_release_monitor": (monitors.watch_releases, "weekly_updates"),
}


class FileStreamSource:
    """A stream's input table, randomly ordered and split into files that are written on demand."""

    def __init__(self, spark, name, data_dir, landing_dir, files):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = landing_dir
        self.job, self.table = STREAMS[name]
        self.expected = run_sql(SQL_BY_QUERY[name], data_dir)
        rows = pq.read_table(f"{data_dir}/{self.table}.parquet").to_pylist()
        random.Random(9).shuffle(rows)
        self._waiting = enumerate(
            rows[file_index::files] for file_index in range(files)
        )

    def land(self, files):
        for file_index, rows in itertools.islice(self._waiting, files):
            write_parquet_file(self.folder / f"{file_index}.parquet", self.table, rows)

    def new_workspace(self):
        has_archive = self.job is ingest.ingest_reports
        archive_df = staged_reports(self.spark, self.data_dir) if has_archive else None
        return Workspace.fresh(self.spark, archive_df)

    def run(self, workspace, files_per_batch=1):
        stream_df = stream_files(
            self.spark, str(self.folder), self.table, "parquet", files_per_batch
        )
        return self.job(stream_df, workspace).select(self.expected.schema.names)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_from_checkpoint(spark, name, odd_data, tmp_path):
    source = FileStreamSource(spark, name, odd_data, tmp_path, files=3)
    workspace = source.new_workspace()
    for num_files in (1, 2, 0):
        source.land(num_files)
        result_df = source.run(workspace)
    assert_same_table(result_df, source.expected)
    ids_df = workspace.staging.read().select("id")
    assert ids_df.count() == ids_df.distinct().count()


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent_after_crash_at_any_write(
    spark, name, odd_data, tmp_path
):
    for write_index in itertools.count():
        source = FileStreamSource(
            spark, name, odd_data, tmp_path / str(write_index), files=2
        )
        workspace = source.new_workspace()
        source.land(1)
        source.run(workspace)
        source.land(1)
        if not run_with_crash_at_write(
            lambda: source.run(workspace), write_index, after_commit=True
        ):
            break
        assert_same_table(source.run(workspace), source.expected)
    assert write_index >= 2


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != "stream_release_monitor"]
)
def test_checkpoint_loss_does_not_create_duplicates(spark, name, odd_data, tmp_path):
    """The release monitor is excluded because it counts reprocessed files as deliveries by design."""
    source = FileStreamSource(spark, name, odd_data, tmp_path, files=2)
    workspace = source.new_workspace()
    source.land(1)
    source.run(workspace)
    Path(workspace.path("progress")).rename(workspace.path("earlier_progress"))
    source.land(1)
    assert_same_table(source.run(workspace, files_per_batch=2), source.expected)


def test_ingest_skips_rows_already_staged_by_bulk_load(spark, odd_data, workspace):
    workspace.staging.create()
    workspace.staging.append(staged_reports(spark, odd_data))
    cleaned_df = ingest.ingest_reports(
        stream_table(spark, odd_data, "weekly_updates"), workspace
    )
    assert_same_table(cleaned_df, run_sql(SQL_BY_QUERY["incremental_ingest"], odd_data))


def test_failed_replies_are_quarantined_exactly_once(spark, odd_data, tmp_path):
    source = FileStreamSource(
        spark, "stream_feed_to_staging", odd_data, tmp_path, files=1
    )
    workspace = source.new_workspace()
    workspace.staging.create()
    source.land(1)
    assert run_with_crash_at_write(lambda: source.run(workspace), 1)
    assert_same_table(source.run(workspace), source.expected)
    failed_reply_counts = run_sql(SQL_BY_QUERY["extract_completeness_audit"], odd_data)[
        "failed_replies"
    ]
    assert workspace.rejects("failed_replies").read().count() == sum(
        failed_reply_counts.to_pylist()
    )


def test_streams_table_stored_as_multi_file_directory(spark, odd_data, tmp_path):
    updates_df = weekly_updates(spark, odd_data).repartition(3)
    updates_df.write.parquet(f"{tmp_path}/weekly_updates.parquet")
    expected = run_sql(SQL_BY_QUERY["stream_release_monitor"], odd_data)
    assert_same_table(queries.stream_release_monitor(spark, str(tmp_path)), expected)
