"""Query plan checks for the properties that determine scalability on very large tables."""

import re

import pytest

from blotter.operators.cleaning import ANALYSIS_RULES, ETL_RULES, clean_reports
from blotter.operators.incidents import count_incidents, deduplicate_reports
from blotter.plans.etl import merges
from blotter.plans.forecasts import outlook
from blotter.plans.quality.queries import report_number_conflicts
from blotter.runs import ReportWindow
from blotter.sources.tables import (
    feed_replies,
    staged_reports,
    stream_files,
    weekly_updates,
)
from blotter.streaming import ingest, monitors
from blotter.workspace import Workspace
from tests.plans import (
    executed_plans,
    get_plan_operators,
    get_physical_plan,
    iter_file_scans,
)


@pytest.mark.parametrize("rules", [ETL_RULES, ANALYSIS_RULES])
def test_window_cleaning_uses_one_filtered_scan_and_one_shuffle(
    spark, small_data, rules
):
    window_df = staged_reports(spark, small_data).filter(
        ReportWindow.of_run("2023-12-01").holds()
    )
    cleaned_df = clean_reports(deduplicate_reports(window_df), rules)
    assert (
        get_plan_operators(cleaned_df).count("Exchange")
        == get_plan_operators(cleaned_df).count("FileScan")
        == 1
    )
    assert "GreaterThanOrEqual(date_rptd,2023-11-01)" in get_physical_plan(cleaned_df)


def test_count_incidents_shuffles_fingerprints_instead_of_full_rows(spark, small_data):
    counts_df = count_incidents(staged_reports(spark, small_data), "crime_description")
    first_shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", get_physical_plan(counts_df)
    )[-1]
    assert (
        re.sub(r"#\w+", "", first_shuffle_keys)
        == "crime_description, fingerprint_a, fingerprint_b"
    )
    assert (
        "regexp_replace" not in get_physical_plan(counts_df).rpartition("Exchange")[2]
    )


@pytest.fixture
def releases(spark, small_data, settings, as_on_a_cluster):
    """Return a large release and a small one that updates some of the same reports."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": "9999",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    updates_df = weekly_updates(spark, small_data)
    return updates_df.filter("update_id % 50 > 0"), updates_df.filter(
        "update_id % 50 < 2"
    )


def assert_stored_tables_not_shuffled(plans, path_pattern):
    """Assert that each stored table scan is joined to the batch keys before any shuffle or sort."""
    scan_ancestors = [
        ancestors
        for plan in plans
        for scan, ancestors in iter_file_scans(plan)
        if re.search(path_pattern, scan)
    ]
    assert scan_ancestors
    for ancestors in scan_ancestors:
        assert not {"Exchange", "Sort"} & set(
            ancestors[: ancestors.index("ShuffledHashJoin")]
        )


@pytest.mark.parametrize(
    "kind, folder",
    [
        (merges.CurrentReports, "current_reports/"),
        (merges.VersionHistory, "version_history/"),
        (merges.MonthlyCounts, "ledger/commit=00000001"),
    ],
)
def test_merge_does_not_shuffle_stored_tables(
    spark, kind, folder, small_data, workspace, releases, monkeypatch
):
    # With so few rows, file headers alone would push every merge over the compaction threshold.
    monkeypatch.setattr(merges.KeyedTable, "_FOLD_AT", 100)
    table = kind(workspace)
    table.start_from(staged_reports(spark, small_data))
    table.merge(releases[0])
    with executed_plans() as plans:
        table.merge(releases[1])
    assert_stored_tables_not_shuffled(plans, folder)
    assert "Exchange" not in get_plan_operators(table.read())


@pytest.mark.parametrize(
    "job, folder",
    [(ingest.ingest_reports, "fingerprints/"), (monitors.follow_cases, "case_status/")],
)
def test_incremental_batch_does_not_read_staged_rows_or_shuffle_history(
    spark, job, folder, small_data, releases, tmp_path, monkeypatch
):
    monkeypatch.setattr(merges.KeyedTable, "_FOLD_AT", 100)
    workspace = Workspace.fresh(spark, archive=staged_reports(spark, small_data))
    for release_df in releases:
        release_df.write.parquet(str(tmp_path), mode="append")
        with executed_plans() as plans:
            job(stream_files(spark, str(tmp_path), "weekly_updates"), workspace)
    assert_stored_tables_not_shuffled(plans, folder)
    for scan, _ in iter_file_scans("".join(plans)):
        assert "staged_reports" not in scan
        assert "loads/commit=00000001" not in scan or scan.endswith("struct<id:bigint>")


def test_only_conflicting_rows_reach_wide_aggregate(spark, small_data, as_on_a_cluster):
    scans = iter_file_scans(
        get_physical_plan(report_number_conflicts(spark, small_data))
    )
    (ancestors,) = [operators for scan, operators in scans if "date_occ" in scan]
    assert ancestors.index("SortMergeJoin") < ancestors.index("HashAggregate")


def test_model_fitting_is_distributed_across_all_cores(spark, small_data, settings):
    num_cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(num_cores)})
    forecasts_df = outlook.backtest(staged_reports(spark, small_data), ["area"])
    assert forecasts_df.rdd.getNumPartitions() == num_cores
