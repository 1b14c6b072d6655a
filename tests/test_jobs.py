"""Batch job outputs and metrics, including behaviour on reruns and crash recovery."""

import itertools
from datetime import date
from pathlib import Path

import pytest

from blotter.plans.etl import exports, merges, queries, samples, sql, transform
from blotter.plans.quality import staging_audits
from blotter.plans.reports import periods
from blotter.sources import csv_files
from blotter.sources.tables import read_table, staged_reports, weekly_updates
from blotter.workspace import Workspace
from tests import factories
from tests.comparison import assert_same_table, run_sql, values
from tests.factories import report, make_staged_df, update
from tests.stops import run_with_crash_at_write

OCTOBER, NOVEMBER, DECEMBER = (date(2023, month, 1) for month in (10, 11, 12))


def header(output_dir: str) -> str:
    return (
        next(Path(output_dir.removeprefix("file:")).glob("*.csv"))
        .read_text()
        .splitlines()[0]
    )


@pytest.fixture
def replies(spark):
    """Three synthetic extracts: the first is truncated, and the others overlap on a boundary day."""
    october_report = report("1", date_rptd=OCTOBER)
    boundary_report = report("2", date_rptd=NOVEMBER)
    rows = [
        *factories.make_extract_rows(
            1, "2023-10-01", [[report("lost", date_rptd=OCTOBER)], "cut off"]
        ),
        *factories.make_extract_rows(
            2, "2023-11-01", [[october_report, boundary_report], [boundary_report]]
        ),
        *factories.make_extract_rows(
            3, "2023-12-01", [[{**boundary_report, "vict_age": 31}, report("3")]]
        ),
    ]
    return factories.make_df(spark, "feed_replies", rows)


def assert_monthly_outputs(workspace):
    assert values(workspace.run_csv().read(), "run_date", "Dr No", "Victim Age") == [
        (NOVEMBER, "1", 30),
        (NOVEMBER, "2", 30),
        (DECEMBER, "2", 30),
        (DECEMBER, "2", 31),
        (DECEMBER, "3", 30),
    ]
    assert values(workspace.warehouse.read("incidents"), "Dr_No") == ["2", "2", "3"]
    assert values(workspace.staging.read(), "id", "dr_no") == list(
        enumerate("1223", start=1)
    )


def test_publish_requires_committed_output_and_is_atomic(spark, workspace):
    staged_df = make_staged_df(spark, [report("1", area_name="")])
    transform.transform_window(staged_df, workspace, DECEMBER)
    transform.transform_window(staged_df, workspace, NOVEMBER)
    assert run_with_crash_at_write(
        lambda: transform.transform_window(staged_df, workspace, OCTOBER), 0
    )
    transform.publish_run(workspace, DECEMBER)
    with pytest.raises(FileNotFoundError, match="2023-10-01"):
        transform.publish_run(workspace, OCTOBER)
    assert run_with_crash_at_write(
        lambda: transform.publish_run(workspace, NOVEMBER), 0
    )
    assert values(workspace.warehouse.read("incidents"), "Dr_No", "Area_Name") == [
        ("1", None)
    ]
    assert transform.publish_run(workspace, NOVEMBER).rows.isEmpty()
    assert workspace.run_csv().read().count() == 1


def test_transform_reports_metrics_and_rerun_overwrites_output(spark, workspace):
    reports = [report(str(n), date_occ=f"2023-11-0{n % 3 + 1}") for n in range(5)]
    staged_df = make_staged_df(
        spark, [*reports, reports[0], report(date_rptd="2023-10-31")]
    )
    metrics = dict(transform.transform_window(staged_df, workspace, DECEMBER).figures)
    output_dir = metrics.pop("output")
    assert metrics == {
        "rows_before": 6,
        "rows_after": 5,
        "first_date": date(2023, 11, 1),
        "last_date": date(2023, 11, 3),
        "span_days": 2,
        "per_day": 2,
    }
    assert output_dir.endswith("run_date=2023-12-01")
    assert header(output_dir).startswith(
        "Dr No,Date Reported,"
    ) and ",Part 1-2," in header(output_dir)

    for predicate, expected_count in [("id = 1", 1), ("id < 0", 0)]:
        rerun = transform.transform_window(
            staged_df.filter(predicate), workspace, DECEMBER
        )
        assert (rerun.figures["rows_after"], rerun.figures["per_day"]) == (
            expected_count,
            None,
        )
        assert workspace.run_csv().read().count() == expected_count


def test_backfill_overwrites_runs_or_writes_only_missing_runs(spark, workspace):
    report_dates = ["2023-09-01", "2023-10-01", "2023-11-30"]
    old_df, new_df = (
        make_staged_df(spark, [report(n, date_rptd=d) for d in report_dates])
        for n in ("old", "new")
    )
    transform.backfill(old_df, workspace, NOVEMBER, NOVEMBER)
    assert run_with_crash_at_write(
        lambda: transform.backfill(new_df, workspace, OCTOBER, DECEMBER), 0
    )
    result = transform.backfill(new_df, workspace, OCTOBER, DECEMBER, only_missing=True)
    assert [n for _, n in values(result.rows, "run_date", "dr_no")] == [
        "new",
        "old",
        "new",
    ]
    rerun = transform.backfill(old_df, workspace, DECEMBER, DECEMBER)
    assert [n for _, n in values(rerun.rows, "run_date", "dr_no")] == [
        "new",
        "old",
        "old",
    ]


def test_published_snapshot_round_trips(spark, workspace):
    staged_df = make_staged_df(spark, [report(), report(), dict.fromkeys(report())])
    result = transform.publish_snapshot(staged_df, workspace)
    assert_same_table(workspace.table("snapshot").read(), result.rows)
    assert {"Rpt_Dist_No", "Part_1_2"} < set(
        workspace.warehouse.read("incidents").columns
    )
    metrics_df = spark.read.json(workspace.path("figures/publish_snapshot"))
    assert values(metrics_df, "rows_before", "rows_after") == [(3, 2)]


@pytest.fixture
def export_lines(spark, tmp_path):
    """Data lines of a synthetic CSV export with one deliberately truncated line."""
    lines = factories.make_csv_lines(
        [report("1"), report("1"), "3,cut off", report("2", lat=0)]
    )
    (tmp_path / "export.csv").write_text("\n".join(lines))
    return csv_files.read_data_lines(spark, str(tmp_path / "export.csv"))


def test_load_quarantines_malformed_lines_and_overwrites_table(export_lines, workspace):
    for _ in range(2):
        metrics = exports.load_exports(export_lines, workspace).figures
        assert metrics["broken_lines"] == 1
    ((file_path, line),) = values(
        workspace.rejects("broken_lines").read(), "file", "line_text"
    )
    assert (Path(file_path).name, line) == ("export.csv", "3,cut off")
    assert run_with_crash_at_write(
        lambda: exports.load_exports(export_lines.limit(1), workspace), 0
    )
    assert values(workspace.warehouse.read("raw_reports"), "dr_no") == ["1", "1", "2"]
    assert workspace.spark.read.parquet(metrics["table"]).count() == 3


@pytest.mark.parametrize(
    "job, statement",
    [
        (exports.load_exports, sql.LOAD_CSV_TO_WAREHOUSE),
        (exports.clean_exports, sql.CSV_CLEAN_PUBLISH),
        (exports.build_report_pack, sql.ANALYSIS_REPORT_PACK),
    ],
    ids=["load", "clean", "report_pack"],
)
def test_job_on_csv_files_matches_reference_sql_on_archived_lines(
    spark, job, statement, odd_data, workspace, tmp_path, as_on_a_cluster
):
    lines = values(
        read_table(spark, odd_data, "export_lines"), "file_id", "line_no", "line_text"
    )
    for file_id, file_lines in itertools.groupby(lines, key=lambda line: line[0]):
        (tmp_path / f"{file_id}.csv").write_text(
            "".join(f"{text}\n" for _, _, text in file_lines)
        )
    actual_df = job(
        csv_files.read_data_lines(spark, f"{tmp_path}/*.csv"), workspace
    ).rows
    assert_same_table(actual_df, run_sql(statement, odd_data))


def test_clean_exports_reports_null_percentages_before_and_after(
    export_lines, workspace
):
    metrics = exports.clean_exports(export_lines, workspace).figures
    before = metrics["null_pct_before"]
    after = metrics["null_pct_after"]
    assert (before["lat"], after["latitude"]) == (0, 50)
    assert (before["mocodes"], after["modus_operandi"]) == (100, 0)
    assert values(workspace.csv("cleaned_exports").read(), "Dr No") == ["1", "2"]


def test_report_pack_writes_one_partition_per_report(spark, export_lines, workspace):
    exports.build_report_pack(export_lines, workspace)
    output_dir = workspace.table("frequency_reports").commits()[-1].path
    for name in exports.FREQUENCY_REPORTS:
        assert values(
            spark.read.parquet(f"{output_dir}/report={name}"), "incidents"
        ) == [2]


def test_head_extract_round_trips_through_csv_reader(spark, workspace):
    staged_df = make_staged_df(spark, [report(str(number)) for number in range(5)])
    samples.export_head_csv(staged_df, workspace, count=3)
    lines_df = csv_files.read_data_lines(
        spark, workspace.csv("head_extract").commits()[-1].path
    )
    assert_same_table(
        csv_files.parse_typed_reports(lines_df),
        staged_df.filter("id <= 3").drop("id", "_c0"),
    )


def test_window_output_drops_columns_that_are_all_null_within_window(spark, workspace):
    staged_df = make_staged_df(
        spark, [report(), report(date_rptd="2020-01-01", mocodes="0344")]
    )
    result = staging_audits.write_window_without_empty_columns(
        staged_df, workspace, DECEMBER
    )
    assert "mocodes" in result.figures["dropped_columns"]
    written_row = workspace.table("window_2023-12-01").read().first().asDict()
    assert written_row == {
        "id": 1,
        **{k: v for k, v in report().items() if v is not None},
    }


def test_pivots_have_one_column_per_period(spark):
    staged_df = make_staged_df(
        spark, [report(), report(date_occ="2022-01-31", time_occ="159")]
    )
    slots_df = periods.pivot_slots_by_month(
        periods.count_by_time_slot(staged_df)
    ).filter("slot_no IN (0, 4)")
    assert values(slots_df, "time_slot", "2022-01", "2023-11") == [
        ("0-2", 1, 0),
        ("8-10", 0, 1),
    ]
    months_df = periods.pivot_months_by_year(periods.count_by_month(staged_df))
    assert values(months_df, "month_no", "y2022", "y2023") == [
        (1, 1, None),
        (11, None, 1),
    ]


STAGED_REPORTS = [
    report("1"),
    report("2", vict_age=1),
    report("2"),
    report("3"),
    report(None),
]
UPDATE_BATCHES = [
    [update(9, 0, report("1", vict_age=40)), update(8, 0, report("2", vict_age=None))],
    [
        update(1, 1, report("1")),
        update(3, 1, report("4", vict_age=3)),
        update(2, 1, report("4")),
    ],
    [update(4, 2, report(None, date_occ="2020-01-01")), update(5, 2, report("3"))],
]


def run_merges(table, spark, batch_order):
    table.start_from(make_staged_df(spark, STAGED_REPORTS))
    for batch_index in batch_order:
        table.merge(
            factories.make_df(spark, "weekly_updates", UPDATE_BATCHES[batch_index])
        )
    return table.read()


def assert_current(rows):
    assert values(rows, "dr_no", "vict_age", "outcome") == [
        ("1", 30, "unchanged"),
        ("2", None, "updated"),
        ("3", 30, "unchanged"),
        ("4", 3, "inserted"),
    ]


def assert_counted(rows):
    actual = values(
        rows, "month_period", "incidents_before", "added", "incidents_after"
    )
    assert actual == [(date(2020, 1, 1), 0, 1, 1), (NOVEMBER, 5, 4, 9)]


def assert_versions(rows):
    assert values(rows, "dr_no", "version_no", "vict_age", "changed_columns") == [
        ("1", 1, 30, None),
        ("1", 2, 40, "vict_age"),
        ("1", 3, 30, "vict_age"),
        ("2", 1, 30, None),
        ("2", 2, None, "vict_age"),
        ("3", 1, 30, None),
        ("4", 1, 30, None),
        ("4", 2, 3, "vict_age"),
    ]


parametrize_merge_tables = pytest.mark.parametrize(
    "kind, check",
    [
        (merges.CurrentReports, assert_current),
        (merges.MonthlyCounts, assert_counted),
        (merges.VersionHistory, assert_versions),
    ],
)


@parametrize_merge_tables
def test_merge_is_idempotent_and_order_independent(spark, workspace, kind, check):
    check(run_merges(kind(workspace), spark, [2, 1, 0, 1]))


@parametrize_merge_tables
def test_merge_can_be_retried_after_crash(spark, kind, check):
    for write_index in itertools.count():
        table = kind(Workspace.fresh(spark))
        run_merges(table, spark, [0])
        if not run_with_crash_at_write(
            lambda: run_merges(table, spark, [1]), write_index
        ):
            break
        check(run_merges(table, spark, [2, 1]))
    assert write_index >= 2


def test_version_history_orders_late_arriving_updates(spark, workspace, odd_data):
    history = merges.VersionHistory(workspace)
    history.start_from(staged_reports(spark, odd_data))
    for batch_index in range(3):
        history.merge(
            weekly_updates(spark, odd_data).filter(f"update_id % 3 = {batch_index}")
        )
    assert_same_table(history.read(), run_sql(sql.REPORT_VERSION_HISTORY, odd_data))


def test_merge_quarantines_rows_with_null_report_number(spark, workspace):
    run_merges(merges.CurrentReports(workspace), spark, [2, 2])
    assert values(workspace.rejects("unnumbered_staged_reports").read(), "id") == [5]
    assert values(workspace.rejects("unnumbered_updates").read(), "update_id") == [4]
