"""Check that stored tables round-trip their values and tolerate failed and retried writes."""

import itertools
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import assert_true, col, lit

from blotter import scratch
from blotter.runs import ReportWindow
from blotter.schema import DATE, LONG, STAGING_SCHEMA, make_schema
from blotter.sources import csv_files
from blotter.sources.buckets import NUM_BUCKETS_CONF_KEY, BucketedTable, KeyedTable
from blotter.sources.folders import AppendOnlyTable, OverwriteTable, RunPartitionedTable
from blotter.sources.tables import read_export_data_lines, read_table
from tests.comparison import assert_same_table, values
from tests.factories import make_csv_lines, export, make_df, report, make_staged_df
from tests.stops import run_with_crash_at_write


def make_failing_df(spark):
    return spark.range(9, numPartitions=3).filter(assert_true(col("id") < 8).isNull())


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)


def test_scratch_cleanup_removes_only_files_materialized_in_block(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.tidied_up(spark):
        files = scratch.materialize(existing_df).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert existing_df.count() == 3


def test_failed_overwrite_preserves_existing_data(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.replace(make_failing_df(spark))
    assert run_with_crash_at_write(lambda: table.replace(spark.range(5)), 0)
    assert values(table.read(), "id") == [0, 1]

    table.replace(table.read().withColumn("id", col("id") + 10))
    assert values(table.read(), "id") == [10, 11]
    assert [values(spark.read.parquet(path), "id") for path in table.superseded()] == [
        [0, 1]
    ]


def test_append_once_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), make_schema(id=LONG))
    assert run_with_crash_at_write(
        lambda: table.append_once(spark.range(2), "load.1"), 0
    )
    assert table.read().isEmpty()
    for label in ("load.1", "load.1", "load.11"):
        table.append_once(spark.range(2), label)
    assert values(table.read(), "id") == [0, 0, 1, 1]


def test_rerun_overwrites_only_its_own_partitions_even_when_empty(spark, tmp_path):
    run_dates = [date(2023, month, 1) for month in (1, 2, 3)]
    table = RunPartitionedTable(
        spark, str(tmp_path), make_schema(run_date=DATE, id=LONG)
    )
    table.replace(
        spark.createDataFrame([(run_date, 1) for run_date in run_dates], table.schema),
        run_dates,
    )
    table.replace(
        spark.createDataFrame([(run_dates[1], 2)], table.schema), run_dates[1:]
    )
    assert values(table.read(), "run_date", "id") == [
        (run_dates[0], 1),
        (run_dates[1], 2),
    ]
    assert sorted(table.folders()) == run_dates
    assert len(table.superseded()) == 2


def test_merges_do_not_rewrite_base_until_compaction_threshold(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), make_schema(id=LONG, version=LONG), "id")

    def upsert_range(start, end, version):
        table.merge(
            spark.range(start, end, 1, 1).withColumn("version", lit(version).cast(LONG))
        )

    upsert_range(0, 50_000, 1)
    upsert_range(10, 20, 2)
    upsert_range(15, 25, 3)
    assert len(list(tmp_path.glob("base/commit=*"))) == 1
    assert run_with_crash_at_write(lambda: upsert_range(30_000, 60_000, 4), 1)
    upsert_range(0, 1, 5)
    assert len(list(tmp_path.glob("base/commit=*/_COMMITTED"))) == 2
    version_counts = values(table.read().groupBy("version").count(), "version", "count")
    assert version_counts == [(1, 29_984), (2, 5), (3, 10), (4, 30_000), (5, 1)]
    assert [Path(path).parent.name for path in table.superseded()] == ["base"] + [
        "changes"
    ] * 3


def test_bucket_count_persists_without_catalog_entry(spark, tmp_path):
    def open_table():
        return BucketedTable(
            spark, str(tmp_path / "o'dd name"), make_schema(id=LONG), ["id"]
        )

    spark.conf.set(NUM_BUCKETS_CONF_KEY, "3")
    open_table().append(spark.range(50))
    spark.conf.unset(NUM_BUCKETS_CONF_KEY)
    spark.sql(f"DROP TABLE {open_table()._registered()}")
    open_table().append(spark.range(50, 90))
    matched_df = (
        open_table()
        .read()
        .join(open_table().probes(spark.range(40, 200)), "id", "left_semi")
    )
    assert (open_table().bucket_count(), values(matched_df, "id")) == (
        3,
        list(range(40, 90)),
    )


def test_bucket_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("blotter.session._VALUES_PER_TASK", 2_000)
    num_rows = 5_000 * spark.sparkContext.defaultParallelism
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    table = KeyedTable(spark, str(tmp_path), make_schema(id=LONG, version=LONG), "id")
    assert table.read(keys=spark.range(3)).isEmpty()
    table.merge(spark.range(num_rows).withColumn("version", lit(1).cast(LONG)))
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "base"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(values(rows_per_file_df, "count")) < 1_250
    table.merge(
        spark.range(num_rows - 5, num_rows + 5).withColumn("version", lit(2).cast(LONG))
    )
    version_counts = values(table.read().groupBy("version").count(), "version", "count")
    assert version_counts == [(1, num_rows - 5), (2, 10)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text('a ,"\\\n\r\t\0#é\ufeff') | strategies.none(), min_size=60
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    df = spark.createDataFrame(list(zip(texts, texts[::-1])), "a string, b string")
    table = OverwriteTable(
        spark, str(tmp_path_factory.mktemp("csv")), file_format=csv_files.CSV
    )
    assert_same_table(table.replace(df), df)


def test_parses_special_characters_in_python_written_csv(spark):
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product('a ,"\\\0#', repeat=n)
    ]
    reports = [report(text, location=text) for text in texts]
    lines_df = csv_files.get_archived_data_lines(
        make_df(spark, "export_lines", export(1, reports))
    )
    expected_df = make_staged_df(spark, reports).drop("id", "_c0")
    assert_same_table(csv_files.parse_typed_reports(lines_df), expected_df)


def test_export_files_match_archived_lines(spark, odd_data, tmp_path):
    lines = values(
        read_table(spark, odd_data, "export_lines"), "file_id", "line_no", "line_text"
    )
    for file_id, _, text in lines:
        with open(
            tmp_path / f"{file_id}.csv", "a", encoding="utf-8", newline=""
        ) as file:
            file.write(text + ("\r\n" if file_id % 2 else "\n"))
    file_lines_df = csv_files.read_data_lines(spark, str(tmp_path))
    archived_lines_df = read_export_data_lines(spark, odd_data)
    assert_same_table(
        file_lines_df.select("line_text"), archived_lines_df.select("line_text")
    )


def test_header_is_matched_case_insensitively_on_first_line_only(
    spark, tmp_path, as_on_a_cluster
):
    header, *lines = make_csv_lines([report(str(number)) for number in range(900)])
    lines[600] = header.upper()
    (tmp_path / "a.csv").write_text(
        "\n".join([header.upper(), *lines]), encoding="utf-8-sig"
    )
    assert values(
        csv_files.read_data_lines(spark, str(tmp_path)), "line_text"
    ) == sorted(lines)


@pytest.mark.parametrize("flaw", ["reordered", "second"])
def test_rejects_file_not_starting_with_expected_header(spark, tmp_path, flaw):
    header, line = make_csv_lines([report()])
    lines_by_flaw = {
        "reordered": [header.replace("lat,lon", "lon,lat"), line],
        "second": [line, header],
    }
    (tmp_path / "b.csv").write_text("\n".join(lines_by_flaw[flaw]))
    with pytest.raises(ValueError, match="first line of .*b.csv"):
        csv_files.read_data_lines(spark, str(tmp_path))


def test_leading_zeros_are_preserved_as_text_but_lost_by_schema_inference(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("\n".join(make_csv_lines([report()])))
    assert csv_files.read_as_text(spark, str(tmp_path)).first()[:2] == (
        "0",
        "0000000001",
    )
    assert csv_files.read_with_inferred_types(spark, str(tmp_path)).first()[:2] == (
        0,
        1,
    )


def test_staging_create_is_idempotent_and_append_resolves_columns_by_name(
    spark, workspace
):
    staging = workspace.staging
    reports_df = make_staged_df(spark, [report(), report(date_rptd=None)])
    with pytest.raises(FileNotFoundError):
        staging.append(reports_df)
    assert staging.create()
    assert staging.read().schema.simpleString() == STAGING_SCHEMA.simpleString()
    staging.append(reports_df.select(reports_df.columns[::-1]).drop("_c0"))
    assert not staging.create()
    assert_same_table(staging.read(), reports_df)


def test_staging_create_rejects_conflicting_table_definition(spark, workspace):
    OverwriteTable(spark, workspace.path("staging/definition")).replace(spark.range(0))
    with pytest.raises(ValueError, match="another table"):
        workspace.staging.create()


def test_serial_ids_continue_from_max_stored_id(spark, workspace):
    staging = workspace.staging
    report_df = make_staged_df(spark, [report()]).drop("id")
    staging.create()
    staging.append_numbered(report_df, ["dr_no"])
    staging.append(report_df.withColumn("id", lit(50)))
    staging.append_numbered(report_df, ["dr_no"])
    staging.append(report_df.withColumn("id", lit(7)))
    staging.append_numbered(report_df.limit(0), ["dr_no"])
    staging.append_numbered(report_df, ["dr_no"])
    assert values(staging.read(), "id") == [1, 7, 50, 51, 52]


def test_staging_window_read_prunes_month_partitions(spark, workspace):
    report_dates = [
        "2023-09-30",
        "2023-10-14",
        "2023-10-15",
        "2023-11-15",
        "2023-11-16",
        None,
    ]
    workspace.staging.create()
    workspace.staging.append(
        make_staged_df(
            spark, [report(date_rptd=report_date) for report_date in report_dates]
        )
    )
    # Corrupt a file outside the window so the read fails unless its partition is pruned.
    (file,) = Path(workspace.root).glob(
        "staging/loads/*/report_month=2023-09-01/part-*"
    )
    file.write_text("not parquet")
    assert values(workspace.staging.read(ReportWindow.of_run("2023-11-15")), "id") == [
        3,
        4,
    ]
