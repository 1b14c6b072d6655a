"""CLI commands run sequentially in a single workspace, as they would be in a deployment."""

import io
import json
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from blotter.catalog import QUERIES
from blotter.cli import main
from blotter.sources.paged import ServiceError
from tests import factories
from tests.comparison import SQL_BY_QUERY, assert_same_table, run_sql


@pytest.fixture
def run(workspace, capsys):
    def run_command(*args):
        main([*map(str, args), "--workspace", workspace.root])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def expected(small_data):
    return lambda name: run_sql(SQL_BY_QUERY[name], small_data)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_end_to_end_from_staging_to_outputs_and_forecasts(
    spark, run, expected, workspace, small_data
):
    setup_metrics = run("setup", "--append", f"{small_data}/staged_reports.parquet")
    assert run("setup") == {"appended_rows": 0}
    assert setup_metrics == {"appended_rows": workspace.staging.read().count()}
    assert spark.read.csv(run("head", "--rows", 7)["output"], header=True).count() == 7
    assert run("transform", "2023-12-01")["rows_after"] == len(
        expected("transform_window_to_csv")
    )
    assert run("backfill", "2020-02-01", "2024-01-01") == {"runs_written": 48}
    assert_same_table(workspace.history().read(), expected("backfill_windows"))
    assert (
        run("snapshot")["rows_after"] == workspace.warehouse.read("incidents").count()
    )
    assert run("merge", f"{small_data}/weekly_updates.parquet")["released_rows"] > 0

    assert (
        run("forecast", "--order", "0,1,1", "--horizon", 3, "--population", 1000)[
            "mape"
        ]
        > 0
    )
    assert (
        workspace.warehouse.read("city_forecast").filter("Crime_Rate IS NULL").count()
        == 3
    )
    assert "/warehouse/area_forecast/" in run("forecast", "--by", "area")["table"]

    main(["query", "top_areas", workspace.root, "--output", workspace.path("top")])
    assert_same_table(spark.read.parquet(workspace.path("top")), expected("top_areas"))


def test_fetch_sends_custom_headers_and_raises_on_http_error(run):
    http_error = HTTPError("", 403, "", {}, io.BytesIO(b"Forbidden"))
    with patch("urllib.request.urlopen", side_effect=http_error) as mock_urlopen:
        with pytest.raises(ServiceError, match="403"):
            run(
                "fetch",
                "2023-12-01",
                "--url",
                "https://example.invalid",
                "--header",
                "Accept=*/*",
            )
    assert mock_urlopen.call_args.args[0].headers == {"Accept": "*/*"}


def test_end_to_end_from_csv_and_landing_files(run, tmp_path):
    reports = [factories.report(str(number)) for number in range(300)]
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("\n".join(factories.make_csv_lines(reports)))
    superseded_path, _ = (run("load-csv", csv_path)["table"] for _ in range(2))
    assert run("superseded") == {"folders": [superseded_path]}
    assert (
        run("clean-csv", csv_path)["rows_after"]
        == run("report-pack", csv_path)["rows_after"]
        == 300
    )
    assert len(run("sample", csv_path)["preview"]) == 10
    assert run("sample", csv_path, "--infer-types")["preview"][0]["area"] == 1

    landing_dir = tmp_path / "landing"
    factories.write_parquet_file(
        landing_dir / "1.parquet",
        "weekly_updates",
        factories.make_update_rows(reports * 2),
    )
    assert run("stream", "reports", landing_dir) == {"rows": 300}
