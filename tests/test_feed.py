"""Pagination and response parsing. The services and their error responses are synthetic."""

import io
import sys
import urllib.error
import urllib.parse
from dataclasses import dataclass
from unittest.mock import MagicMock, patch

import pytest
from pyspark import cloudpickle
from pyspark.sql.classic.dataframe import DataFrame
from blotter.runs import ReportWindow
from blotter.schema import SOURCE_SCHEMA
from blotter.sources import paged
from blotter.sources.paged import ServiceResponse
from tests import factories
from tests.comparison import values
from tests.factories import make_page_body, report

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(factories)

WINDOW = ReportWindow.of_run("2023-12-01")
REPORTS = [report(f"{number:03d}") for number in range(40)]


@dataclass
class FakePagedService:
    reports: list[dict]
    broken_offset: int | None = None
    count_status: int = 200
    largest_page: int = 1000

    def count(self, start, end):
        return ServiceResponse(
            self.count_status, make_page_body([{"count": len(self.reports)}])
        )

    def page(self, start, end, offset, limit):
        if offset == self.broken_offset:
            return ServiceResponse(503, "Back soon")
        return ServiceResponse(
            200, make_page_body(self.reports[offset:][: min(limit, self.largest_page)])
        )


def replies(spark, *bodies):
    return factories.make_df(
        spark,
        "feed_replies",
        factories.make_extract_rows(1, "2023-12-01", list(bodies)),
    )


def test_pages_overlap_adjacent_pages_by_ten_percent(spark):
    plan_df = paged.plan_pages(spark, 100_000, 50_000)
    assert values(plan_df, "page_offset", "page_limit") == [
        (0, 60000),
        (45000, 60000),
        (95000, 60000),
    ]
    assert (
        paged.plan_pages(spark, 10**11, 10**9).tail(1)[0].page_offset == 10**11 - 10**8
    )


def test_scan_deduplicates_overlapping_pages(workspace):
    target = workspace.table("scan")
    pages_df = paged.scan(
        FakePagedService(REPORTS), WINDOW, SOURCE_SCHEMA, "dr_no", target, batch_size=20
    )
    assert values(
        pages_df, "page_no", "rows_fetched", "new_rows", "first_id", "last_id"
    ) == [
        (0, 24, 24, "000", "023"),
        (1, 22, 16, "018", "039"),
        (2, 2, 0, "038", "039"),
    ]
    assert [
        r.asDict() for r in target.read().drop("page_no").sort("dr_no").collect()
    ] == REPORTS


def test_scan_compares_all_columns_only_for_overlapping_rows(workspace):
    reports = [report(f"{number:03d}") for number in range(950)]
    target = workspace.table("scan")
    with patch.object(
        DataFrame, "groupBy", autospec=True, side_effect=DataFrame.groupBy
    ) as group_by_spy:
        paged.scan(
            FakePagedService(reports),
            WINDOW,
            SOURCE_SCHEMA,
            "dr_no",
            target,
            batch_size=100,
        )
    calls = [call.args for call in group_by_spy.call_args_list]
    (compared_df,) = [
        df for df, group_key, *_ in calls if group_key == SOURCE_SCHEMA.names
    ]
    assert compared_df.count() == 2 * (30 + 8 * 20)
    assert [
        r.asDict() for r in target.read().drop("page_no").sort("dr_no").collect()
    ] == reports


def test_scan_deduplicates_across_non_adjacent_pages_and_keeps_distinct_versions(
    workspace,
):
    updated_report = {**REPORTS[5], "vict_age": 99}
    null_key_report = report(None)
    reports = [
        *REPORTS[:10],
        REPORTS[3],
        null_key_report,
        *REPORTS[10:],
        updated_report,
        REPORTS[7],
    ]
    reports += [null_key_report, {**null_key_report, "vict_age": 99}, report("last")]
    target = workspace.table("scan")
    paged.scan(
        FakePagedService(reports), WINDOW, SOURCE_SCHEMA, "dr_no", target, batch_size=10
    )
    first_page_by_row = {}
    for page_no in range(5):
        for row in reports[max(10 * page_no - 1, 0) :][:12]:
            first_page_by_row.setdefault(
                tuple(row[name] for name in SOURCE_SCHEMA.names), page_no
            )
    expected = [(*row, page_no) for row, page_no in first_page_by_row.items()]
    assert sorted(map(tuple, target.read().collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    "service, message",
    [
        (
            FakePagedService(REPORTS, broken_offset=18),
            "Page 1 failed with status 503: Back soon",
        ),
        (
            FakePagedService(REPORTS, count_status=429),
            "count call failed with status 429",
        ),
        (FakePagedService(REPORTS, largest_page=19), "Page 1 held only 19 rows"),
    ],
)
def test_scan_fails_without_committing_on_error_or_incomplete_page(
    workspace, service, message
):
    target = workspace.table("scan")
    with pytest.raises(Exception, match=message):
        paged.scan(service, WINDOW, SOURCE_SCHEMA, "dr_no", target, batch_size=20)
    assert not target.commits()


def test_scan_loads_all_rows_when_capped_pages_are_contiguous(workspace):
    service = FakePagedService(REPORTS, largest_page=20)
    target = workspace.table("scan")
    paged.scan(service, WINDOW, SOURCE_SCHEMA, "dr_no", target, batch_size=20)
    assert target.read().count() == len(REPORTS)


def test_http_service_builds_page_request_and_retries_transient_errors():
    ok_response = MagicMock()
    ok_response.__enter__.return_value = MagicMock(status=200, read=lambda: b"[]")

    def make_http_error(status):
        return urllib.error.HTTPError("", status, "", {}, io.BytesIO(b"no"))

    service = paged.HttpService(
        "https://example.invalid/reports.json", backoff_seconds=0
    )
    with patch(
        "urllib.request.urlopen",
        side_effect=[make_http_error(503), OSError(), ok_response],
    ) as mock_urlopen:
        assert service.page("2023-11-01", "2023-12-01", 45, 60) == (200, "[]")
    assert dict(
        urllib.parse.parse_qsl(
            mock_urlopen.call_args.args[0].full_url.partition("?")[2]
        )
    ) == {
        "$where": "date_rptd between '2023-11-01' and '2023-12-01T23:59:59.999'",
        "$order": "date_rptd, dr_no, :id",
        "$limit": "60",
        "$offset": "45",
    }
    with patch(
        "urllib.request.urlopen", side_effect=[make_http_error(404), ok_response]
    ):
        assert service.count("2023-11-01", "2023-12-01") == (404, "no")
    with patch("urllib.request.urlopen", side_effect=TimeoutError()) as mock_urlopen:
        assert service.count("2023-11-01", "2023-12-01") == (None, None)
    assert mock_urlopen.call_count == service.attempts
