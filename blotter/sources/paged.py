"""Fetch a range of report dates from a paginated API, distributing the requests across tasks.

Offsets shift when the source changes during a read, so each page overlaps its neighbours by a tenth
of the batch size. The overlap is deduplicated when the pages are merged.
"""

import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    current_timestamp,
    format_string,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    raise_error,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from blotter.operators.columns import conform_to_schema
from blotter.runs import ReportWindow
from blotter.schema import (
    INT,
    RESPONSE_SCHEMA,
    TEXT,
    to_string_schema,
    make_schema,
    concat_schemas,
)
from blotter.scratch import materialize
from blotter.sources.feed import COUNT_SCHEMA, HTTP_OK, pages, reply_objects
from blotter.sources.folders import OverwriteTable

# Pickle this module's classes by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BATCH_SIZE = 50_000
_ROWS_PER_TASK = 250_000


class ServiceResponse(NamedTuple):
    """An HTTP status and body. Both are ``None`` if no response was received."""

    http_status: int | None
    body: str | None


class ServiceError(RuntimeError):
    """Raised when a request fails or returns too few rows."""


class PagedService(Protocol):
    """A paginated source of reports in a stable order. Must be picklable, as it runs on executors."""

    def count(self, start: str, end: str) -> ServiceResponse:
        """Count the reports between two ISO dates, inclusive, as ``[{"count": "2768"}]``."""

    def page(self, start: str, end: str, offset: int, limit: int) -> ServiceResponse:
        """Fetch up to ``limit`` reports in the date range, starting at ``offset``, as a JSON array."""


@dataclass(frozen=True)
class HttpService:
    """An open-data endpoint that takes ``$where``, ``$order``, ``$limit`` and ``$offset``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict)
    order: str = "date_rptd, dr_no, :id"
    """Must define a total order; ties can cause rows to be skipped at page boundaries."""
    timeout_seconds: float = 120
    attempts: int = 4
    backoff_seconds: float = 2

    def count(self, start: str, end: str) -> ServiceResponse:
        """Request the row count for a range of report dates."""
        return self._get(start, end, {"$select": "count(*)"})

    def page(self, start: str, end: str, offset: int, limit: int) -> ServiceResponse:
        """Fetch one page of a range of report dates."""
        return self._get(
            start, end, {"$order": self.order, "$limit": limit, "$offset": offset}
        )

    def _get(self, start: str, end: str, params: dict) -> ServiceResponse:
        """Send a GET request, retrying connection errors, 429 and 5xx with exponential backoff."""
        query = {
            "$where": f"date_rptd between '{start}' and '{end}T23:59:59.999'",
            **params,
        }
        url = (
            f"{self.url}?{urllib.parse.urlencode(query, quote_via=urllib.parse.quote)}"
        )
        response = self._call(url)
        for retry in range(self.attempts - 1):
            if response.http_status not in (None, 429) and response.http_status < 500:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            response = self._call(url)
        return response

    def _call(self, url: str) -> ServiceResponse:
        request = urllib.request.Request(url, headers=dict(self.headers))
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return ServiceResponse(response.status, response.read().decode())
        except urllib.error.HTTPError as error:
            return ServiceResponse(error.code, error.read().decode(errors="replace"))
        except (OSError, http.client.HTTPException):
            return ServiceResponse(None, None)


def plan_pages(spark: SparkSession, row_count: int, batch_size: int) -> DataFrame:
    """Return the number, offset and limit of each page needed to fetch ``row_count`` rows."""
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}")
    page_count = row_count // batch_size + 1
    overlap = batch_size // 10
    num_tasks = min(
        page_count,
        max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK),
    )
    return spark.range(page_count, numPartitions=num_tasks).select(
        lit(batch_size).alias("batch_size"),
        col("id").cast("int").alias("page_no"),
        _page_offset(col("id"), batch_size).alias("page_offset"),
        lit(batch_size + 2 * overlap).alias("page_limit"),
    )


def fetch_extract(
    spark: SparkSession,
    service: PagedService,
    window: ReportWindow,
    extract_id: int,
    first_reply_id: int,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Fetch one extract as rows of ``RESPONSE_SCHEMA``, including failed pages.

    Every action on the result calls the service again, so write it once and read it back.
    """
    count_response = service.count(str(window.start), str(window.end))
    count_df = spark.range(1, numPartitions=1).select(
        lit(count_response.http_status).alias("http_status"),
        lit(count_response.body).alias("body"),
    )
    pages_df = _fetch_pages(
        plan_pages(spark, _parse_row_count(count_response), batch_size), service, window
    )
    responses = count_df.unionByName(pages_df, allowMissingColumns=True).withColumns(
        {
            "reply_id": coalesce(col("page_no").cast("long") + 1, lit(0))
            + first_reply_id,
            "extract_id": lit(extract_id),
            "run_date": lit(window.end),
            "batch_size": lit(batch_size),
            "fetched_at": current_timestamp(),
        }
    )
    return conform_to_schema(responses, RESPONSE_SCHEMA)


def count_page_errors(extract: DataFrame, batch_size: int) -> dict[str, int]:
    """Count a stored extract's failed pages and short pages (those ending before the next begins)."""
    count_row = (
        extract.filter(col("page_no").isNull()).select(*ServiceResponse._fields).first()
    )
    page_size = array_size(reply_objects(COUNT_SCHEMA))
    min_rows = _min_page_rows(_parse_row_count(ServiceResponse(*count_row)), batch_size)
    page_sizes = pages(extract).select(
        page_size.alias("size"), min_rows.alias("needed")
    )
    num_failed, num_short = page_sizes.selectExpr(
        "count_if(size IS NULL)", "count_if(size < needed)"
    ).first()
    return {"failed_pages": num_failed, "short_pages": num_short}


def scan(
    service: PagedService,
    window: ReportWindow,
    schema: StructType,
    id_column: str,
    target: OverwriteTable,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Overwrite ``target`` with the window's distinct records, each with its first ``page_no``.

    The scan fails and leaves ``target`` unchanged if a request fails or a short page leaves a gap in
    the expected rows, as when the service caps its page size. Returns per-page statistics: the plan,
    the number of rows fetched, how many were new, and the first and last ``id_column`` values.
    """
    row_count = _parse_row_count(service.count(str(window.start), str(window.end)))
    plan = plan_pages(target.spark, row_count, batch_size)

    error_message = format_string(
        "Page %s failed with status %s: %.500s", "page_no", *ServiceResponse._fields
    )
    json_objects = coalesce(
        reply_objects(to_string_schema(schema)), raise_error(error_message)
    )
    raw_records = _fetch_pages(plan, service, window).select(
        "page_no", posexplode(json_objects).alias("record_no", "record")
    )
    position_cols = ["page_no", "record_no"]
    records = materialize(
        conform_to_schema(
            raw_records.select(*position_cols, "record.*"), schema, position_cols
        ),
        "zstd",
    )
    fetch_stats = records.groupBy("page_no").agg(
        F.count("*").alias("rows_fetched"),
        min_by(id_column, "record_no").alias("first_id"),
        max_by(id_column, "record_no").alias("last_id"),
    )
    page_stats = materialize(
        plan.join(fetch_stats, "page_no", "left").fillna(0, "rows_fetched")
    )
    if short_page := page_stats.filter(
        col("rows_fetched") < _min_page_rows(row_count, batch_size)
    ).first():
        raise ServiceError(
            f"Page {short_page.page_no} held only {short_page.rows_fetched} rows, which leaves a gap in the "
            f"{row_count} announced. If the service caps its pages, use a smaller batch size."
        )

    deduplicated = target.replace(
        _deduplicate_records(records, schema.names, id_column)
    )
    new_row_counts = deduplicated.groupBy("page_no").agg(F.count("*").alias("new_rows"))
    return (
        page_stats.join(new_row_counts, "page_no", "left")
        .fillna(0, "new_rows")
        .select(*plan.columns, "rows_fetched", "new_rows", "first_id", "last_id")
    )


def _deduplicate_records(
    records: DataFrame, columns: list[str], id_column: str
) -> DataFrame:
    """Deduplicate records, keeping the first ``page_no`` on which each appeared.

    A record with a unique id has no duplicate. Each page's longest consecutive run of such records,
    usually everything between its overlaps, skips the shuffle. The rest is compared on all columns.
    """
    position_aggs = F.min("page_no").alias("page_no"), F.min("record_no").alias(
        "record_no"
    )
    unique_ids = (
        records.groupBy(id_column)
        .agg(F.count("*").alias("_times"), *position_aggs)
        .filter("_times = 1")
    )
    rank = row_number().over(Window.partitionBy("page_no").orderBy("record_no"))
    bounds = F.min("record_no").alias("first"), F.max("record_no").alias("last")
    longest_run = max_by(struct("first", "last"), col("last") - col("first"))
    longest_run_per_page = materialize(
        unique_ids.withColumn("_skipped", col("record_no") - rank)
        .groupBy("page_no", "_skipped")
        .agg(*bounds)
        .groupBy("page_no")
        .agg(longest_run.alias("_stretch"))
    )
    joined = records.join(broadcast(longest_run_per_page), "page_no", "left")
    in_unique_run = col("record_no").between(
        col("_stretch.first"), col("_stretch.last")
    )
    possible_duplicates = joined.filter(~in_unique_run.eqNullSafe(True))
    deduplicated = possible_duplicates.groupBy(columns).agg(
        F.min("page_no").alias("page_no")
    )
    return joined.filter(in_unique_run).select(deduplicated.columns).union(deduplicated)


def _page_offset(page_no: Column, batch_size: int) -> Column:
    return greatest(page_no.cast("long") * batch_size - batch_size // 10, lit(0))


def _min_page_rows(row_count: int, batch_size: int) -> Column:
    """Return the minimum row count for a page to reach the next offset, or the end of the data."""
    page_no = col("page_no")
    next_offset = when(
        page_no < row_count // batch_size, _page_offset(page_no + 1, batch_size)
    )
    return next_offset.otherwise(row_count) - _page_offset(page_no, batch_size)


def _parse_row_count(response: ServiceResponse) -> int:
    error_message = (
        f"The count call failed with status {response.http_status}: {response.body}"
    )
    if response.http_status != HTTP_OK:
        raise ServiceError(error_message)
    try:
        return int(json.loads(response.body)[0]["count"])
    except (LookupError, TypeError, ValueError) as error:
        raise ServiceError(error_message) from error


def _fetch_pages(
    plan: DataFrame, service: PagedService, window: ReportWindow
) -> DataFrame:
    """Fetch each planned page and add its response. A task holds one body in memory at a time."""
    start, end = str(window.start), str(window.end)

    def fetch_partition(batches):
        for batch in batches:
            for row_index, page in enumerate(batch.to_pylist()):
                status, body = service.page(
                    start, end, page["page_offset"], page["page_limit"]
                )
                with_status = batch.slice(row_index, 1).append_column(
                    "http_status", pa.array([status], pa.int32())
                )
                yield with_status.append_column("body", pa.array([body], pa.string()))

    return plan.mapInArrow(
        fetch_partition,
        concat_schemas(plan.schema, make_schema(http_status=INT, body=TEXT)),
    )
