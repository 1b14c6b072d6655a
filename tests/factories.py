"""Factories for small test input tables. All reports are synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.schema import SOURCE_COLUMNS
from blotter.sources.tables import SCHEMAS

FIRST_RELEASE = datetime(2023, 12, 4, 6, tzinfo=UTC)


def report(dr_no: str | None = "0000000001", **changes) -> dict:
    """Build a valid report with optional column overrides. Dates may be ISO strings."""
    record = {
        **dict.fromkeys(SOURCE_COLUMNS),
        "dr_no": dr_no,
        "date_rptd": "2023-11-15",
        "date_occ": "2023-11-15",
        "time_occ": "930",
        "area": "01",
        "area_name": "Harbour",
        "rpt_dist_no": "0101",
        "part_1_2": 1,
        "crm_cd": 100,
        "crm_cd_desc": "THEFT, PETTY (UNDER $950)",
        "vict_age": 30,
        "vict_sex": "F",
        "vict_descent": "W",
        "premis_desc": "STREET",
        "status_desc": "Open",
        "lat": 41.5,
        "lon": -37.5,
        "location": "100  MAIN     ST",
        **changes,
    }
    for name in ("date_rptd", "date_occ"):
        if isinstance(record[name], str):
            record[name] = date.fromisoformat(record[name])
    return record


def make_staged_rows(reports: list[dict]) -> list[dict]:
    """Build staging table rows with ids starting at 1."""
    return [{"id": row_id, **record} for row_id, record in enumerate(reports, start=1)]


def update(update_id: int, week_offset: int, record: dict) -> dict:
    """Build an update row published ``week_offset`` weeks after the first release."""
    return {
        "update_id": update_id,
        "published_at": FIRST_RELEASE + timedelta(weeks=week_offset),
        **record,
    }


def make_update_rows(reports: list[dict]) -> list[dict]:
    """Build rows for the first release, with update ids starting at 1."""
    return [
        update(update_id, 0, record)
        for update_id, record in enumerate(reports, start=1)
    ]


def make_page_body(reports: list[dict]) -> str:
    """Serialize reports as an API response body, with all values as strings and nulls omitted."""

    def format_value(value) -> str:
        return f"{value}T00:00:00.000" if isinstance(value, date) else str(value)

    return json.dumps(
        [{k: format_value(v) for k, v in r.items() if v is not None} for r in reports]
    )


def make_extract_rows(
    extract_id: int, run_date: str, pages: list[list[dict] | str | None]
) -> list[dict]:
    """Build a count response followed by page responses. A page is a list of reports or a raw body."""
    record_count = sum(len(page) for page in pages if isinstance(page, list))
    bodies = [
        make_page_body(page) if isinstance(page, list) else page for page in pages
    ]
    return [
        {
            "reply_id": extract_id * 1000 + index,
            "extract_id": extract_id,
            "run_date": date.fromisoformat(run_date),
            "batch_size": 10,
            "page_no": index - 1 if index else None,
            "fetched_at": FIRST_RELEASE,
            "http_status": 200,
            "body": body,
        }
        for index, body in enumerate(
            [make_page_body([{"count": record_count}]), *bodies]
        )
    ]


def make_csv_lines(reports: list[dict | str]) -> list[str]:
    """Build a CSV header and one line per report. String entries are used as raw lines."""

    def format_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    return [format_line(["", *SOURCE_COLUMNS])] + [
        (
            r
            if isinstance(r, str)
            else format_line([index, *(r[name] for name in SOURCE_COLUMNS)])
        )
        for index, r in enumerate(reports)
    ]


def export(file_id: int, reports: list[dict | str]) -> list[dict]:
    """Build the ``export_lines`` rows for one export file."""
    lines = enumerate(make_csv_lines(reports), start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows, using the schema of the named table."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def make_staged_df(spark: SparkSession, reports: list[dict]) -> DataFrame:
    """Create a ``staged_reports`` DataFrame from reports."""
    return make_df(spark, "staged_reports", make_staged_rows(reports))


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file, using small row groups so that several tasks can read it."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path, row_group_size=200)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
