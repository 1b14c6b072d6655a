"""DuckDB reference queries that give the tests the expected output of each batch job."""

from blotter.operators.sql import (
    ANALYSIS_CLEANED,
    ETL_CLEANED,
    INCIDENTS_CTE,
    MONTH,
    SOURCE,
    filled,
)
from blotter.schema import (
    CLEANED_SCHEMA,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    STAGING_SCHEMA,
    TEXT,
    TEXT_WIDTHS,
)
from blotter.sources.sql import EXPORT_CTES, FEED_CTES

CLEAN_INCIDENTS_ETL = f"WITH {INCIDENTS_CTE} SELECT {ETL_CLEANED} FROM incident"

CLEAN_INCIDENTS_ANALYSIS = (
    f"WITH {INCIDENTS_CTE} SELECT {ANALYSIS_CLEANED} FROM incident"
)

TRANSFORM_WINDOW_TO_CSV = f"""
{CLEAN_INCIDENTS_ETL} WHERE date_rptd BETWEEN DATE '2023-11-01' AND DATE '2023-12-01'
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({f.name}, '') AS {f.name}" for f in CLEANED_SCHEMA if f.dataType == TEXT
)

PUBLISH_RUN_CSV = f"""
SELECT * REPLACE ({_EMPTY_AS_NULL})
FROM ({CLEAN_INCIDENTS_ETL} WHERE date_rptd BETWEEN DATE '2023-10-01' AND DATE '2023-11-01')
"""

BACKFILL_WINDOWS = f"""
WITH {INCIDENTS_CTE}
SELECT last_day(date_rptd) + 1 AS run_date, {ETL_CLEANED}
FROM incident WHERE year(date_rptd) BETWEEN 2020 AND 2023
"""

MONTHLY_ETL = f"""
WITH {FEED_CTES},
seen AS (
    SELECT DISTINCT run.run_date, {SOURCE}
    FROM (SELECT DISTINCT run_date FROM sound_reply) run
    JOIN sound_record ON sound_record.run_date <= run.run_date
        AND date_rptd BETWEEN run.run_date - INTERVAL 1 MONTH AND run.run_date
)
SELECT run_date, {ETL_CLEANED} FROM seen
"""

DIRECT_FEED_PUBLISH = f"""
WITH {FEED_CTES}
SELECT {ETL_CLEANED}
FROM (SELECT DISTINCT {SOURCE} FROM sound_record WHERE run_date = DATE '2023-09-01')
"""

EXTRACT_TO_STAGING = f"""
WITH {FEED_CTES},
first_copy AS (
    SELECT * FROM sound_record
    QUALIFY row_number() OVER (
        PARTITION BY extract_id, {SOURCE} ORDER BY page_no, reply_id, record_no) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM staged_reports)
           + row_number() OVER (ORDER BY extract_id, page_no, reply_id, record_no) AS id,
       extract_id, {SOURCE}
FROM first_copy
"""

_FITS = " AND ".join(
    f"coalesce(length({field.name}), 0) <= {TEXT_WIDTHS.get(field.name, 255)}"
    for field in SOURCE_SCHEMA
    if field.dataType == TEXT
)

# Expected rows in the database staging table after extraction, excluding database-generated IDs.
FITTING_EXTRACT_RECORDS = f"""
WITH {FEED_CTES} SELECT DISTINCT extract_id, {SOURCE} FROM sound_record WHERE {_FITS}
"""

FEED_RECORDS = f"WITH {FEED_CTES} SELECT reply_id, record_no, {SOURCE} FROM feed_record"

INIT_STAGING_TABLE = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {column_no} AS column_no,
               '{field.dataType.simpleString()}' AS data_type,
               count(*) AS row_count, count({field.name}) AS non_null
        FROM staged_reports"""
    for column_no, field in enumerate(STAGING_SCHEMA, start=1)
)

DATABASE_STAGING_ROUNDTRIP = """
SELECT * FROM staged_reports WHERE date_rptd BETWEEN DATE '2023-10-01' AND DATE '2023-11-01'
"""

LOAD_CSV_TO_WAREHOUSE = f"WITH {EXPORT_CTES} SELECT * FROM export_record"

CSV_CLEAN_PUBLISH = f"""
WITH {EXPORT_CTES} SELECT {ETL_CLEANED} FROM (SELECT DISTINCT * FROM export_record)
"""

ANALYSIS_REPORT_PACK = f"""
WITH {EXPORT_CTES},
cleaned AS (SELECT {ANALYSIS_CLEANED} FROM (SELECT DISTINCT * FROM export_record)),
cell AS (
    UNPIVOT cleaned
    ON age_group, victim_gender, victim_descent, case_status,
       area_name, crime_description, weapon_description, crime_location
    INTO NAME report VALUE label
)
SELECT report, label,
       row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, label)::INT AS rank_no,
       count(*) AS incidents
FROM cell GROUP BY report, label
QUALIFY report IN ('age_group', 'victim_gender', 'victim_descent', 'case_status')
     OR rank_no <= if(report = 'crime_location', 200, 10)
"""

HEAD_EXTRACT = f"""
SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS row_index, {SOURCE}
FROM staged_reports QUALIFY row_index < 10000
"""

SURROGATE_IDS = f"""
SELECT min(id) AS first_id, row_number() OVER (ORDER BY date_rptd NULLS LAST, min(id)) AS row_id,
       dr_no, date_rptd
FROM staged_reports GROUP BY {SOURCE}
"""

LATEST_REPORT_UPSERT = f"""
WITH version AS (
    SELECT *, to_json(struct_pack({SOURCE}))::VARCHAR AS content
    FROM (FROM staged_reports UNION ALL BY NAME FROM weekly_updates) WHERE dr_no IS NOT NULL
)
SELECT {SOURCE},
       CASE WHEN count(id) OVER report = 0 THEN 'inserted'
            WHEN arg_max(content, id) OVER report = content THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM version
WINDOW report AS (PARTITION BY dr_no)
QUALIFY row_number() OVER (
    PARTITION BY dr_no ORDER BY published_at DESC NULLS LAST, update_id DESC, id DESC) = 1
"""

_CHANGED = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER report, '{name}', NULL)"
    for name in SOURCE_COLUMNS
)

REPORT_VERSION_HISTORY = f"""
WITH event AS (
    (FROM staged_reports QUALIFY id = max(id) OVER (PARTITION BY dr_no))
    UNION ALL BY NAME (SELECT DISTINCT * FROM weekly_updates)
),
version AS (
    SELECT *, if(row_number() OVER report > 1, concat_ws(',', {_CHANGED}), NULL) AS changed_columns
    FROM event WHERE dr_no IS NOT NULL
    WINDOW report AS (PARTITION BY dr_no ORDER BY published_at NULLS FIRST, update_id)
)
SELECT dr_no, (row_number() OVER in_turn)::INT AS version_no, published_at AS valid_from,
       lead(published_at) OVER in_turn AS valid_to, changed_columns, {", ".join(SOURCE_COLUMNS[1:])}
FROM version WHERE changed_columns IS DISTINCT FROM ''
WINDOW in_turn AS (PARTITION BY dr_no ORDER BY published_at NULLS FIRST, update_id)
"""

MONTHLY_COUNTS_MERGE = f"""
WITH {INCIDENTS_CTE},
addition AS (SELECT {SOURCE} FROM weekly_updates EXCEPT FROM incident)
SELECT {filled("area")} AS area, {MONTH} AS month_period,
       count(*) FILTER (NOT is_added) AS incidents_before, count(*) FILTER (is_added) AS added,
       count(*) AS incidents_after
FROM (SELECT *, false AS is_added FROM incident UNION ALL SELECT *, true FROM addition)
WHERE date_occ IS NOT NULL GROUP BY 1, 2
"""
