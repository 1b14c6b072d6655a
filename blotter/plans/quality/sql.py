"""DuckDB reference queries that the tests use to verify the exact profiles and audits."""

from collections.abc import Iterable

from blotter.functions.codes import DESCENTS
from blotter.operators.sql import (
    ANALYSIS_CLEANED,
    HOUR_OF_DAY,
    INCIDENTS_CTE,
    SOURCE,
    cleaned_column_exprs,
    clean_coordinate,
)
from blotter.schema import (
    CLEANED_COLUMNS,
    COLUMN_RENAMES,
    SOURCE_COLUMNS,
    CLEANED_TO_SOURCE,
    SOURCE_SCHEMA,
    STAGING_SCHEMA,
)
from blotter.sources.sql import EXPORT_CTES, FEED_CTES, try_cast_sql

_ETL = cleaned_column_exprs(etl=True)
_ANALYSIS = cleaned_column_exprs(etl=False)


def _union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def _null_pct(expression: str) -> str:
    return f"100 * count(*) FILTER (({expression}) IS NULL) / nullif(count(*), 0)"


def _null_pct_after(source_col: str) -> str:
    is_retained = source_col in CLEANED_TO_SOURCE.values()
    return (
        _null_pct(_ETL[COLUMN_RENAMES.get(source_col, source_col)])
        if is_retained
        else "NULL::DOUBLE"
    )


DEDUP_AUDIT = f"""
SELECT (SELECT count(*) FROM staged_reports) AS rows_before, count(*) AS rows_after,
       coalesce(sum(copies - 1), 0)::BIGINT AS rows_removed,
       count(*) FILTER (copies > 1) AS repeated_incidents, 28 AS column_count
FROM (SELECT count(*) AS copies FROM staged_reports GROUP BY {SOURCE})
"""

NULL_PROFILE = f"WITH {INCIDENTS_CTE} " + _union_all(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count({field.name}) AS non_null, {_null_pct(field.name)} AS null_pct_before,
               {_null_pct_after(field.name)} AS null_pct_after
        FROM incident"""
    for field in SOURCE_SCHEMA
)

_MEASURES = {
    "part_1_2": "part_1_2",
    "crime_code": "crm_cd",
    "victim_age": "vict_age",
    "latitude": clean_coordinate("lat"),
    "longitude": clean_coordinate("lon"),
    "time_occurred": HOUR_OF_DAY,
    "date_reported": "date_rptd - DATE '1970-01-01'",
    "date_occurred": "date_occ - DATE '1970-01-01'",
}
DESCRIBE_NUMERIC = f"WITH {INCIDENTS_CTE} " + _union_all(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean_value,
               if('{name}' LIKE 'date%', NULL, stddev_samp(x)) AS std_dev, min(x) AS min_value,
               quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT ({expression})::DOUBLE AS x FROM incident)"""
    for name, expression in _MEASURES.items()
)

CODE_VALUE_COUNTS = f"WITH {INCIDENTS_CTE} " + _union_all(
    f"""SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS incidents
        FROM incident GROUP BY {name}"""
    for name in ("vict_descent", "vict_sex", "status_desc", "crm_cd_desc")
)

DISTINCT_COUNTS = f"WITH cleaned AS (SELECT {ANALYSIS_CLEANED} FROM staged_reports) " + _union_all(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values FROM cleaned"
    for name in CLEANED_COLUMNS
)

CLEANING_DIFFERENCES = f"WITH {INCIDENTS_CTE} " + _union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS incidents,
               count(*) FILTER (({_ETL[name]}) IS DISTINCT FROM ({_ANALYSIS[name]})) AS differing
        FROM incident""" for name in CLEANED_COLUMNS
)

LABEL_SPELLINGS = f"WITH {INCIDENTS_CTE} " + _union_all(
    f"""SELECT '{name}' AS column_name, {name} AS raw_value, {_ETL[COLUMN_RENAMES[name]]} AS etl_label,
               {_ANALYSIS[COLUMN_RENAMES[name]]} AS analysis_label, count(*) AS incidents
        FROM incident GROUP BY {name}"""
    for name in ("crm_cd_desc", "weapon_desc", "premis_desc")
)

_PROBLEMS = {
    "no_report_number": "dr_no IS NULL",
    "no_date": "date_rptd IS NULL OR date_occ IS NULL",
    "reported_early": "date_rptd < date_occ",
    "bad_time": f"{HOUR_OF_DAY} IS NULL",
    "bad_age": "vict_age < 0 OR vict_age > 100",
    "no_position": f"{clean_coordinate('lat')} IS NULL OR {clean_coordinate('lon')} IS NULL",
    "unlisted_gender": "vict_sex NOT IN ('M', 'F', 'X', 'H', '-')",
    "unlisted_descent": f"vict_descent NOT IN {tuple(DESCENTS)}",
}
INCIDENT_VALIDATION = _union_all(
    f"SELECT id, '{problem}' AS problem, dr_no FROM staged_reports WHERE {condition}"
    for problem, condition in _PROBLEMS.items()
)

_CHANGED = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in SOURCE_COLUMNS
)
REPORT_NUMBER_CONFLICTS = f"""
SELECT dr_no, count(DISTINCT row({SOURCE})) AS versions, count(*) AS staged_rows,
       max(id) AS last_id, concat_ws(',', {_CHANGED}) AS changed_columns
FROM staged_reports WHERE dr_no IS NOT NULL GROUP BY dr_no HAVING versions > 1
"""

_LABELLED = _union_all(
    f"""SELECT '{code}' AS code_column, {code}::VARCHAR AS code, {label} AS label, count(*) AS n
        FROM incident WHERE {code} IS NOT NULL GROUP BY {code}, {label}"""
    for code, label in [
        ("area", "area_name"),
        ("crm_cd", "crm_cd_desc"),
        ("premis_cd", "premis_desc"),
        ("status", "status_desc"),
        ("weapon_used_cd", "weapon_desc"),
    ]
)
CODE_LABEL_CONSISTENCY = f"""
WITH {INCIDENTS_CTE}
SELECT code_column, code, sum(n)::BIGINT AS incidents, count(label) AS labels,
       first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL) AS main_label,
       (sum(n) - coalesce(max(n) FILTER (label IS NOT NULL), 0))::BIGINT AS deviating
FROM ({_LABELLED}) GROUP BY code_column, code
"""

SOURCE_WINDOW_COUNTS = """
WITH run AS (
    SELECT run_date::DATE AS run_date, (run_date - INTERVAL 1 MONTH)::DATE AS window_start
    FROM (SELECT unnest(generate_series(min(date_rptd), max(date_rptd), INTERVAL 1 DAY)) AS run_date
          FROM staged_reports)
)
SELECT run_date, window_start, count(id) AS window_rows, count(id) // 50000 + 1 AS pages,
       (SELECT count(*) FROM staged_reports) AS total_rows
FROM run LEFT JOIN staged_reports ON date_rptd BETWEEN window_start AND run_date
GROUP BY run_date, window_start
"""

_WINDOW_ROWS = """(
    SELECT last_day(date_rptd) + 1 AS run_date, * FROM staged_reports WHERE date_rptd IS NOT NULL
    UNION ALL SELECT date_rptd, * FROM staged_reports WHERE day(date_rptd) = 1
)"""

RUN_SUMMARIES = f"""
SELECT run_date, count(*) AS staged_rows, min(date_occ) AS first_date, max(date_occ) AS last_date,
       (last_date - first_date)::INT AS span_days, count(DISTINCT row({SOURCE})) AS incidents,
       incidents // nullif(span_days, 0) AS per_day
FROM {_WINDOW_ROWS} GROUP BY run_date
"""

_KEPT = " + ".join(f"(count({name}) > 0)::INT" for name in STAGING_SCHEMA.names)
_EMPTY = ", ".join(
    f"if(count({name}) = 0, '{name}', NULL)" for name in STAGING_SCHEMA.names
)
DROP_EMPTY_COLUMNS = f"""
SELECT run_date, count(*) AS row_count, {_KEPT} AS kept_columns,
       concat_ws(',', {_EMPTY}) AS dropped_columns
FROM {_WINDOW_ROWS} GROUP BY run_date
"""

EXTRACT_COMPLETENESS_AUDIT = f"""
WITH {FEED_CTES},
count_call AS (
    SELECT extract_id, {try_cast_sql("(document ->> '$[0].count')", "bigint")} AS announced,
           if(batch_size > 0, announced // batch_size + 1, NULL) AS pages_expected
    FROM reply WHERE page_no IS NULL AND NOT failed
    QUALIFY row_number() OVER (PARTITION BY extract_id ORDER BY reply_id) = 1
),
received AS (
    SELECT extract_id, count(*) FILTER (failed) AS failed_replies,
           count(DISTINCT page_no) FILTER (NOT failed) AS pages_received
    FROM reply GROUP BY extract_id
),
content AS (
    SELECT extract_id, count(*) AS all_rows, count(DISTINCT row({SOURCE})) AS different_rows
    FROM text_record GROUP BY extract_id
)
SELECT extract_id, failed_replies, announced, pages_expected, pages_received,
       coalesce(all_rows, 0) AS records, coalesce(different_rows, 0) AS distinct_records,
       coalesce(failed_replies = 0 AND pages_received = pages_expected
                AND distinct_records = announced, false) AS complete
FROM received LEFT JOIN count_call USING (extract_id) LEFT JOIN content USING (extract_id)
"""

FEED_FIELD_VALIDATION = f"""
WITH {FEED_CTES},
field AS (
    SELECT run_date, field_name, json_extract_string(object, '$."' || field_name || '"') AS text,
           field_name IN {SOURCE_COLUMNS} AS known
    FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM page_object)
),
checked AS (
    SELECT *,
        CASE WHEN field_name IN ('date_rptd', 'date_occ') THEN {try_cast_sql("text", "date")} IS NULL
             WHEN field_name IN ('lat', 'lon') THEN {try_cast_sql("text", "double")} IS NULL
             WHEN field_name IN ('part_1_2', 'crm_cd', 'vict_age')
                 THEN {try_cast_sql("text", "int")} IS NULL END AS misfit,
        CASE WHEN field_name IN ('dr_no', 'area', 'vict_sex') THEN 10
             WHEN field_name = 'vict_descent' THEN 20 WHEN field_name = 'rpt_dist_no' THEN 30
             WHEN field_name = 'time_occ' THEN 50 ELSE 255 END AS width
    FROM field WHERE text IS NOT NULL
)
SELECT run_date, field_name, known, count(*) AS present, count(*) FILTER (misfit) AS unconvertible,
       count(*) FILTER (known AND misfit IS NULL AND length(text) > width) AS too_long
FROM checked GROUP BY run_date, field_name, known
"""

FEED_STAGING_RECONCILE = f"""
WITH {FEED_CTES},
fed AS (SELECT DISTINCT {SOURCE} FROM sound_record),
classed AS (
    SELECT date_rptd, 'stored' AS class
    FROM (FROM fed INTERSECT SELECT {SOURCE} FROM staged_reports)
    UNION ALL
    SELECT date_rptd, if(dr_no IN (SELECT dr_no FROM staged_reports), 'amended', 'missing')
    FROM (FROM fed EXCEPT SELECT {SOURCE} FROM staged_reports)
),
unfed AS (
    SELECT date_rptd, count(DISTINCT dr_no) AS reports
    FROM staged_reports ANTI JOIN fed USING (dr_no) GROUP BY date_rptd
)
SELECT date_rptd, count(*) AS feed_rows, count(*) FILTER (class = 'stored') AS stored,
       count(*) FILTER (class = 'amended') AS amended,
       count(*) FILTER (class = 'missing') AS missing, coalesce(max(reports), 0) AS staged_only
FROM classed LEFT JOIN unfed USING (date_rptd) WHERE date_rptd IS NOT NULL GROUP BY date_rptd
"""

_BLANKED = " + ".join(
    f"count({field.name}) - count({try_cast_sql(field.name, field.dataType.simpleString())})"
    for field in SOURCE_SCHEMA
)
EXPORT_FILE_AUDIT = f"""
WITH {EXPORT_CTES},
seen AS (
    SELECT file_id, count(*) AS data_lines, count(*) FILTER (line_text = '') AS empty_lines
    FROM split_line GROUP BY file_id
),
kept AS (SELECT file_id, count(*) AS lines, {_BLANKED} AS blanked FROM text_line GROUP BY file_id)
SELECT file_id, data_lines, coalesce(lines, 0) AS well_formed, empty_lines,
       data_lines - well_formed - empty_lines AS broken_lines,
       coalesce(blanked, 0) AS unconvertible_values
FROM seen LEFT JOIN kept USING (file_id)
"""

_NARROWEST = " ".join(
    f"WHEN count({try_cast_sql('text', name)}) = count(text) THEN '{name}'"
    for name in ("int", "bigint", "double", "date")
)
CSV_INFERRED_TYPES = f"""
WITH {EXPORT_CTES}
SELECT file_id, column_name, count(text) AS filled,
       CASE WHEN count(text) = 0 THEN 'string' {_NARROWEST} ELSE 'string' END AS inferred_type,
       inferred_type IN ('int', 'bigint', 'double')
           AND bool_or(regexp_matches(text, '^0[0-9]')) AS loses_zeros
FROM text_line UNPIVOT INCLUDE NULLS (text FOR column_name IN ({SOURCE}))
GROUP BY file_id, column_name
"""
