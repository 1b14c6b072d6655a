"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from blotter.operators.sql import (
    DELAY_DAYS,
    ETL_CLEANED,
    INCIDENTS_CTE,
    SOURCE,
    WEEK,
    clean_coordinate,
    filled,
)
from blotter.sources.sql import FEED_CTES

INCREMENTAL_INGEST = f"""
SELECT {ETL_CLEANED}
FROM (SELECT {SOURCE} FROM weekly_updates EXCEPT SELECT {SOURCE} FROM staged_reports)
"""

STREAM_FEED_TO_STAGING = f"WITH {FEED_CTES} SELECT DISTINCT {SOURCE} FROM feed_record"

STREAM_WEEKLY_AREA_COUNTS = f"""
WITH {INCIDENTS_CTE}
SELECT {filled("area")} AS area, {WEEK} AS week_period, count(*) AS incidents,
       count(*) FILTER ({DELAY_DAYS} > 30) AS late_reports
FROM incident WHERE date_occ IS NOT NULL GROUP BY 1, 2
"""

STREAM_CASE_STATUS = f"""
WITH event AS (
    SELECT DISTINCT dr_no, published_at, update_id, {filled("status_desc")} AS case_status
    FROM weekly_updates WHERE dr_no IS NOT NULL
),
step AS (
    SELECT *, row_number() OVER in_order AS place, lag(case_status) OVER in_order AS status_before
    FROM event WINDOW in_order AS (PARTITION BY dr_no ORDER BY published_at, update_id)
)
SELECT dr_no, count(*) AS updates, arg_min(case_status, place) AS first_status,
       arg_max(case_status, place) AS current_status, arg_max(update_id, place) AS last_update_id,
       count(*) FILTER (case_status <> status_before) AS status_changes
FROM step GROUP BY dr_no
"""

STREAM_RELEASE_MONITOR = f"""
SELECT release_week, count(*) AS deliveries, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (date_rptd IS NULL OR date_occ IS NULL) AS no_date,
       count(DISTINCT update_id)
           FILTER ({clean_coordinate("lat")} IS NULL OR {clean_coordinate("lon")} IS NULL) AS no_position,
       count(DISTINCT update_id) FILTER (release_week - date_rptd > 30) AS old_reports
FROM (SELECT *, date_trunc('week', make_timestamp(epoch_us(published_at)))::DATE AS release_week
      FROM weekly_updates)
GROUP BY release_week
"""
