"""DuckDB reference queries used to test the time series and closed-form forecasts."""

from blotter.operators.sql import INCIDENTS_CTE, MONTH


def _series_ctes(*keys: str) -> str:
    """Build the ``series`` and ``full_month`` CTEs. Use the constant key ``city`` for totals."""
    key_list = ", ".join(keys)
    return f"""
    {INCIDENTS_CTE},
    counted AS (
        SELECT {key_list}, {MONTH} AS month_period, count(*) AS n
        FROM (SELECT *, 0 AS city FROM incident) WHERE date_occ IS NOT NULL GROUP BY ALL
    ),
    span AS (
        SELECT DISTINCT {key_list}, min(month_period) OVER () AS first_month,
                                 max(month_period) OVER () AS last_month
        FROM counted
    ),
    cell AS (
        SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE
                  AS month_period
        FROM span WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
    ),
    series AS (
        SELECT *, date_diff('month', first_month, month_period) AS t, coalesce(n, 0) AS incidents
        FROM cell LEFT JOIN counted USING ({key_list}, month_period)
    ),
    full_month AS (FROM series WHERE month_period < last_month)"""


def _snap_to_zero(value: str) -> str:
    return f"if(abs({value}) < 1e-9, 0, {value})"


def _decomposition_sql(key: str) -> str:
    return f"""
    WITH {_series_ctes(key)},
    smoothed AS (
        SELECT *, if(date_diff('month', first_month, last_month) < 23, NULL,
            (sum(incidents) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
             + (lag(incidents, 6) OVER in_order + lead(incidents, 6) OVER in_order) / 2) / 12
        ) AS trend, month(month_period) AS month_no
        FROM series WINDOW in_order AS (PARTITION BY {key} ORDER BY t)
    ),
    season AS (
        SELECT {key}, month_no, effect - avg(effect) OVER (PARTITION BY {key}) AS centred
        FROM (SELECT {key}, month_no, avg(incidents - trend) AS effect FROM smoothed GROUP BY 1, 2)
    )
    SELECT {key}, month_period, incidents, trend, {_snap_to_zero("centred")} AS seasonal,
           {_snap_to_zero("incidents - trend - centred")} AS residual
    FROM smoothed JOIN season USING ({key}, month_no)"""


def _ar_fit_ctes(key: str) -> str:
    return f"""
    {_series_ctes(key)},
    lagged AS (
        SELECT *, lag(incidents) OVER in_order AS y1, lag(incidents, 2) OVER in_order AS y2
        FROM full_month WINDOW in_order AS (PARTITION BY {key} ORDER BY t)
    ),
    slope AS (
        SELECT {key}, coalesce(
            sum((incidents - y1) * (y1 - y2)) / nullif(sum((y1 - y2) * (y1 - y2)), 0), 0) AS phi
        FROM lagged GROUP BY {key}
    ),
    fit AS (
        SELECT *, y1 + phi * coalesce(y1 - y2, 0) AS fitted FROM lagged JOIN slope USING ({key})
    )"""


MONTHLY_SERIES = f"""
WITH {_series_ctes("area", "crm_cd")}
SELECT area, crm_cd, month_period, t::INT AS month_index, incidents FROM series
"""

AREA_MONTHLY_RATES = f"""
WITH {_series_ctes("area")}
SELECT area, month_period, incidents, residents,
       if(residents > 0, incidents / residents * 100000, NULL) AS rate_per_100k
FROM full_month LEFT JOIN area_residents USING (area)
"""

CITY_SEASONAL_DECOMPOSE = f"SELECT * EXCLUDE (city) FROM ({_decomposition_sql('city')})"

DISTRICT_SEASONAL_DECOMPOSE = _decomposition_sql("rpt_dist_no")

SEASONAL_ANOMALIES = f"""
SELECT area, month_period, incidents, residual, residual / deviation AS z_score
FROM (SELECT *, stddev_samp(residual) OVER (PARTITION BY area) AS deviation
      FROM ({_decomposition_sql("area")}))
WHERE deviation >= 1e-9 AND abs(residual) > 2.5 * deviation
"""

DISTRICT_AR_FORECAST = f"""
WITH RECURSIVE {_ar_fit_ctes("rpt_dist_no")},
ahead AS (
    SELECT rpt_dist_no, month_period, t, phi, incidents::DOUBLE AS y,
           coalesce(incidents - y1, 0)::DOUBLE AS d, 0 AS steps
    FROM fit WHERE month_period + INTERVAL 1 MONTH = last_month
    UNION ALL
    SELECT rpt_dist_no, last_day(month_period) + 1, t + 1, phi, y + phi * d, phi * d, steps + 1
    FROM ahead WHERE steps < 7
)
SELECT rpt_dist_no, month_period, t AS sl_no, incidents, phi,
       {_snap_to_zero("fitted")} AS prediction
FROM fit
UNION ALL
SELECT rpt_dist_no, month_period, t, NULL, phi, {_snap_to_zero("y")} FROM ahead WHERE steps > 0
"""

FORECAST_ACCURACY = f"""
WITH {_ar_fit_ctes("area")},
error AS (SELECT area, abs(incidents - fitted) / incidents AS share FROM fit WHERE incidents > 0)
SELECT area, count(share)::INT AS scored_months, 100 * avg(share) AS mape,
       round(100 - mape, 2) AS accuracy
FROM (SELECT DISTINCT area FROM series) LEFT JOIN error USING (area) GROUP BY area
"""
