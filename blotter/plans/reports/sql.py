"""Brute-force DuckDB SQL implementations of the reports, used as reference results in tests."""

from blotter.functions.codes import DELAY_CATEGORIES
from blotter.operators.sql import (
    AGE_GROUP,
    DELAY_DAYS,
    DELAY_CATEGORY,
    DESCENT,
    GENDER,
    HOUR_OF_DAY,
    INCIDENTS_CTE,
    MONTH,
    OFFENCE,
    SOURCE,
    WEEK,
    clean_address,
    clean_coordinate,
    clean_description,
    filled,
    clean_premises,
)


def _ranked_labels_sql(label_expr: str, name: str) -> str:
    return f"""
    SELECT label AS {name}, row_number() OVER (ORDER BY count(*) DESC, label)::INT AS rank_no,
           count(*) AS incidents
    FROM (SELECT {label_expr} AS label FROM incident) GROUP BY label"""


def _top_labels_sql(label_expr: str, name: str, count: int) -> str:
    return f"WITH {INCIDENTS_CTE} {_ranked_labels_sql(label_expr, name)} QUALIFY rank_no <= {count}"


_DESCENTS = f"descent AS ({_ranked_labels_sql(DESCENT, 'victim_descent')})"
_AGES = f"""victim AS (
    SELECT {GENDER} AS victim_gender, vict_age FROM incident WHERE vict_age <= 100 AND vict_age <> 0
)"""
_CATEGORIES = f"category AS (SELECT unnest({list(DELAY_CATEGORIES)}) AS delay_category)"
_POINTS = f"""point AS (
    SELECT min(id) AS id, dr_no, crm_cd, date_occ,
           round(lat * 10000) AS y, round(lon * 10000) AS x
    FROM staged_reports WHERE abs({clean_coordinate("lat")}) <= 90 AND abs({clean_coordinate("lon")}) <= 180
    GROUP BY {SOURCE}
)"""
_CELL = "floor(y / 50)::INT AS cell_y, floor(x / 50)::INT AS cell_x"

# Connected components: propagate the minimum node ID along edges until the labels converge.
_COMPONENTS = """component (node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM edge
    UNION ALL
    SELECT edge.b, min(changed.label)
    FROM component changed JOIN edge ON edge.a = changed.node
    JOIN recurring.component held ON held.node = edge.b
    WHERE changed.label < held.label GROUP BY edge.b
)"""

VICTIM_DISTRIBUTIONS = f"""
WITH {INCIDENTS_CTE}
SELECT 'age_group' AS dimension, {AGE_GROUP} AS label, count(*) AS incidents
FROM incident GROUP BY 2
UNION ALL SELECT 'victim_gender', {GENDER}, count(*) FROM incident GROUP BY 2
UNION ALL SELECT 'victim_descent', {DESCENT}, count(*) FROM incident GROUP BY 2
"""

HOUR_BY_GENDER = f"""
WITH {INCIDENTS_CTE}
SELECT {HOUR_OF_DAY} AS hour_of_day, {GENDER} AS victim_gender, count(*) AS incidents
FROM incident WHERE hour_of_day IS NOT NULL AND victim_gender IN ('Male', 'Female') GROUP BY 1, 2
"""

HOUR_BY_TOP_DESCENT = f"""
WITH {INCIDENTS_CTE}, {_DESCENTS}
SELECT victim_descent, {HOUR_OF_DAY} AS hour_of_day, count(*) AS incidents, rank_no AS descent_rank
FROM incident JOIN descent ON victim_descent = {DESCENT}
WHERE rank_no <= 10 AND hour_of_day IS NOT NULL GROUP BY 1, 2, 4
"""

AGE_HISTOGRAM = f"""
WITH {INCIDENTS_CTE}, {_AGES}
SELECT victim_gender, start::INT AS bin_start, (start + 5)::INT AS bin_end,
       count(*) FILTER (vict_age BETWEEN start AND if(start = 90, 95, start + 4)) AS incidents
FROM (SELECT *, unnest(range(0, 95, 5)) AS start FROM victim) GROUP BY victim_gender, start
"""

AGE_DENSITY = f"""
WITH {INCIDENTS_CTE}, {_AGES},
kernel AS (
    SELECT *, nullif(stddev_samp(vict_age) OVER gender, 0) * pow(count(*) OVER gender, -0.2) AS h,
           min(vict_age::BIGINT) OVER () AS low, max(vict_age) OVER () AS high
    FROM victim WINDOW gender AS (PARTITION BY victim_gender)
),
curve AS (
    SELECT victim_gender, point_no, age, count(*) FILTER (vict_age BETWEEN 0 AND 95) AS binned,
           avg(exp(-0.5 * pow((age - vict_age) / h, 2)) / h / sqrt(2 * pi())) AS height
    FROM (SELECT *, low + (high - low) * point_no / 199 AS age
          FROM (SELECT *, unnest(range(200))::INT AS point_no FROM kernel))
    GROUP BY victim_gender, point_no, age
)
SELECT victim_gender, point_no, age, if(height < 1e-12, 0, height) AS density,
       density * 5 * binned AS scaled
FROM curve
"""

AREA_BY_TOP_DESCENT = f"""
WITH {INCIDENTS_CTE}, {_DESCENTS},
cell AS (
    SELECT {filled("area_name")} AS area_name, victim_descent, count(*) AS incidents
    FROM incident JOIN descent ON victim_descent = {DESCENT} WHERE rank_no <= 3 GROUP BY 1, 2
)
SELECT *, dense_rank() OVER (ORDER BY area_total DESC, area_name)::INT AS area_rank
FROM (SELECT *, sum(incidents) OVER (PARTITION BY area_name)::BIGINT AS area_total FROM cell)
"""

DESCENT_TOP_WITH_OTHER = f"""
WITH {INCIDENTS_CTE}, {_DESCENTS},
slice AS (
    SELECT rank_no, victim_descent, incidents FROM descent WHERE rank_no <= 5
    UNION ALL
    SELECT 6, 'Others Races', coalesce(sum(incidents), 0)::BIGINT FROM descent WHERE rank_no > 5
)
SELECT *, (2000 * incidents // nullif(sum(incidents) OVER (), 0) + 1) // 2 / 10 AS pct FROM slice
"""

DAILY_COUNTS = f"""
WITH {INCIDENTS_CTE}
SELECT date_occ AS date_occurred, year(date_occ)::INT AS year_no, month(date_occ)::INT AS month_no,
       count(*) AS incidents
FROM incident WHERE date_occ IS NOT NULL GROUP BY date_occ
"""

WEEKLY_COUNTS = f"""
WITH {INCIDENTS_CTE}
SELECT {WEEK} AS week_period, count(*) AS incidents
FROM incident WHERE date_occ IS NOT NULL GROUP BY 1
"""

SPAN_AND_DAILY_RATE = f"""
WITH {INCIDENTS_CTE}
SELECT min(date_occ) AS first_date, max(date_occ) AS last_date,
       (last_date - first_date)::INT AS span_days, count(*) AS incidents,
       incidents // nullif(span_days, 0) AS per_day
FROM incident
"""

SLOT_MONTH_MATRIX = f"""
WITH {INCIDENTS_CTE}
SELECT month_period, slot_no, concat(2 * slot_no, '-', 2 * slot_no + 2) AS time_slot,
       count(*) FILTER (hour // 2 = slot_no) AS incidents
FROM (SELECT {MONTH} AS month_period, {HOUR_OF_DAY} AS hour, unnest(range(12))::INT AS slot_no
      FROM incident WHERE date_occ IS NOT NULL)
GROUP BY month_period, slot_no
"""

_MONTH_CELLS = ", ".join(
    f"nullif(count(*) FILTER (month(date_occ) = {month}), 0) AS m{month:02d}"
    for month in range(1, 13)
)
YEAR_MONTH_CROSSTAB = f"""
WITH {INCIDENTS_CTE}
SELECT year(date_occ)::INT AS year_no, {_MONTH_CELLS}
FROM incident WHERE date_occ IS NOT NULL GROUP BY 1
"""

YEAR_OVER_YEAR_CHANGE = f"""
WITH {INCIDENTS_CTE},
counted AS (
    SELECT {OFFENCE} AS crime_description, {MONTH} AS month_period, count(*) AS n
    FROM incident WHERE date_occ IS NOT NULL GROUP BY 1, 2
),
cell AS (
    SELECT DISTINCT crime_description, unnest(months)::DATE AS month_period
    FROM (SELECT *, range(min(month_period) OVER (), max(month_period) OVER (), INTERVAL 1 MONTH)
                    AS months FROM counted)
)
SELECT crime_description, month_period, coalesce(n, 0) AS incidents,
       lag(coalesce(n, 0), 12) OVER (PARTITION BY crime_description ORDER BY month_period)
           AS year_before,
       100 * (incidents - year_before) / nullif(year_before, 0) AS change_pct
FROM cell LEFT JOIN counted USING (crime_description, month_period)
"""

ROLLING_DISTRICT_COUNTS = f"""
WITH {INCIDENTS_CTE},
day AS (SELECT DISTINCT rpt_dist_no, date_occ AS date_occurred FROM incident)
SELECT rpt_dist_no, date_occurred, count(*) FILTER (date_occ = date_occurred) AS incidents,
       count(*) FILTER (date_occ > date_occurred - 7) AS last_7_days, count(*) AS last_28_days
FROM day JOIN incident USING (rpt_dist_no)
WHERE date_occ BETWEEN date_occurred - 27 AND date_occurred GROUP BY 1, 2
"""

TOP_AREAS = _top_labels_sql(filled("area_name"), "area_name", 10)

TOP_CRIMES = _top_labels_sql(OFFENCE, "crime_description", 10)

TOP_WEAPONS = _top_labels_sql(
    clean_description(filled("weapon_desc")), "weapon_description", 10
)

PREMISES_WEIGHTS = _top_labels_sql(clean_premises(), "crime_location", 200)

TOP_CRIMES_PER_DAY = f"""
SELECT *,
       incidents / (SELECT nullif(max(date_occ) - min(date_occ), 0) FROM staged_reports) AS per_day
FROM ({_top_labels_sql(OFFENCE, "crime_description", 15)})
"""

FREQUENCY_SHARES = f"""
WITH {INCIDENTS_CTE}
SELECT *, 100 * incidents / sum(incidents) OVER () AS pct,
       100 * sum(incidents) OVER (ORDER BY rank_no) / sum(incidents) OVER () AS cumulative_pct
FROM ({_ranked_labels_sql(OFFENCE, "crime_description")})
"""

PARETO_CUT = f"""
{FREQUENCY_SHARES} QUALIFY 4 * sum(incidents) OVER (ORDER BY rank_no) <= 3 * sum(incidents) OVER ()
"""

DISTRICT_TOP_CRIMES = f"""
WITH {INCIDENTS_CTE},
cell AS (
    SELECT rpt_dist_no, {OFFENCE} AS crime_description, count(*) AS incidents
    FROM incident WHERE rpt_dist_no IS NOT NULL GROUP BY 1, 2
)
SELECT rpt_dist_no,
       row_number() OVER (PARTITION BY rpt_dist_no ORDER BY incidents DESC, crime_description)::INT
           AS rank_no,
       crime_description, incidents,
       incidents / sum(incidents) OVER (PARTITION BY rpt_dist_no) AS share
FROM cell QUALIFY rank_no <= 3
"""

MODUS_OPERANDI_PROFILE = f"""
WITH mention AS (
    SELECT DISTINCT id, crm_cd, method_code
    FROM (SELECT min(id) AS id, crm_cd, unnest(string_split(mocodes, ' ')) AS method_code
          FROM staged_reports GROUP BY {SOURCE})
    WHERE crm_cd IS NOT NULL AND method_code <> ''
),
cell AS (
    SELECT DISTINCT crm_cd, method_code,
           count(*) OVER (PARTITION BY crm_cd, method_code) AS incidents,
           count(DISTINCT id) OVER (PARTITION BY crm_cd) AS of_offence,
           count(*) OVER (PARTITION BY method_code) / count(DISTINCT id) OVER () AS overall_share
    FROM mention
)
SELECT crm_cd,
       row_number() OVER (PARTITION BY crm_cd ORDER BY incidents DESC, method_code)::INT AS rank_no,
       method_code, incidents, incidents / of_offence AS share, share / overall_share AS lift
FROM cell QUALIFY rank_no <= 5
"""

DASHBOARD_CUBE = f"""
WITH {INCIDENTS_CTE}
SELECT area_name, crime_description, year_no, count(*) AS incidents,
       count(weapon_desc) AS with_weapon, count(DISTINCT dr_no) AS reports,
       avg({DELAY_DAYS}) FILTER ({DELAY_DAYS} >= 0) AS mean_delay
FROM (SELECT * REPLACE ({filled("area_name")} AS area_name), {OFFENCE} AS crime_description,
             year(date_occ)::INT AS year_no
      FROM incident WHERE date_occ IS NOT NULL)
GROUP BY CUBE (area_name, crime_description, year_no) HAVING count(*) > 0
"""

DELAY_MIX = f"""
WITH {INCIDENTS_CTE}, {_CATEGORIES},
leader AS ({_ranked_labels_sql(OFFENCE, "crime_description")} QUALIFY rank_no <= 15)
SELECT crime_description, delay_category, count(*) FILTER (own = delay_category) AS incidents,
       count(*) FILTER (own = delay_category) / nullif(count(own), 0) AS share
FROM (SELECT {OFFENCE} AS crime_description, {DELAY_CATEGORY} AS own FROM incident)
JOIN leader USING (crime_description), category
GROUP BY crime_description, delay_category
"""

CASE_STATUS_MIX = f"""
WITH {INCIDENTS_CTE}, {_CATEGORIES}
SELECT *, incidents / nullif(sum(incidents) OVER (PARTITION BY delay_category), 0) AS share
FROM (SELECT delay_category, {filled("status_desc")} AS case_status,
             count(*) FILTER ({DELAY_CATEGORY} = delay_category) AS incidents
      FROM incident, category WHERE {DELAY_DAYS} >= 0 GROUP BY 1, 2)
"""

DELAY_PERCENTILES = f"""
WITH {INCIDENTS_CTE}
SELECT {OFFENCE} AS crime_description, year(date_occ)::INT AS year_no, count(*) AS incidents,
       quantile_cont({DELAY_DAYS}, 0.5) AS p50, quantile_cont({DELAY_DAYS}, 0.9) AS p90,
       quantile_cont({DELAY_DAYS}, 0.99) AS p99, max({DELAY_DAYS}) AS max_delay
FROM incident WHERE {DELAY_DAYS} >= 0 GROUP BY 1, 2
"""

REPORTING_LAG_TRIANGLE = f"""
WITH {INCIDENTS_CTE}
SELECT *,
       sum(incidents) OVER (PARTITION BY month_period ORDER BY lag_months)::BIGINT AS known_so_far,
       known_so_far / sum(incidents) OVER (PARTITION BY month_period) AS known_share
FROM (SELECT {MONTH} AS month_period, date_diff('month', date_occ, date_rptd)::INT AS lag_months,
             count(*) AS incidents
      FROM incident WHERE date_rptd >= date_occ GROUP BY 1, 2)
"""

MONTHLY_NOWCAST = f"""
WITH {INCIDENTS_CTE},
busy AS (
    SELECT date_trunc('month', date_rptd) AS month FROM incident WHERE date_rptd >= date_occ
    GROUP BY 1 QUALIFY 10 * count(*) >= sum(count(*) * count(*)) OVER () / sum(count(*)) OVER ()
),
known AS (
    SELECT {MONTH} AS month_period, date_diff('month', date_occ, date_rptd) AS lag,
           date_diff('month', date_occ, (SELECT max(month) FROM busy))::INT - 1 AS months_observed
    FROM incident WHERE date_rptd >= date_occ AND lag <= months_observed
),
growth AS (
    SELECT step, count(*) FILTER (lag < step) / nullif(count(*) FILTER (lag <= step), 0) AS share
    FROM (SELECT lag, unnest(range(1, months_observed + 1)) AS step FROM known) GROUP BY step
)
SELECT *, reported / nullif(completeness, 0) AS expected_incidents
FROM (SELECT month_period, months_observed, count(*) AS reported,
             (SELECT coalesce(product(share), 1) FROM growth WHERE step > months_observed)
                 AS completeness
      FROM known GROUP BY month_period, months_observed)
"""

MAP_GRID_COUNTS = f"""
WITH {_POINTS}
SELECT cell_y, cell_x, sum(n)::BIGINT AS incidents,
       first(crm_cd ORDER BY n DESC, crm_cd) FILTER (crm_cd IS NOT NULL) AS top_crm_cd
FROM (SELECT {_CELL}, crm_cd, count(*) AS n FROM point GROUP BY 1, 2, 3) GROUP BY 1, 2
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {_POINTS},
dense AS (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS node
    FROM (SELECT {_CELL}, count(*) AS n FROM point GROUP BY 1, 2) QUALIFY n > avg(n) OVER ()
),
edge AS (
    SELECT a.node AS a, b.node AS b
    FROM dense a JOIN dense b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
{_COMPONENTS}
SELECT arg_min(cell_y, node) AS cell_y, arg_min(cell_x, node) AS cell_x, count(*) AS cells,
       sum(n)::BIGINT AS incidents, max(n) AS peak_incidents
FROM dense JOIN component USING (node) GROUP BY label
"""

NEAR_REPEAT_CHAINS = f"""
WITH RECURSIVE {_POINTS},
edge AS (
    SELECT a.id AS a, b.id AS b
    FROM point a JOIN point b ON a.crm_cd = b.crm_cd
        AND b.date_occ BETWEEN a.date_occ - 7 AND a.date_occ + 7
        AND b.y BETWEEN a.y - 10 AND a.y + 10 AND b.x BETWEEN a.x - 10 AND a.x + 10
),
{_COMPONENTS}
SELECT label AS chain_id, crm_cd, count(DISTINCT dr_no) AS reports, count(*) AS incidents,
       min(date_occ) AS first_date, max(date_occ) AS last_date
FROM point JOIN component ON node = id GROUP BY label, crm_cd HAVING reports > 1
"""

REPEAT_ADDRESSES = f"""
WITH {INCIDENTS_CTE},
visit AS (
    SELECT *, date_occ - lag(date_occ) OVER (PARTITION BY street_address ORDER BY date_occ) AS gap
    FROM (SELECT {clean_address()} AS street_address, date_occ
          FROM incident WHERE location IS NOT NULL AND date_occ IS NOT NULL)
)
SELECT street_address, count(*) AS incidents, min(date_occ) AS first_date,
       max(date_occ) AS last_date, count(*) FILTER (gap <= 30) AS quick_repeats
FROM visit GROUP BY street_address HAVING count(*) > 1
"""
