"""Incident counts and trends by time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, try_divide, unix_date

from blotter.functions.times import TIME_SLOTS, time_slot_label, time_slot_index
from blotter.operators import grids, profiling, series
from blotter.operators.dates import collect_distinct_dates
from blotter.operators.incidents import count_incidents, incidents


def filter_with_occurrence_date(staged_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null occurrence date."""
    return staged_df.filter(col("date_occ").isNotNull())


def count_by_day(staged_df: DataFrame) -> DataFrame:
    """Count incidents per day of occurrence. Days without incidents are omitted."""
    day = col("date_occurred")
    return count_incidents(
        filter_with_occurrence_date(staged_df), "date_occurred"
    ).select(
        day, F.year(day).alias("year_no"), F.month(day).alias("month_no"), "incidents"
    )


def count_by_week(staged_df: DataFrame) -> DataFrame:
    """Count incidents per week of occurrence (Monday to Sunday)."""
    return count_incidents(filter_with_occurrence_date(staged_df), "week_period")


def compute_span_and_rate(staged_df: DataFrame) -> DataFrame:
    """Return a single row with the incident count, date span and daily rate."""
    return incidents(staged_df, "date_occ").agg(
        *profiling.date_span_and_daily_rate("date_occ")
    )


def count_by_time_slot(staged_df: DataFrame) -> DataFrame:
    """Count incidents in every two-hour slot of each month with incidents, for a heat map."""
    slot = time_slot_index(col("time_occ")).alias("slot_no")
    counts_df = count_incidents(
        filter_with_occurrence_date(staged_df), "month_period", slot
    )
    return grids.complete_grid(
        counts_df, "month_period", "slot_no", range(len(TIME_SLOTS))
    ).select(
        "month_period",
        "slot_no",
        time_slot_label(col("slot_no")).alias("time_slot"),
        "incidents",
    )


def pivot_slots_by_month(counts_df: DataFrame) -> DataFrame:
    """Pivot `count_by_time_slot` output to a row per slot and a column per month, e.g. ``2020-01``."""
    column_names = {
        month: f"{month:%Y-%m}"
        for month in collect_distinct_dates(counts_df, "month_period")
    }
    return grids.crosstab(
        counts_df, ["slot_no", "time_slot"], "month_period", column_names
    )


def count_by_month(staged_df: DataFrame) -> DataFrame:
    """Count incidents per ``year_no`` and ``month_no`` of occurrence."""
    year = F.year("date_occ").alias("year_no")
    month = F.month("date_occ").alias("month_no")
    return count_incidents(filter_with_occurrence_date(staged_df), year, month)


def pivot_years_by_month(counts_df: DataFrame) -> DataFrame:
    """Pivot `count_by_month` output to a row per year and the columns ``m01`` to ``m12``."""
    column_names = {
        month: f"m{month:02d}" for month in range(1, series.MONTHS_PER_YEAR + 1)
    }
    return grids.crosstab(counts_df, ["year_no"], "month_no", column_names)


def pivot_months_by_year(counts_df: DataFrame) -> DataFrame:
    """Pivot `count_by_month` output to a row per month and a column per year, e.g. ``y2020``."""
    year_starts = collect_distinct_dates(
        counts_df, make_date("year_no", lit(1), lit(1))
    )
    column_names = {day.year: f"y{day.year}" for day in year_starts}
    return grids.crosstab(counts_df, ["month_no"], "year_no", column_names)


def compute_year_over_year(staged_df: DataFrame) -> DataFrame:
    """Compare each offence's count in each full month with the same month of the previous year."""
    keys = ["crime_description"]
    counts_df = count_incidents(staged_df, *keys, "month_period")
    prior_year_count = series.lag_months("incidents", series.MONTHS_PER_YEAR, keys)
    change_pct = try_divide(
        100 * (col("incidents") - col("year_before")), "year_before"
    )
    return (
        series.drop_last_months(series.fill_missing_months(counts_df, keys), keys)
        .select(
            *keys, "month_period", "incidents", prior_year_count.alias("year_before")
        )
        .withColumn("change_pct", change_pct)
    )


def compute_rolling_counts(
    staged_df: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Count incidents per district and day, with a trailing sum for each length in ``window_days``."""
    district = col("rpt_dist_no")
    daily_df = count_incidents(
        filter_with_occurrence_date(staged_df).filter(district.isNotNull()),
        district,
        "date_occurred",
    )
    district_window = Window.partitionBy(district).orderBy(unix_date("date_occurred"))
    return daily_df.withColumns(
        {
            f"last_{days}_days": F.sum("incidents").over(
                district_window.rangeBetween(1 - days, 0)
            )
            for days in window_days
        }
    )
