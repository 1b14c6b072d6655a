"""Report entry points. Each builds one report from the staged reports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.reports import dashboard, delays, offences, periods, places, victims
from blotter.scratch import checkpoint
from blotter.sources.tables import staged_reports
from blotter.workspace import Workspace


def victim_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents separately by victim age group, gender and descent."""
    return victims.compute_victim_distributions(staged_reports(spark, data_dir))


def hour_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by hour of day for male and female victims."""
    return victims.count_by_hour_and_gender(staged_reports(spark, data_dir))


def hour_by_top_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by hour of day for the top 10 victim descents."""
    return victims.count_by_hour_and_descent(staged_reports(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of victim age per gender, using five-year bins."""
    return victims.compute_age_histogram(staged_reports(spark, data_dir))


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of victim age per gender to overlay on the histogram."""
    return victims.estimate_age_density(staged_reports(spark, data_dir))


def area_by_top_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by area for the top 3 victim descents."""
    return victims.count_by_area_and_descent(staged_reports(spark, data_dir))


def descent_top_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of the top 5 victim descents, grouping the rest into one row."""
    return victims.compute_descent_shares(staged_reports(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by day of occurrence."""
    return periods.count_by_day(staged_reports(spark, data_dir))


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by week of occurrence."""
    return periods.count_by_week(staged_reports(spark, data_dir))


def span_and_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total incident count, the date span in days and the daily rate."""
    return periods.compute_span_and_rate(staged_reports(spark, data_dir))


def slot_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by two-hour slot and month, and write the long and pivoted tables."""
    workspace = Workspace.fresh(spark)
    slot_counts = periods.count_by_time_slot(staged_reports(spark, data_dir))
    stored_counts = workspace.table("slot_counts").replace(slot_counts)
    workspace.table("slots_by_month").replace(
        periods.pivot_slots_by_month(stored_counts)
    )
    return stored_counts


def year_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot incident counts to year rows and month columns, and write the transpose as a table."""
    counts = checkpoint(periods.count_by_month(staged_reports(spark, data_dir)))
    Workspace.fresh(spark).table("months_by_year").replace(
        periods.pivot_months_by_year(counts)
    )
    return periods.pivot_years_by_month(counts)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each offence's monthly count."""
    return periods.compute_year_over_year(staged_reports(spark, data_dir))


def rolling_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily incidents per district, with rolling 7-day and 28-day totals."""
    return periods.compute_rolling_counts(staged_reports(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 areas by incident count."""
    return offences.get_top_labels(staged_reports(spark, data_dir), "area_name", 10)


def top_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 offences by incident count."""
    return offences.get_top_labels(
        staged_reports(spark, data_dir), "crime_description", 10
    )


def top_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 weapons by incident count."""
    return offences.get_top_labels(
        staged_reports(spark, data_dir), "weapon_description", 10
    )


def premises_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 premises types, with counts to use as word cloud weights."""
    return offences.get_top_labels(
        staged_reports(spark, data_dir), "crime_location", 200
    )


def top_crimes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily incident rate for the top 15 offences."""
    return offences.compute_daily_rates(staged_reports(spark, data_dir))


def frequency_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, percentage and cumulative percentage for each offence."""
    return offences.compute_offence_shares(staged_reports(spark, data_dir))


def pareto_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent offences whose cumulative share of incidents is at most 75%."""
    return offences.compute_offence_shares(
        staged_reports(spark, data_dir), up_to_pct=75
    )


def district_top_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 offences in each reporting district."""
    return offences.get_top_offences_by_district(staged_reports(spark, data_dir))


def modus_operandi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 modus operandi codes for each offence, with their share and lift."""
    return offences.profile_mo_codes(staged_reports(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents into a cube over area, offence and year."""
    return dashboard.cube(staged_reports(spark, data_dir))


def delay_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting delay distribution for each of the top 15 offences."""
    return delays.compute_delay_distribution(staged_reports(spark, data_dir))


def case_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each case status within each reporting delay category."""
    return delays.compute_status_distribution(staged_reports(spark, data_dir))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90, p99 and maximum reporting delay by offence and year."""
    return delays.compute_delay_percentiles(staged_reports(spark, data_dir))


def reporting_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative incident counts by month of occurrence and reporting lag."""
    return delays.build_lag_triangle(staged_reports(spark, data_dir))


def monthly_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's final incident count, accounting for late-arriving reports."""
    return delays.nowcast_monthly_counts(staged_reports(spark, data_dir))


def map_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by grid cell and include each cell's most frequent offence."""
    return places.count_by_grid_cell(staged_reports(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of grid cells with above-average incident counts."""
    return places.find_hotspots(staged_reports(spark, data_dir))


def near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of incidents of the same offence that are close in space and time."""
    return places.find_near_repeats(staged_reports(spark, data_dir))


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with multiple incidents and count the repeats within 30 days."""
    return places.find_repeat_addresses(staged_reports(spark, data_dir))
