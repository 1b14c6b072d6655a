"""Reports on the delay between an incident occurring and being reported."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    product,
    sequence,
    try_divide,
)

from blotter.functions.codes import DELAY_CATEGORIES
from blotter.functions.times import month_index, report_delay_days
from blotter.operators import grids, profiling, ranking
from blotter.operators.incidents import count_incidents
from blotter.runs import as_date
from blotter.scratch import checkpoint

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def filter_valid_delays(staged_df: DataFrame) -> DataFrame:
    """Keep rows that have both dates and were reported on or after the occurrence date."""
    return staged_df.filter(report_delay_days() >= 0)


def compute_delay_distribution(staged_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Compute the share of each delay category for the ``top_n`` most frequent offences."""
    counts_df = count_incidents(staged_df, "crime_description", "delay_category")
    top_offences_df = ranking.filter_top_k(counts_df, "crime_description", top_n)
    return grids.category_shares(
        top_offences_df, "crime_description", "delay_category", DELAY_CATEGORIES
    )


def compute_status_distribution(staged_df: DataFrame) -> DataFrame:
    """Compute the share of each case status within each delay category."""
    counts_df = count_incidents(
        filter_valid_delays(staged_df), "delay_category", "case_status"
    )
    grid_df = checkpoint(
        grids.complete_grid(
            counts_df, "case_status", "delay_category", DELAY_CATEGORIES
        )
    )
    return grids.with_share(grid_df, grid_df, "delay_category")


def compute_delay_percentiles(staged_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay in days, per offence and year of occurrence.

    Percentiles are derived from a histogram, so each group has only one row per distinct delay.
    """
    year = F.year("date_occ").alias("year_no")
    counts_df = count_incidents(
        filter_valid_delays(staged_df), "crime_description", year, "delay"
    )
    keys = ["crime_description", "year_no"]
    group_window = Window.partitionBy(*keys)
    incident_count = F.sum("incidents")
    return (
        counts_df.withColumn(
            "running", incident_count.over(group_window.orderBy("delay"))
        )
        .withColumn("total", incident_count.over(group_window))
        .groupBy(*keys)
        .agg(
            incident_count.alias("incidents"),
            *(
                profiling.quantile("delay", p).alias(name)
                for name, p in PERCENTILES.items()
            ),
            F.max("delay").alias("max_delay"),
        )
    )


def build_lag_triangle(staged_df: DataFrame) -> DataFrame:
    """Compute cumulative incident counts and shares by occurrence month and reporting lag in months."""
    lag = (month_index("date_rptd") - month_index("date_occ")).alias("lag_months")
    month_window = Window.partitionBy("month_period")
    running_total = F.sum("incidents").over(month_window.orderBy("lag_months"))
    return count_incidents(
        filter_valid_delays(staged_df), "month_period", lag
    ).withColumns(
        {
            "known_so_far": running_total,
            "known_share": running_total / F.sum("incidents").over(month_window),
        }
    )


def nowcast_monthly_counts(
    staged_df: DataFrame, as_of: date | str | None = None
) -> DataFrame:
    """Estimate each month's final incident count, including late reports (chain-ladder method).

    Only reports made before the month of ``as_of`` are used. It defaults to the latest month with
    at least 10% of the typical report volume, which is robust to outlier dates. A month's
    ``completeness`` is the share that older months had reached at the same ``months_observed``.
    """
    triangle_df = checkpoint(build_lag_triangle(staged_df))
    last_full_month = (
        month_index(lit(as_date(as_of))) if as_of else _infer_current_month(triangle_df)
    ) - 1
    months_observed = col("months_observed")
    triangle_df = triangle_df.withColumn(
        "months_observed", last_full_month - month_index("month_period")
    )
    triangle_df = triangle_df.filter(col("lag_months") <= months_observed)

    # For the months that have reached each lag, compute the share already reported a month earlier.
    reported_before_lag = expr("sum(if(lag_months < lag, incidents, 0))")
    later_lags_window = Window.orderBy(desc("lag")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completeness = coalesce(product("share").over(later_lags_window), lit(1.0))
    completeness_df = (
        triangle_df.withColumn("lag", explode(sequence("lag_months", months_observed)))
        .groupBy("lag")
        .agg((reported_before_lag / F.sum("incidents")).alias("share"))
        .select(col("lag").alias("months_observed"), completeness.alias("completeness"))
    )
    monthly_df = triangle_df.groupBy("month_period", months_observed).agg(
        F.sum("incidents").alias("reported")
    )
    expected = try_divide("reported", "completeness").alias("expected_incidents")
    return monthly_df.join(completeness_df, "months_observed").select(
        *monthly_df.columns, "completeness", expected
    )


def _infer_current_month(triangle_df: DataFrame) -> Column:
    report_month = (month_index("month_period") + col("lag_months")).alias("month")
    monthly_df = triangle_df.groupBy(report_month).agg(
        F.sum("incidents").cast("double").alias("reports")
    )
    report_count = col("reports")
    # Weight the mean monthly volume by report count, so nearly empty months barely lower it.
    typical_volume = monthly_df.agg(
        F.sum(report_count * report_count) / F.sum(report_count)
    ).scalar()
    return (
        monthly_df.filter(10 * report_count >= typical_volume)
        .agg(F.max("month"))
        .scalar()
    )
