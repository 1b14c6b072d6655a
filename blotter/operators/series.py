"""Operators for grouped monthly time series.

A *series table* has one row per key and month, without gaps. It contains the key columns,
``month_period``, a zero-based ``month_index`` and a value. With no key columns it holds a single
series. A series has one row per month regardless of incident volume, so window partitions stay
small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from blotter.scratch import checkpoint

MONTHS_PER_YEAR = 12
EPSILON = 1e-9


def fill_missing_months(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build a series table from ``incidents`` per key and ``month_period``, filling gaps with 0.

    Every series spans the full month range of the input. Rows with a null key count towards that
    range but are excluded from the output.
    """
    counts_df = checkpoint(counts_df.filter(col("month_period").isNotNull()))
    bounds_df = counts_df.agg(
        F.min("month_period").alias("first"), F.max("month_period").alias("last")
    )
    calendar = bounds_df.select(
        sequence("first", "last", expr("INTERVAL 1 MONTH"))
    ).scalar()
    counts_by_month = map_from_entries(
        collect_list(struct("month_period", "incidents"))
    )
    count = coalesce(try_element_at("by_month", "month_period"), lit(0))
    return (
        counts_df.dropna(subset=[*keys, "month_period"])
        .groupBy(*keys)
        .agg(counts_by_month.alias("by_month"))
        .withColumn("calendar", calendar)
        .select(
            *keys,
            "by_month",
            posexplode("calendar").alias("month_index", "month_period"),
        )
        .select(*keys, "month_period", "month_index", count.alias("incidents"))
    )


def months_to_end(keys: Sequence[str] = ()) -> Column:
    """Return the number of months between each row and the end of its series."""
    return F.max("month_index").over(Window.partitionBy(*keys)) - col("month_index")


def drop_last_months(
    series_df: DataFrame, keys: Sequence[str] = (), months: int = 1
) -> DataFrame:
    """Drop each series' trailing months: by default only the last, which is usually incomplete."""
    with_offset_df = series_df.withColumn("_to_end", months_to_end(keys))
    return with_offset_df.filter(col("_to_end") >= months).drop("_to_end")


def lag_months(value_col: str, months: int, keys: Sequence[str] = ()) -> Column:
    """Return ``value_col`` lagged by ``months``, or null before the start of the series."""
    return lag(value_col, months).over(Window.partitionBy(*keys).orderBy("month_index"))


def per_capita(count: Column, population: Column, per: int = 100_000) -> Column:
    """Return the rate per ``per`` residents, or null unless the population is positive."""
    return when(population > 0, count / population * per)


def zero_if_negligible(value: Column) -> Column:
    """Replace values within `EPSILON` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def decompose(
    series_df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    period: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``residual`` columns using classical additive decomposition.

    The trend is a centred moving average over one period, and is null where the window extends past
    the series. The seasonal component is the mean detrended value at each position in the cycle,
    centred on zero. All components are null for series shorter than two periods.
    """
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("month_index")
    index = col("month_index")
    observed = col(value_col)
    half_period = period // 2

    # An even period has no centre month, so average two rolling sums offset by one month.
    left_sum = F.sum(value_col).over(
        ordered_window.rowsBetween(-half_period, period - 1 - half_period)
    )
    right_sum = F.sum(value_col).over(
        ordered_window.rowsBetween(half_period + 1 - period, half_period)
    )
    length = F.count("*").over(series_window)
    has_trend = (
        (length >= 2 * period) & (index >= half_period) & (index < length - half_period)
    )

    trend = col("trend")
    effect = col("_effect")
    seasonal = col("seasonal")
    seasonal_window = Window.partitionBy(*keys, index % period)
    return (
        series_df.withColumn(
            "trend", when(has_trend, (left_sum + right_sum) / (2 * period))
        )
        .withColumn("_effect", avg(observed - trend).over(seasonal_window))
        .withColumn(
            "seasonal", effect - avg(when(index < period, effect)).over(series_window)
        )
        .select(
            *series_df.columns,
            zero_if_negligible(trend).alias("trend"),
            zero_if_negligible(seasonal).alias("seasonal"),
            zero_if_negligible(observed - trend - seasonal).alias("residual"),
        )
    )


def detect_anomalies(
    components_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return the months whose residual has an absolute ``z_score`` above ``threshold``."""
    stddev = stddev_samp("residual").over(Window.partitionBy(*keys))
    z_score = when(stddev >= EPSILON, col("residual") / stddev)
    return components_df.withColumn("z_score", z_score).filter(
        F.abs("z_score") > threshold
    )
