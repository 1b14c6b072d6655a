"""Exact column profiling for any DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    posexplode,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from blotter.operators.columns import non_null_counts, dataframe_from_values
from blotter.operators.ordering import with_running_total
from blotter.schema import DATE
from blotter.scratch import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_columns(df: DataFrame, data_type: str = "string") -> DataFrame:
    """Unpivot all columns into ``column_name`` and ``value``, casting values to ``data_type``."""
    cast_df = df.selectExpr(
        *(f"CAST(`{name}` AS {data_type}) AS `{name}`" for name in df.columns)
    )
    return cast_df.unpivot([], None, "column_name", "value")


def add_missing_columns(
    profile_df: DataFrame, columns: Sequence[str], count: str
) -> DataFrame:
    """Add a row with ``count`` 0 for each column missing from the profile as it has no values."""
    names_df = dataframe_from_values(profile_df.sparkSession, "column_name", columns)
    return names_df.join(profile_df, "column_name", "left").fillna(0, [count])


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, type and non-null count, plus the row count, in one scan."""
    totals_df = df.agg(
        F.count("*").alias("row_count"),
        array(*non_null_counts(df.columns)).alias("filled"),
    )
    column_index = col("place")
    return totals_df.select(
        "row_count", posexplode("filled").alias("place", "non_null")
    ).select(
        lit(df.columns)[column_index].alias("column_name"),
        (column_index + 1).alias("column_no"),
        lit([data_type for _, data_type in df.dtypes])[column_index].alias("data_type"),
        "row_count",
        "non_null",
    )


def null_percentages(columns: Sequence[str]) -> list[Column]:
    """Return a null percentage aggregate for each column. Each is null for an empty DataFrame."""
    return [
        expr(f"try_divide(100 * count_if(`{name}` IS NULL), count(*))").alias(name)
        for name in columns
    ]


def value_counts(df: DataFrame, data_type: str = "string") -> DataFrame:
    """Count the occurrences of each value in each column as ``incidents``, including nulls."""
    unpivoted_df = unpivot_columns(df, data_type)
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("incidents")
    )


def date_span_and_daily_rate(date_col: str, count: str = "incidents") -> list[Column]:
    """Return aggregates for first and last date, day span, row count and floored rows per day."""
    span_days = datediff(F.max(date_col), F.min(date_col))
    return [
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        span_days.alias("span_days"),
        F.count("*").alias(count),
        floor(try_divide(F.count("*"), span_days)).alias("per_day"),
    ]


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of a frequency table.

    Each group must have one row per distinct value, with its inclusive ``running`` count and the
    group's ``total``. Unlike ``percentile``, this never holds a group's values in memory.
    """
    position = (col("total") - 1) * probability
    lower = F.min(when(col("running") > floor(position), col(value_col))).cast("double")
    upper = F.min(when(col("running") > ceil(position), col(value_col))).cast("double")
    interpolated = lower + (upper - lower) * F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(interpolated)


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    Supports numeric and date columns. Dates are reported as days since 1970-01-01, with a null
    standard deviation.
    """
    date_cols = [field.name for field in df.schema if field.dataType == DATE]
    numeric_df = df.withColumns({name: unix_date(name) for name in date_cols})
    counts = checkpoint(
        value_counts(numeric_df, "double").filter(col("value").isNotNull())
    )
    value, weight = col("value"), col("incidents")

    # Shift each column by its mode to keep the variance calculation numerically stable.
    modes_df = counts.groupBy("column_name").agg(max_by(value, weight).alias("origin"))
    shifted = value - col("origin")
    n = F.sum(weight)
    sum_squares = F.sum(weight * shifted**2) - F.sum(weight * shifted) ** 2 / n
    std_dev = sqrt(try_divide(greatest(sum_squares, lit(0.0)), n - 1))
    profile_df = (
        with_running_total(counts, "incidents", ["value"], per=["column_name"])
        .join(broadcast(modes_df), "column_name")
        .groupBy("column_name")
        .agg(
            n.alias("n"),
            (F.max("origin") + F.sum(weight * shifted) / n).alias("mean_value"),
            when(~col("column_name").isin(date_cols), std_dev).alias("std_dev"),
            F.min(value).alias("min_value"),
            *(
                quantile("value", probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )
    return add_missing_columns(profile_df, df.columns, "n")
