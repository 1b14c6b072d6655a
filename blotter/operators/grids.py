"""Reshape count tables for charts: zero-filled grids, shares, crosstabs, histograms and KDEs."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from blotter.operators.incidents import roll_up_counts

_MIN_DENSITY = 1e-12


def complete_grid(
    counts: DataFrame, group_col: str, category_col: str, values: Sequence
) -> DataFrame:
    """Return one row per group and category in ``values``, filling missing counts with 0.

    Rows in other categories are not counted, but their groups still appear in the output.
    """
    matches_category = col(category_col) == col("_cell")
    grid_df = counts.withColumn("_cell", explode(lit(list(values)))).select(
        group_col,
        col("_cell").alias(category_col),
        when(matches_category, col("incidents")).otherwise(0).alias("incidents"),
    )
    return roll_up_counts(grid_df, group_col, category_col)


def category_shares(
    counts: DataFrame, group_col: str, category_col: str, values: Sequence
) -> DataFrame:
    """Like `complete_grid`, adding each row's ``share`` of its group total (null if that is 0)."""
    group_total = F.sum("incidents").over(Window.partitionBy(group_col))
    grid_df = complete_grid(counts, group_col, category_col, values)
    return grid_df.withColumn("share", try_divide("incidents", group_total))


def with_share(df: DataFrame, counts: DataFrame, group_col: str) -> DataFrame:
    """Add each row's ``share`` of its group's total in ``counts``. Scales to groups of any size."""
    totals_df = roll_up_counts(counts, group_col).withColumnRenamed(
        "incidents", "_total"
    )
    share = try_divide("incidents", "_total")
    return df.join(totals_df, group_col).withColumn("share", share).drop("_total")


def crosstab(
    counts: DataFrame, index: Sequence[str], pivot_col: str, aliases: Mapping
) -> DataFrame:
    """Pivot counts on ``pivot_col``, with ``aliases`` mapping its values to output column names.

    Combinations with no counts are null.
    """
    agg_exprs = [
        F.sum(when(col(pivot_col) == value, col("incidents"))).alias(alias)
        for value, alias in aliases.items()
    ]
    return (
        counts.groupBy(*index).agg(*agg_exprs)
        if agg_exprs
        else counts.select(*index).distinct()
    )


def histogram(
    counts: DataFrame, group_col: str, value_col: str, bin_edges: range
) -> DataFrame:
    """Sum counts per group into equal-width bins. All bins but the last exclude the upper edge."""
    min_edge = bin_edges[0]
    last_bin_start = bin_edges[-2]
    max_edge = bin_edges[-1]
    value = col(value_col)
    bin_start = least(value - (value - min_edge) % bin_edges.step, lit(last_bin_start))
    binned_df = counts.withColumn(
        "bin_start", when(value.between(min_edge, max_edge), bin_start)
    )
    return complete_grid(binned_df, group_col, "bin_start", bin_edges[:-1]).select(
        group_col,
        "bin_start",
        (col("bin_start") + bin_edges.step).alias("bin_end"),
        "incidents",
    )


def kernel_density(
    counts: DataFrame, group_col: str, value_col: str, num_points: int
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` at evenly spaced points.

    The points span the range of values across all groups, and the bandwidth follows Scott's rule.
    One kernel is evaluated per distinct value, weighted by its count. A group with zero variance
    has a null density. ``counts`` is scanned several times.
    """
    min_value, max_value = counts.agg(F.min(value_col), F.max(value_col)).first()
    x = col(value_col).cast("double")
    weight = col("incidents")

    means_df = counts.groupBy(group_col).agg(
        F.sum(weight).alias("n"), (F.sum(x * weight) / F.sum(weight)).alias("mean")
    )
    variance = try_divide(F.sum(weight * (x - col("mean")) ** 2), col("n") - 1)
    bandwidth = when(count("*") > 1, sqrt(variance) * col("n") ** -0.2)
    bandwidths_df = (
        counts.join(means_df, group_col)
        .groupBy(group_col, "n")
        .agg(bandwidth.alias("bandwidth"))
    )

    value_range = lit(max_value).cast("double") - lit(min_value)
    point = lit(min_value) + value_range * col("point_no") / (num_points - 1)
    kernel = exp(-0.5 * ((point - x) / col("bandwidth")) ** 2) / math.sqrt(2 * math.pi)
    density = F.sum(weight * kernel / (col("n") * col("bandwidth")))
    return (
        counts.join(bandwidths_df, group_col)
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy(group_col, "point_no")
        .agg(when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"))
        .select(group_col, "point_no", point.alias(value_col), "density")
    )
