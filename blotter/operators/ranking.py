"""Rank labels by frequency.

Inputs are tables of ``incidents`` counts. Labels are ordered by descending count, with ties broken
by ascending label, so ranks are unique and results do not depend on partitioning. High-cardinality
labels are supported: only the top ``k`` rows are ever given a broadcast hint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from blotter.operators.incidents import roll_up_counts
from blotter.operators.ordering import with_running_total
from blotter.scratch import checkpoint


def _frequency_sort_order(label_col: str) -> list[Column]:
    return [desc("incidents"), asc(label_col)]


def top_k(counts: DataFrame, label_col: str, k: int) -> DataFrame:
    """Return the top ``k`` labels with ``rank_no``. The global window sees only ``k`` rows."""
    sort_order = _frequency_sort_order(label_col)
    rank = row_number().over(Window.orderBy(*sort_order))
    return (
        counts.orderBy(*sort_order)
        .limit(k)
        .select(label_col, rank.alias("rank_no"), "incidents")
    )


def top_k_per_group(
    counts: DataFrame, group_col: str, label_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` labels in each group with their ``rank_no``.

    Spark also applies the limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(*_frequency_sort_order(label_col))
    )
    return counts.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def filter_top_k(counts: DataFrame, label_col: str, k: int) -> DataFrame:
    """Filter a finer-grained count table to rows whose label is in the overall top ``k``."""
    counts = checkpoint(counts)
    top_df = top_k(roll_up_counts(counts, label_col), label_col, k).drop("incidents")
    return counts.join(broadcast(top_df), label_col)


def top_k_with_other(
    counts: DataFrame, label_col: str, k: int, other_label: str
) -> DataFrame:
    """Return the top ``k`` labels plus one row for all others, with percentages to one decimal."""
    counts = checkpoint(counts)
    top_df = top_k(counts, label_col, k)
    other_df = counts.join(broadcast(top_df), label_col, "left_anti").agg(
        lit(other_label).alias(label_col),
        lit(k + 1).alias("rank_no"),
        coalesce(F.sum("incidents"), lit(0)).alias("incidents"),
    )
    # Use decimals so floating-point error cannot round an exact half the wrong way.
    count = col("incidents").cast("decimal(19, 0)")
    percent = try_divide(100 * count, F.sum(count).over(Window.partitionBy()))
    return top_df.unionByName(other_df).select(
        "rank_no",
        label_col,
        "incidents",
        F.round(percent, 1).cast("double").alias("pct"),
    )


def rank_labels(
    counts: DataFrame, label_col: str, per: tuple[str, ...] = ()
) -> DataFrame:
    """Add each label's ``rank_no``, the ``running`` count up to that rank and the ``total``."""
    ranked_df = with_running_total(
        counts, "incidents", _frequency_sort_order(label_col), per
    )
    return ranked_df.withColumn("rank_no", col("position").cast("int")).drop("position")


def cumulative_shares(
    counts: DataFrame, label_col: str, max_cumulative_pct: int = 100
) -> DataFrame:
    """Return each label's rank, percentage and cumulative percentage, up to the given cutoff."""
    return (
        rank_labels(counts, label_col)
        .filter(100 * col("running") <= max_cumulative_pct * col("total"))
        .select(
            label_col,
            "rank_no",
            "incidents",
            (100 * col("incidents") / col("total")).alias("pct"),
            (100 * col("running") / col("total")).alias("cumulative_pct"),
        )
    )


def most_frequent_label(label_col: str) -> Column:
    """Return an aggregate for the most frequent non-null label, as a struct with ``incidents``."""
    sort_key = when(col(label_col).isNotNull(), struct(-col("incidents"), label_col))
    return min_by(struct(label_col, "incidents"), sort_key)
