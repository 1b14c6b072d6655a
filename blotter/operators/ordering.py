"""Row numbers, running totals and change counts for windows too large for a single task.

A window function sorts each window partition in a single task. These operators instead
range-partition the rows, process each partition (``_slice``) independently, and sort only one
summary row per partition. A skewed group is therefore split across many partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from blotter.scratch import checkpoint, materialize


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``, ordered by ``order_by``.

    Partitions are materialized before they are counted, so task retries cannot change the numbers.
    """
    sorted_df = _range_partition(df, *order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    preceding_rows = F.sum("_rows").over(Window.orderBy("_slice")) - col("_rows")
    partition_offsets = (
        partitioned_df.groupBy("_slice")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select("_slice", (preceding_rows - col("_first")).alias("_shift"))
    )
    row_number = col("_place") + col("_shift") + start
    return partitioned_df.join(broadcast(partition_offsets), "_slice").select(
        row_number.alias(name), *df.columns
    )


def with_running_total(
    df: DataFrame,
    weight_col: str,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``position``, and the ``running`` sum and ``total`` of ``weight_col``.

    All three are computed within each ``per`` group. The ``per`` columns must not contain nulls.
    """
    partitioned_df = checkpoint(_range_partition(df, *per, *order_by))
    group_window = Window.partitionBy(*per)
    cumulative_window = group_window.orderBy("_slice")
    partition_offsets = (
        partitioned_df.groupBy("_slice", *per)
        .agg(count("*").alias("_rows"), F.sum(weight_col).alias("_weight"))
        .select(
            "_slice",
            *per,
            (F.sum("_rows").over(cumulative_window) - col("_rows")).alias(
                "_rows_before"
            ),
            (F.sum("_weight").over(cumulative_window) - col("_weight")).alias(
                "_weight_before"
            ),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy("_slice", *per).orderBy(*order_by)
    partition_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.join(partition_offsets, ["_slice", *per]).select(
        *df.columns,
        (col("_rows_before") + F.row_number().over(partition_window)).alias("position"),
        (col("_weight_before") + F.sum(weight_col).over(partition_window)).alias(
            "running"
        ),
        "total",
    )


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add the ``previous`` row with the same key as a struct, or null for a key's first row.

    ``key`` and ``order_by`` together must uniquely identify each row.
    """
    sort_cols = [key, *order_by]
    row_struct = struct(*df.columns)
    partitioned_df = materialize(_range_partition(df, *sort_cols))
    boundary_rows = (
        partitioned_df.groupBy("_slice")
        .agg(max_by(row_struct, struct(*sort_cols)).alias("_last"))
        .select(
            "_slice", lag("_last").over(Window.orderBy("_slice")).alias("_before_slice")
        )
    )
    partition_window = Window.partitionBy("_slice", key).orderBy(sort_cols)
    prev_row = coalesce(lag(row_struct).over(partition_window), "_before_slice")
    return partitioned_df.join(broadcast(boundary_rows), "_slice").select(
        *df.columns, when(prev_row[key] == col(key), prev_row).alias("previous")
    )


def summarise_changes(
    events: DataFrame, key: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Summarise how the non-null column ``value_col`` changes across each key's ordered events.

    Returns one row per key with the number of ``events``, the ``first`` and ``last`` event (structs
    of ``order_by`` and ``value_col``) and the number of ``changes`` between consecutive events.
    """
    event_struct = struct(*order_by, value_col)
    summary_df = _range_partition(events, key, *order_by).select(
        key,
        "_slice",
        lit(1).alias("events"),
        event_struct.alias("first"),
        event_struct.alias("last"),
        lit(0).alias("changes"),
    )
    for group_cols in ([key, "_slice"], [key]):
        prev_value = lag(col("last")[value_col]).over(
            Window.partitionBy(*group_cols).orderBy("first")
        )
        summary_df = (
            summary_df.withColumn("_changed", prev_value != col("first")[value_col])
            .groupBy(*group_cols)
            .agg(
                F.sum("events").alias("events"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                (F.sum("changes") + count_if("_changed")).alias("changes"),
            )
        )
    return summary_df


def _range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
