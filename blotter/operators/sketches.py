"""Approximate profiling with fixed-size sketches, for tables where exact results are too expensive.

Sketches are built per partition and merged in a two-stage aggregation, so no single task has to
read every partition's sketch.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    spark_partition_id,
)

_NUM_MERGE_GROUPS = 256


def _by_merge_group(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _NUM_MERGE_GROUPS).groupBy(
        "_group"
    )


def estimate_distinct_counts(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct non-null values in each column using HyperLogLog.

    The standard error is ``1.04 / sqrt(2 ** precision_bits)``, or 0.8% by default. Values are
    hashed first because the sketch does not support dates or doubles and ignores empty strings.
    """
    columns = df.columns
    hashed_df = df.selectExpr(
        *(f"nvl2(`{c}`, xxhash64(`{c}`), NULL) AS `{c}`" for c in columns)
    )
    sketches_df = _by_merge_group(hashed_df).agg(
        *(hll_sketch_agg(c, precision_bits).alias(c) for c in columns)
    )
    estimates = array(*(hll_sketch_estimate(hll_union_agg(c)) for c in columns))
    return sketches_df.agg(
        map_from_arrays(lit(columns), estimates).alias("estimates")
    ).select(explode("estimates").alias("column_name", "distinct_estimate"))


def find_frequent_values(
    df: DataFrame, column: str, min_support: float, error: float
) -> DataFrame:
    """Return values with at least ``min_support`` relative frequency, each with a count estimate.

    Nulls are ignored. Each ``estimate`` is accurate to ``error`` times the row count, and no value
    with a frequency below ``min_support - error`` is returned. The frequent-items sketch has a
    maximum error of 3.5 / size. It is sized for ``error / 2`` and the threshold is lowered by the
    same amount, so the guarantees hold for both overestimates and underestimates.
    """
    sketch_size = math.ceil(3.5 / (error / 2))
    top_k = math.ceil(1 / (min_support - error))
    sketches_df = _by_merge_group(df.filter(col(column).isNotNull())).agg(
        expr(f"approx_top_k_accumulate(`{column}`, {sketch_size})").alias("sketch"),
        count("*").alias("rows"),
    )
    combine_expr = f"approx_top_k_combine(sketch, {sketch_size})"
    return (
        sketches_df.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_estimate({combine_expr}, {top_k})").alias("leaders"),
            F.sum("rows").alias("rows"),
        )
        .select("rows", inline("leaders"))
        .filter(col("count") >= (min_support - error / 2) * col("rows"))
        .select(col("item").alias(column), col("count").alias("estimate"))
    )
