"""Reports on victim demographics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from blotter.functions.codes import is_valid_age
from blotter.functions.times import hour_of_day
from blotter.operators import grids, ranking
from blotter.operators.incidents import roll_up_counts, count_incidents
from blotter.scratch import checkpoint

AGE_BIN_EDGES = range(0, 96, 5)


def compute_victim_distributions(staged_df: DataFrame) -> DataFrame:
    """Count incidents separately by victim age group, gender and descent."""
    counts = count_incidents(staged_df, "age_group", "victim_gender", "victim_descent")
    return roll_up_counts(
        counts.unpivot("incidents", None, "dimension", "label"), "dimension", "label"
    )


def count_by_hour_and_gender(
    staged_df: DataFrame, genders: tuple[str, ...] = ("Male", "Female")
) -> DataFrame:
    """Count incidents by hour of day for each of ``genders``."""
    return count_incidents(staged_df, _hour_column(), "victim_gender").filter(
        col("hour_of_day").isNotNull() & col("victim_gender").isin(*genders)
    )


def count_by_hour_and_descent(staged_df: DataFrame, top_k: int = 10) -> DataFrame:
    """Count incidents by hour of day for the ``top_k`` most frequent descents.

    Descents are ranked over all incidents, including those with a null hour.
    """
    counts = count_incidents(staged_df, "victim_descent", _hour_column())
    return (
        ranking.filter_top_k(counts, "victim_descent", top_k)
        .filter(col("hour_of_day").isNotNull())
        .withColumnRenamed("rank_no", "descent_rank")
    )


def count_by_area_and_descent(staged_df: DataFrame, top_k: int = 3) -> DataFrame:
    """Count incidents by area for the ``top_k`` descents, and rank the areas by their total."""
    counts = count_incidents(staged_df, "area_name", "victim_descent")
    top_counts = ranking.filter_top_k(counts, "victim_descent", top_k).drop("rank_no")
    area_ranks = ranking.rank_labels(
        roll_up_counts(top_counts, "area_name"), "area_name"
    ).select(
        "area_name",
        col("incidents").alias("area_total"),
        col("rank_no").alias("area_rank"),
    )
    return top_counts.join(area_ranks, "area_name")


def compute_descent_shares(staged_df: DataFrame, top_k: int = 5) -> DataFrame:
    """Compute the shares of the ``top_k`` descents, grouping the rest into one row."""
    counts = count_incidents(staged_df, "victim_descent")
    return ranking.top_k_with_other(counts, "victim_descent", top_k, "Others Races")


def compute_age_histogram(
    staged_df: DataFrame, bin_edges: range = AGE_BIN_EDGES
) -> DataFrame:
    """Compute an equal-width histogram of valid victim ages per gender."""
    return grids.histogram(
        _count_by_gender_and_age(staged_df), "victim_gender", "age", bin_edges
    )


def estimate_age_density(
    staged_df: DataFrame, bin_edges: range = AGE_BIN_EDGES, num_points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of valid victim ages per gender.

    The ``scaled`` column multiplies the density by the histogram's area so the two can be overlaid.
    """
    counts = checkpoint(_count_by_gender_and_age(staged_df))
    in_range_count = when(
        col("age").between(bin_edges[0], bin_edges[-1]), col("incidents")
    ).otherwise(0)
    histogram_areas = counts.groupBy("victim_gender").agg(
        (F.sum(in_range_count) * bin_edges.step).alias("area")
    )
    return (
        grids.kernel_density(counts, "victim_gender", "age", num_points)
        .join(histogram_areas, "victim_gender")
        .withColumn("scaled", col("density") * col("area"))
        .drop("area")
    )


def _hour_column() -> Column:
    return hour_of_day(col("time_occ")).alias("hour_of_day")


def _count_by_gender_and_age(staged_df: DataFrame) -> DataFrame:
    age = col("vict_age")
    return count_incidents(
        staged_df.filter(is_valid_age(age)), "victim_gender", age.alias("age")
    )
