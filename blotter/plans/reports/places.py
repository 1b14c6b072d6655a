"""Spatial reports: grid counts, hotspots and repeat locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    lag,
    lit,
    min_by,
    shiftleft,
    unix_date,
)

from blotter.functions.geo import grid_cell_index, is_valid_location, to_grid_units
from blotter.operators.cleaning import ANALYSIS_RULES
from blotter.operators.incidents import (
    count_incidents,
    incidents,
    incidents_with_first_id,
)
from blotter.operators.proximity import cluster_nearby_points, cluster_adjacent_cells
from blotter.operators.ranking import most_frequent_label
from blotter.scratch import checkpoint

# In ten-thousandths of a degree: about 550 metres from south to north.
CELL_SIZE = 50


def count_by_grid_cell(staged_df: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Count incidents per grid cell and find each cell's most frequent offence code."""
    counts_df = count_incidents(
        staged_df.filter(is_valid_location()),
        *_grid_cell_columns(cell_size),
        col("crm_cd")
    )
    return counts_df.groupBy("cell_y", "cell_x").agg(
        F.sum("incidents").alias("incidents"),
        most_frequent_label("crm_cd")["crm_cd"].alias("top_crm_cd"),
    )


def find_hotspots(staged_df: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Find clusters of adjacent cells that each have more incidents than the average non-empty cell.

    Each cluster is identified by its southernmost cell, with ties broken by the westernmost.
    """
    cells_df = checkpoint(
        count_incidents(
            staged_df.filter(is_valid_location()), *_grid_cell_columns(cell_size)
        )
    )
    (mean_count,) = cells_df.agg(avg("incidents")).first()
    node_id = shiftleft(col("cell_y").cast("long"), 32) + col("cell_x")
    dense_cells_df = cells_df.filter(col("incidents") > lit(mean_count)).withColumn(
        "node", node_id
    )
    return (
        cluster_adjacent_cells(dense_cells_df, ["cell_y", "cell_x"])
        .groupBy("component")
        .agg(
            min_by("cell_y", "node").alias("cell_y"),
            min_by("cell_x", "node").alias("cell_x"),
            count("*").alias("cells"),
            F.sum("incidents").alias("incidents"),
            F.max("incidents").alias("peak_incidents"),
        )
        .drop("component")
    )


def find_near_repeats(
    staged_df: DataFrame, max_distance: int = 10, max_days: int = 7
) -> DataFrame:
    """Find chains of same-offence incidents in which each is close to another in space and time.

    ``max_distance`` is in ten-thousandths of a degree, per axis. A chain needs at least two distinct
    report numbers, so that versions of a single report do not form a chain on their own.
    """
    points_df = incidents_with_first_id(
        staged_df.filter(
            is_valid_location()
            & col("crm_cd").isNotNull()
            & col("date_occ").isNotNull()
        ),
        "crm_cd",
        "dr_no",
        to_grid_units(col("lat")).alias("y"),
        to_grid_units(col("lon")).alias("x"),
        unix_date("date_occ").alias("day"),
    )
    thresholds = {"y": max_distance, "x": max_distance, "day": max_days}
    return (
        cluster_nearby_points(points_df, "first_id", "crm_cd", thresholds)
        .groupBy("component")
        .agg(
            F.min("first_id").alias("chain_id"),
            F.min("crm_cd").alias("crm_cd"),
            count_distinct("dr_no").alias("reports"),
            count("*").alias("incidents"),
            date_from_unix_date(F.min("day")).alias("first_date"),
            date_from_unix_date(F.max("day")).alias("last_date"),
        )
        .filter(col("reports") > 1)
        .drop("component")
    )


def find_repeat_addresses(staged_df: DataFrame, within_days: int = 30) -> DataFrame:
    """Find addresses with multiple incidents, and count those ``within_days`` of the previous one.

    Gaps are computed on daily counts, so even the busiest address has at most one row per day.
    """
    valid_df = staged_df.filter(
        col("location").isNotNull() & col("date_occ").isNotNull()
    )
    daily_df = (
        incidents(valid_df, "location", "date_occ")
        .groupBy(ANALYSIS_RULES.column("street_address"), "date_occ")
        .agg(count("*").alias("incidents"))
    )
    previous_date = lag("date_occ").over(
        Window.partitionBy("street_address").orderBy("date_occ")
    )
    same_day_repeats = F.sum("incidents") - count("*")
    return (
        daily_df.withColumn("gap", datediff("date_occ", previous_date))
        .groupBy("street_address")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.min("date_occ").alias("first_date"),
            F.max("date_occ").alias("last_date"),
            (same_day_repeats + count_if(col("gap") <= within_days)).alias(
                "quick_repeats"
            ),
        )
        .filter(col("incidents") > 1)
    )


def _grid_cell_columns(cell_size: int) -> list[Column]:
    axes = {"cell_y": "lat", "cell_x": "lon"}
    return [
        grid_cell_index(to_grid_units(col(axes[name])), cell_size).alias(name)
        for name in axes
    ]
