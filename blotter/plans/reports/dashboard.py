"""Aggregates for every drill-down level of a dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    when,
    year,
)

from blotter.functions.times import report_delay_days
from blotter.operators.cleaning import ANALYSIS_RULES
from blotter.operators.incidents import incidents
from blotter.plans.reports.periods import filter_with_occurrence_date

DIMENSIONS = ("area_name", "crime_description", "year_no")
_ADDITIVE_MEASURES = ("incidents", "with_weapon", "delay_days", "delays")


def cube(staged_df: DataFrame) -> DataFrame:
    """Aggregate over every subset of `DIMENSIONS`; a null dimension means all of its values.

    Distinct report counts are not additive across cells, and a direct distinct count would shuffle
    each report number eight times. However, nearly every report falls in a single cell, and those
    counts can be summed. Only reports whose versions span multiple cells keep their report number
    for a distinct count in the cube.
    """
    # A report has at most one row per cell here, however many versions it has.
    is_multi_cell = count("*").over(Window.partitionBy("dr_no")) > 1
    cells_df = (
        _aggregate_by_report_and_cell(staged_df)
        .withColumn("spread_report", when(is_multi_cell, col("dr_no")))
        .groupBy(*DIMENSIONS, "spread_report")
        .agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
            (count("dr_no") - count("spread_report")).alias("own_reports"),
        )
    )
    description = ANALYSIS_RULES.tidy("crime_description", col("crime_description"))
    return (
        cells_df.withColumn("crime_description", description)
        .cube(*DIMENSIONS)
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("with_weapon").alias("with_weapon"),
            (F.sum("own_reports") + count_distinct("spread_report")).alias("reports"),
            try_divide(F.sum("delay_days"), F.sum("delays")).alias("mean_delay"),
        )
    )


def _aggregate_by_report_and_cell(staged_df: DataFrame) -> DataFrame:
    """Sum the additive measures per report number and cell, before normalising offence labels."""
    delay = report_delay_days()
    incidents_df = incidents(
        filter_with_occurrence_date(staged_df),
        "dr_no",
        ANALYSIS_RULES.column("area_name"),
        ANALYSIS_RULES.untidied("crime_description").alias("crime_description"),
        year("date_occ").alias("year_no"),
        col("weapon_desc").isNotNull().alias("armed"),
        when(delay >= 0, delay).alias("delay"),
    )
    return incidents_df.groupBy("dr_no", *DIMENSIONS).agg(
        count("*").alias("incidents"),
        count_if("armed").alias("with_weapon"),
        F.sum("delay").alias("delay_days"),
        count("delay").alias("delays"),
    )
