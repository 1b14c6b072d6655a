"""Deduplicate raw reports into incidents and count them.

The source contains many duplicates of each report. An *incident* is a distinct combination of the
28 source columns, so an amended version of a report is a separate incident. Every function here
aggregates map-side before the shuffle, so a row with millions of duplicates shuffles once per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from blotter.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint_hashes
from blotter.operators.cleaning import ANALYSIS_RULES, FREE_TEXT_COLUMNS, CleaningRules
from blotter.schema import SOURCE_COLUMNS


def deduplicate_reports(reports: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all source columns within each ``per`` group, adding a ``copies`` count."""
    return reports.groupBy(*per, *SOURCE_COLUMNS).agg(count("*").alias("copies"))


def incidents(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per incident with only ``columns``, which must derive from the source columns.

    The other source columns are shuffled only as a hash fingerprint.
    """
    return (
        reports.select(*columns, *fingerprint_hashes())
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )


def incidents_with_first_id(staged_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `incidents`, adding ``first_id``, the lowest staging id of an incident's duplicates."""
    grouped = staged_df.groupBy(*columns, *fingerprint_hashes())
    return grouped.agg(F.min("id").alias("first_id")).drop(*FINGERPRINT_COLUMNS)


def count_incidents(
    reports: DataFrame, *by: Column | str, rules: CleaningRules = ANALYSIS_RULES
) -> DataFrame:
    """Count ``incidents`` grouped by the keys in ``by``.

    A string key refers to the cleaned column; a Column can be any expression on the source columns.
    Free text is normalised after an initial aggregation, so once per distinct value rather than
    once per incident.
    """
    cleaned_columns = [key for key in by if isinstance(key, str)]
    incidents_df = incidents(
        reports,
        *(rules.untidied(key).alias(key) if isinstance(key, str) else key for key in by)
    )
    counts = incidents_df.groupBy(*incidents_df.columns).agg(
        count("*").alias("incidents")
    )
    normalised = {
        key: rules.tidy(key, col(key))
        for key in cleaned_columns
        if key in FREE_TEXT_COLUMNS
    }
    return (
        roll_up_counts(counts.withColumns(normalised), *incidents_df.columns)
        if normalised
        else counts
    )


def roll_up_counts(counts: DataFrame, *by: Column | str) -> DataFrame:
    """Sum ``incidents`` counts to a coarser grain."""
    return counts.groupBy(*by).agg(F.sum("incidents").alias("incidents"))


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per ``key`` by ``order_by``. Each task shuffles one row per key."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(desc, order_by))
    )
    return (
        df.withColumn("_from_last", row_number)
        .filter("_from_last = 1")
        .drop("_from_last")
    )
