"""Frequency reports for offences, weapons, premises and modus operandi (MO) codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    datediff,
    explode,
    lit,
    trim,
    try_divide,
)

from blotter.functions.text import distinct_words
from blotter.operators import grids, ranking
from blotter.operators.incidents import roll_up_counts, count_incidents, incidents
from blotter.scratch import checkpoint


def get_top_labels(staged_df: DataFrame, column: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent values of a cleaned column."""
    return ranking.top_k(count_incidents(staged_df, column), column, top_n)


def compute_daily_rates(staged_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Compute incidents per day for the ``top_n`` offences, over the table's full date range."""
    span_days = staged_df.agg(datediff(F.max("date_occ"), F.min("date_occ"))).scalar()
    top_offences_df = get_top_labels(staged_df, "crime_description", top_n)
    return top_offences_df.withColumn("per_day", try_divide("incidents", span_days))


def compute_offence_shares(staged_df: DataFrame, up_to_pct: int = 100) -> DataFrame:
    """Return the most frequent offences whose cumulative share is at most ``up_to_pct`` percent."""
    counts_df = count_incidents(staged_df, "crime_description")
    return ranking.cumulative_shares(counts_df, "crime_description", up_to_pct)


def get_top_offences_by_district(staged_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each reporting district's ``top_n`` offences, with their share of its incidents."""
    district = col("rpt_dist_no")
    counts_df = checkpoint(
        count_incidents(
            staged_df.filter(district.isNotNull()), district, "crime_description"
        )
    )
    top_offences_df = ranking.top_k_per_group(
        counts_df, "rpt_dist_no", "crime_description", top_n
    )
    return grids.with_share(top_offences_df, counts_df, "rpt_dist_no").select(
        district, "rank_no", "crime_description", "incidents", "share"
    )


def profile_mo_codes(staged_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each offence's ``top_n`` MO codes, among incidents that have at least one.

    ``share`` is the fraction of the offence's incidents that have the code, and ``lift`` is the
    ratio of that share to the code's share of all incidents.
    """
    with_mo_codes_df = staged_df.filter(
        col("crm_cd").isNotNull() & (trim("mocodes") != "")
    )
    # Append a null sentinel to each incident's codes to get incident totals in the same pass.
    codes = array_append(distinct_words(col("mocodes")), lit(None).cast("string"))
    counts_df = checkpoint(
        incidents(with_mo_codes_df, "crm_cd", "mocodes")
        .select("crm_cd", explode(codes).alias("method_code"))
        .groupBy("crm_cd", "method_code")
        .agg(F.count("*").alias("incidents"))
    )
    is_code = col("method_code").isNotNull()
    count = col("incidents")
    offence_totals_df = counts_df.filter(~is_code).select(
        "crm_cd", count.alias("of_offence")
    )
    method_totals_df = roll_up_counts(counts_df, "method_code").select(
        "method_code", count.alias("of_method")
    )
    grand_total = offence_totals_df.agg(F.sum("of_offence")).scalar()
    share = count / col("of_offence")
    return (
        ranking.top_k_per_group(
            counts_df.filter(is_code), "crm_cd", "method_code", top_n
        )
        .join(offence_totals_df, "crm_cd")
        .join(method_totals_df, "method_code")
        .select(
            "crm_cd",
            "rank_no",
            "method_code",
            count,
            share.alias("share"),
            (share / (col("of_method") / grand_total)).alias("lift"),
        )
    )
