"""Column-level profiles of the staged incidents, before and after cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from blotter.functions.codes import is_valid_age
from blotter.functions.fingerprint import fingerprint_hashes, null_mask_sql
from blotter.functions.times import hour_of_day, report_delay_days
from blotter.operators import profiling, sketches
from blotter.operators.cleaning import (
    ANALYSIS_RULES,
    ETL_RULES,
    FREE_TEXT_COLUMNS,
    CleaningRules,
)
from blotter.operators.incidents import roll_up_counts, deduplicate_reports, incidents
from blotter.schema import (
    CLEANED_COLUMNS,
    SOURCE_COLUMNS,
    CLEANED_TO_SOURCE,
    SOURCE_SCHEMA,
)

CODED_COLUMNS = ("vict_descent", "vict_sex", "status_desc", "crm_cd_desc")


def audit_duplicates(staged: DataFrame) -> DataFrame:
    """Return a one-row summary of the table's shape before and after deduplication."""
    fingerprint_counts = staged.groupBy(*fingerprint_hashes()).agg(
        count("*").alias("copies")
    )
    rows_before = coalesce(F.sum("copies"), lit(0))
    return fingerprint_counts.agg(
        rows_before.alias("rows_before"),
        count("*").alias("rows_after"),
        (rows_before - count("*")).alias("rows_removed"),
        count_if(col("copies") > 1).alias("repeated_incidents"),
        lit(len(SOURCE_COLUMNS)).alias("column_count"),
    )


def profile_nulls(staged: DataFrame, rules: CleaningRules = ETL_RULES) -> DataFrame:
    """Profile each source column's type, non-null count, and null rate before and after cleaning.

    ``null_pct_after`` is null for columns that cleaning drops. Each incident's null flags are
    packed into two bitmasks to keep the shuffle small.
    """
    cleaned = {
        source: rules.untidied(name) for name, source in CLEANED_TO_SOURCE.items()
    }
    is_retained = [name in cleaned for name in SOURCE_COLUMNS]
    cleaned_cols = {
        f"cleaned_{name}": cleaned.get(name, lit(None)) for name in SOURCE_COLUMNS
    }
    null_masks = incidents(
        staged.withColumns(cleaned_cols),
        expr(null_mask_sql(SOURCE_COLUMNS)).alias("before"),
        expr(null_mask_sql(cleaned_cols)).alias("after"),
    )

    def null_counts_sql(mask_col: str) -> str:
        counts = (
            f"count_if(getbit({mask_col}, {bit}) = 1)"
            for bit in range(len(SOURCE_COLUMNS))
        )
        return f"array({', '.join(counts)}) AS {mask_col}"

    totals = null_masks.selectExpr(
        "count(*) AS total", null_counts_sql("before"), null_counts_sql("after")
    )
    column_index = col("place")
    nulls_before = col("nulls")
    nulls_after = when(lit(is_retained)[column_index], col("after")[column_index])
    return totals.select("*", posexplode("before").alias("place", "nulls")).select(
        lit(SOURCE_SCHEMA.names)[column_index].alias("column_name"),
        lit([f.dataType.simpleString() for f in SOURCE_SCHEMA])[column_index].alias(
            "data_type"
        ),
        (col("total") - nulls_before).alias("non_null"),
        try_divide(100 * nulls_before, "total").alias("null_pct_before"),
        try_divide(100 * nulls_after, "total").alias("null_pct_after"),
    )


def describe_incidents(staged: DataFrame) -> DataFrame:
    """Compute summary statistics for cleaned numeric and date columns, and hour of occurrence."""
    numeric_names = ["part_1_2", "crime_code", "victim_age", "latitude", "longitude"]
    columns = map(
        ANALYSIS_RULES.column, [*numeric_names, "date_reported", "date_occurred"]
    )
    hour = hour_of_day(col("time_occ")).alias("time_occurred")
    return profiling.describe(incidents(staged, *columns, hour))


def count_raw_codes(staged: DataFrame) -> DataFrame:
    """Count incidents by raw value, including null, for each of the `CODED_COLUMNS`."""
    counts = profiling.value_counts(incidents(staged, *CODED_COLUMNS))
    return counts.withColumnRenamed("value", "raw_value")


def count_distinct_cleaned_values(
    staged: DataFrame, rules: CleaningRules = ANALYSIS_RULES
) -> DataFrame:
    """Compute the exact number of distinct non-null values in each cleaned column.

    Deduplication is skipped because duplicate rows add no new values. Free text is normalised once
    per distinct value instead of once per row.
    """
    unnormalised = staged.select(
        *(rules.untidied(name).alias(name) for name in CLEANED_COLUMNS)
    )
    name, value = col("column_name"), col("value")
    normalised = [
        when(name == text_col, rules.tidy(text_col, value))
        for text_col in FREE_TEXT_COLUMNS
    ]
    raw_counts = profiling.value_counts(unnormalised).filter(value.isNotNull())
    normalised_counts = roll_up_counts(raw_counts, name, coalesce(*normalised, value))
    # Count the summed column instead of rows so Spark does not optimise away the first aggregation.
    distinct_counts = normalised_counts.groupBy(name).agg(
        count("incidents").alias("distinct_values")
    )
    return profiling.add_missing_columns(
        distinct_counts, CLEANED_COLUMNS, "distinct_values"
    )


def compare_cleaning_rules(
    staged: DataFrame,
    left_rules: CleaningRules = ETL_RULES,
    right_rules: CleaningRules = ANALYSIS_RULES,
) -> DataFrame:
    """For each cleaned column, count the incidents where two rule sets produce different values."""
    mismatches = deduplicate_reports(staged).select(
        *(
            (~left_rules.column(n).eqNullSafe(right_rules.column(n))).alias(n)
            for n in CLEANED_COLUMNS
        )
    )
    counts = map_from_arrays(
        lit(mismatches.columns), array(*map(count_if, mismatches.columns))
    )
    return (
        mismatches.agg(count("*").alias("incidents"), counts.alias("counts"))
        .select("incidents", explode("counts").alias("column_name", "differing"))
        .select("column_name", "incidents", "differing")
    )


def map_raw_labels(staged: DataFrame) -> DataFrame:
    """Map each raw offence, weapon and premises value to its cleaned label under each rule set."""
    names = ("crime_description", "weapon_description", "crime_location")
    counts = profiling.value_counts(
        incidents(staged, *(CLEANED_TO_SOURCE[name] for name in names))
    )

    def clean_label(rules: CleaningRules) -> Column:
        source = col("column_name")
        return coalesce(
            *(when(source == CLEANED_TO_SOURCE[n], rules.column(n)) for n in names)
        )

    return counts.withColumns(
        {CLEANED_TO_SOURCE[name]: col("value") for name in names}
    ).select(
        "column_name",
        col("value").alias("raw_value"),
        clean_label(ETL_RULES).alias("etl_label"),
        clean_label(ANALYSIS_RULES).alias("analysis_label"),
        "incidents",
    )


def estimate_quartiles(staged: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate quartiles of valid victim ages and reporting delays per offence code."""
    age = col("vict_age")
    measures = incidents(
        staged.filter(col("crm_cd").isNotNull()),
        "crm_cd",
        when(is_valid_age(age), age).alias("victim_age"),
        report_delay_days().alias("delay"),
    )
    probabilities = list(profiling.QUARTILES.values())
    quartiles = percentile_approx("value", probabilities, accuracy=int(1 / rank_error))
    return (
        measures.unpivot("crm_cd", None, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("crm_cd", "measure")
        .agg(
            count("*").alias("n"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(profiling.QUARTILES)
            ),
        )
    )


def find_frequent_addresses(
    staged: DataFrame, min_support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find frequent addresses and estimate their incident counts.

    ``min_support`` is the minimum fraction of the incidents that have a non-null location.
    """
    locations = incidents(staged.filter(col("location").isNotNull()), "location")
    addresses = locations.select(ANALYSIS_RULES.column("street_address"))
    frequent = sketches.find_frequent_values(
        addresses, "street_address", min_support, error
    )
    return frequent.withColumnRenamed("estimate", "incidents_estimate")
