"""Staging table audits: row validation, version conflicts and per-run statistics."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    explode,
    expr,
    floor,
    lit,
    sequence,
    size,
    when,
)

from blotter.functions import codes
from blotter.functions.fingerprint import fingerprint_hashes
from blotter.functions.geo import is_missing_location
from blotter.functions.times import is_valid_time, month_start, report_delay_days
from blotter.operators.columns import non_null_counts, drop_all_null_columns
from blotter.operators.incidents import incidents
from blotter.operators.profiling import date_span_and_daily_rate
from blotter.operators.ranking import most_frequent_label
from blotter.runs import ReportWindow
from blotter.schema import SOURCE_COLUMNS
from blotter.scratch import checkpoint, materialize
from blotter.sources.paged import DEFAULT_BATCH_SIZE
from blotter.workspace import JobResult, Workspace

# Maps each code column to its label column.
CODE_LABELS = {
    "area": "area_name",
    "crm_cd": "crm_cd_desc",
    "premis_cd": "premis_desc",
    "status": "status_desc",
    "weapon_used_cd": "weapon_desc",
}


def validate_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Return one row per staged row and failed check.

    The checks cover data quality problems that cleaning or the reports would silently ignore.
    """
    checks = {
        "no_report_number": col("dr_no").isNull(),
        "no_date": report_delay_days().isNull(),
        "reported_early": report_delay_days() < 0,
        "bad_time": ~is_valid_time(col("time_occ")),
        "bad_age": ~col("vict_age").between(0, codes.MAX_PLAUSIBLE_AGE),
        "no_position": is_missing_location(),
        "unlisted_gender": ~col("vict_sex").isin(*codes.GENDERS),
        "unlisted_descent": ~col("vict_descent").isin(*codes.DESCENTS),
    }
    problems_df = staged_df.select(
        "id", explode(_names_if_true(checks)).alias("problem"), "dr_no"
    )
    return problems_df.filter(col("problem").isNotNull())


def find_version_conflicts(staged_df: DataFrame) -> DataFrame:
    """Find report numbers with multiple versions, and list the columns that differ between them.

    Conflicts are rare, so they are detected by fingerprint first. Only the conflicting rows are
    then compared column by column.
    """
    keyed_df = staged_df.filter(col("dr_no").isNotNull())
    conflicts_df = materialize(
        keyed_df.groupBy("dr_no", *fingerprint_hashes())
        .agg(count("*").alias("copies"), F.max("id").alias("last_id"))
        .groupBy("dr_no")
        .agg(
            count("*").alias("versions"),
            F.sum("copies").alias("staged_rows"),
            F.max("last_id").alias("last_id"),
        )
        .filter(col("versions") > 1)
    )
    # Hashing distinguishes null from non-null and avoids the sort-based aggregation strings need.
    has_changed = {
        name: expr(f"min(xxhash64({name})) != max(xxhash64({name}))")
        for name in SOURCE_COLUMNS
    }
    changes_df = (
        keyed_df.join(conflicts_df.select("dr_no"), "dr_no", "left_semi")
        .groupBy("dr_no")
        .agg(array_join(_names_if_true(has_changed), ",").alias("changed_columns"))
    )
    return conflicts_df.join(changes_df, "dr_no")


def audit_code_labels(staged_df: DataFrame) -> DataFrame:
    """Return each code's most frequent label, distinct label count and mismatched incident count."""
    stack_args = ", ".join(
        f"'{code}', string({code}), {label}" for code, label in CODE_LABELS.items()
    )
    top_label = most_frequent_label("label")
    return (
        incidents(staged_df, *CODE_LABELS, *CODE_LABELS.values())
        .selectExpr(
            f"stack({len(CODE_LABELS)}, {stack_args}) AS (code_column, code, label)"
        )
        .filter(col("code").isNotNull())
        .groupBy("code_column", "code", "label")
        .agg(count("*").alias("incidents"))
        .groupBy("code_column", "code")
        .agg(
            F.sum("incidents").alias("incidents"),
            count("label").alias("labels"),
            top_label["label"].alias("main_label"),
            (F.sum("incidents") - coalesce(top_label["incidents"], lit(0))).alias(
                "deviating"
            ),
        )
    )


def compute_window_sizes(
    staged_df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Count the rows in each possible run date's window and the pages needed to fetch them."""
    daily_df = checkpoint(staged_df.groupBy("date_rptd").agg(count("*").alias("rows")))
    report_date = col("date_rptd")
    window_start = add_months("run_date", -1)
    run_dates_df = daily_df.agg(
        sequence(F.min(report_date), F.max(report_date)).alias("days"),
        F.sum("rows").alias("total_rows"),
    ).select(explode("days").alias("run_date"), "total_rows")
    window_sizes_df = (
        daily_df.withColumn(
            "run_date", explode(sequence(report_date, date_add(report_date, 31)))
        )
        .filter(window_start <= report_date)
        .groupBy("run_date")
        .agg(F.sum("rows").alias("window_rows"))
    )
    window_rows = coalesce("window_rows", lit(0))
    return run_dates_df.join(window_sizes_df, "run_date", "left").select(
        "run_date",
        window_start.alias("window_start"),
        window_rows.alias("window_rows"),
        (floor(window_rows / batch_size) + 1).alias("pages"),
        "total_rows",
    )


def summarise_runs(staged_df: DataFrame) -> DataFrame:
    """Compute the metrics the transform would report for each monthly run with a non-empty window."""
    counts_df = staged_df.groupBy(
        *_run_grouping_columns(), "date_occ", *fingerprint_hashes()
    ).count()
    return _group_by_run(counts_df).agg(
        F.sum("count").alias("staged_rows"), *date_span_and_daily_rate("date_occ")
    )


def find_empty_columns_by_run(staged_df: DataFrame) -> DataFrame:
    """List the all-null columns for each monthly run with a non-empty window."""
    non_null_counts_df = staged_df.groupBy(*_run_grouping_columns()).agg(
        count("*").alias("row_count"), *non_null_counts(staged_df.columns)
    )
    is_empty = {name: expr(f"sum({name}) = 0") for name in staged_df.columns}
    dropped_cols = array_compact(_names_if_true(is_empty))
    return _group_by_run(non_null_counts_df).agg(
        F.sum("row_count").alias("row_count"),
        (len(staged_df.columns) - size(dropped_cols)).alias("kept_columns"),
        array_join(dropped_cols, ",").alias("dropped_columns"),
    )


def write_window_without_empty_columns(
    staged_df: DataFrame, workspace: Workspace, run_date: date | str
) -> JobResult:
    """Write a run's window to the table ``window_<run date>``, dropping all-null columns."""
    window = ReportWindow.of_run(run_date)
    pruned_df = drop_all_null_columns(staged_df.filter(window.holds()))
    written = workspace.table(f"window_{window.end}").replace(pruned_df)
    dropped_cols = [name for name in staged_df.columns if name not in pruned_df.columns]
    return workspace.finish("trim_window", written, dropped_columns=dropped_cols)


def _run_grouping_columns() -> list[Column]:
    """Return the columns derived from the report date that `_group_by_run` requires."""
    is_first_day = dayofmonth("date_rptd") == 1
    return [month_start("date_rptd").alias("month"), is_first_day.alias("is_first_day")]


def _group_by_run(df: DataFrame) -> GroupedData:
    """Group by monthly ``run_date``. The first day of a month falls in two runs' windows."""
    run_dates = array(add_months("month", 1), when(col("is_first_day"), col("month")))
    exploded_df = df.withColumn("run_date", explode(run_dates))
    return exploded_df.filter(col("run_date").isNotNull()).groupBy("run_date")


def _names_if_true(conditions: dict[str, Column]) -> Column:
    """Build an array with one element per condition: its name if true, otherwise null."""
    return array(*(when(condition, name) for name, condition in conditions.items()))
