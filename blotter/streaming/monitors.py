"""Streaming jobs that incrementally maintain summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, datediff, lit, struct

from blotter.functions.codes import fill_missing
from blotter.functions.fingerprint import FINGERPRINT_SCHEMA, fingerprint_hashes
from blotter.functions.geo import is_missing_location
from blotter.functions.times import report_delay_days, utc_date, week_start
from blotter.operators.ordering import summarise_changes
from blotter.schema import DATE, LONG, TEXT, TIMESTAMP, make_schema, concat_schemas
from blotter.scratch import materialize
from blotter.sources.buckets import KeyedTable, UpdateLog
from blotter.sources.tally import IncrementalAggregate
from blotter.streaming.batches import run_micro_batches
from blotter.workspace import Workspace

LATE_AFTER_DAYS = 30

_EVENT_SCHEMA = make_schema(published_at=TIMESTAMP, update_id=LONG, status=TEXT)
_CASE_SCHEMA = make_schema(
    dr_no=TEXT, events=LONG, first=_EVENT_SCHEMA, last=_EVENT_SCHEMA, changes=LONG
)


def count_weeks(
    reports: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Maintain incident and late-report counts per area and week of occurrence."""
    aggregate = IncrementalAggregate(
        workspace.spark,
        workspace.path("weekly_area_counts"),
        identity=FINGERPRINT_SCHEMA,
        groups=make_schema(area=TEXT, week_period=DATE),
        measures=["incidents", "late_reports"],
    )
    measures_df = reports.filter(col("date_occ").isNotNull()).select(
        *fingerprint_hashes(),
        fill_missing("area").alias("area"),
        week_start("date_occ").alias("week_period"),
        lit(1).alias("incidents"),
        (report_delay_days() > LATE_AFTER_DAYS).alias("late_reports"),
        col("date_rptd").alias("day"),
    )

    def process_batch(batch_df: DataFrame, _batch_label: str) -> None:
        aggregate.add(aggregate.uncounted(batch_df))

    run_micro_batches(measures_df, workspace, "count_weeks", process_batch, every)
    return aggregate.read()


def watch_releases(
    updates: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Maintain row counts and data quality metrics for each weekly release.

    ``deliveries`` includes duplicate rows; the other measures are deduplicated by ``update_id``.
    """
    aggregate = IncrementalAggregate(
        workspace.spark,
        workspace.path("release_monitor"),
        identity=make_schema(update_id=LONG),
        groups=make_schema(release_week=DATE),
        measures=["deliveries", "updates", "no_date", "no_position", "old_reports"],
    )
    release_week = week_start(utc_date("published_at"))
    measures_df = updates.select(
        "update_id",
        release_week.alias("release_week"),
        lit(1).alias("updates"),
        report_delay_days().isNull().alias("no_date"),
        is_missing_location().alias("no_position"),
        (datediff(release_week, "date_rptd") > LATE_AFTER_DAYS).alias("old_reports"),
        release_week.alias("day"),
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        delivery_counts_df = batch_df.groupBy("release_week", "day").agg(
            count("*").alias("deliveries")
        )
        increments_df = aggregate.uncounted(batch_df).unionByName(
            delivery_counts_df, allowMissingColumns=True
        )
        aggregate.add(increments_df, once_as=batch_label)

    run_micro_batches(measures_df, workspace, "watch_releases", process_batch, every)
    return aggregate.read()


def follow_cases(
    updates: DataFrame, workspace: Workspace, every: str | None = None
) -> DataFrame:
    """Maintain one row per report with its first status, current status and status change count.

    In-order updates are applied incrementally to the stored summary. A late or duplicate update
    can fall anywhere in a report's history, so that report is recomputed from the update log.
    """
    spark = workspace.spark
    update_log = UpdateLog(
        spark,
        workspace.path("case_status/events"),
        concat_schemas(make_schema(dr_no=TEXT), _EVENT_SCHEMA),
    )
    case_table = KeyedTable(
        spark, workspace.path("case_status/current"), _CASE_SCHEMA, "dr_no"
    )
    events_df = updates.filter(col("dr_no").isNotNull()).select(
        "dr_no",
        "published_at",
        "update_id",
        fill_missing("status_desc").alias("status"),
    )

    def process_batch(batch_df: DataFrame, _batch_label: str) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        update_log.add(deduplicated_df)
        summaries_df = _summarise_status_changes(deduplicated_df)
        if case_table.exists():
            summaries_df = _merge_with_history(
                summaries_df, case_table.read(keys=deduplicated_df), update_log
            )
        case_table.merge(summaries_df)

    run_micro_batches(events_df, workspace, "follow_cases", process_batch, every)
    return case_table.read().select(
        "dr_no",
        col("events").alias("updates"),
        col("first.status").alias("first_status"),
        col("last.status").alias("current_status"),
        col("last.update_id").alias("last_update_id"),
        col("changes").alias("status_changes"),
    )


def _summarise_status_changes(events_df: DataFrame) -> DataFrame:
    return summarise_changes(
        events_df, "dr_no", "status", ["published_at", "update_id"]
    )


def _merge_with_history(
    batch_summaries_df: DataFrame, stored_df: DataFrame, update_log: UpdateLog
) -> DataFrame:
    """Return the full-history summary of each report in a batch."""
    previous = col("past")
    previous_df = stored_df.select("dr_no", struct("*").alias("past"))
    joined_df = materialize(batch_summaries_df.join(previous_df, "dr_no", "left"))
    is_in_order = previous.isNull() | (previous["last"] < col("first"))
    changed_at_boundary = previous["last"]["status"] != col("first.status")
    prior_changes = previous["changes"] + changed_at_boundary.cast("long")
    incremental_df = joined_df.filter(is_in_order).select(
        "dr_no",
        (col("events") + coalesce(previous["events"], lit(0))).alias("events"),
        coalesce(previous["first"], "first").alias("first"),
        "last",
        (col("changes") + coalesce(prior_changes, lit(0))).alias("changes"),
    )
    return incremental_df.unionByName(
        _summarise_status_changes(
            materialize(update_log.of_reports(joined_df.filter(~is_in_order)))
        )
    )
