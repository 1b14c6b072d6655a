"""Tables maintained incrementally by merging in the source's weekly releases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from blotter.functions.codes import fill_missing
from blotter.functions.fingerprint import FINGERPRINT_SCHEMA, fingerprint_hashes
from blotter.functions.times import month_start
from blotter.operators.columns import conform_to_schema
from blotter.operators.incidents import latest_per_key
from blotter.operators.ordering import with_previous_row, with_running_total
from blotter.schema import (
    DATE,
    INT,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    TEXT,
    TIMESTAMP,
    UPDATE_SCHEMA,
    make_schema,
    concat_schemas,
)
from blotter.scratch import materialize
from blotter.sources.buckets import KeyedTable, UpdateLog
from blotter.sources.tally import IncrementalAggregate
from blotter.workspace import Workspace

_RELEASE_ORDER = ["published_at", "update_id"]


class CurrentReports:
    """The latest version of each report (SCD Type 1).

    Each row stores its source release and a fingerprint of the original staged row, so merges are
    idempotent and releases can be applied in any order.
    """

    _SCHEMA = concat_schemas(UPDATE_SCHEMA, make_schema(started_as=FINGERPRINT_SCHEMA))

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._table = KeyedTable(
            workspace.spark, workspace.path("current_reports"), self._SCHEMA, "dr_no"
        )

    def start_from(self, staged_df: DataFrame) -> None:
        """Initialise the table with each report's latest staged row, unless it already exists."""
        if not self._table.exists():
            latest_df = _get_latest_staged(staged_df, self._workspace)
            initial_df = latest_df.withColumn(
                "started_as", struct(*fingerprint_hashes())
            )
            self._table.merge(conform_to_schema(initial_df, self._SCHEMA))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert reports, overwriting an existing row only if the incoming release is newer."""
        valid_df = _filter_valid_keys(updates_df, "updates", self._workspace)
        source_df = latest_per_key(valid_df, "dr_no", _RELEASE_ORDER)
        release = struct(*_RELEASE_ORDER)
        target_df = self._table.read(keys=updates_df).select(
            "dr_no", "started_as", release.alias("held")
        )
        upserts_df = source_df.join(target_df, "dr_no", "left").filter(
            col("held.update_id").isNull() | (release > col("held"))
        )
        self._table.merge(upserts_df.select(self._SCHEMA.names))

    def read(self) -> DataFrame:
        """Return one row per report, with an ``outcome`` of inserted, updated or unchanged."""
        outcome = (
            when(col("started_as").isNull(), "inserted")
            .when(col("update_id").isNull(), "unchanged")
            .when(col("started_as") == struct(*fingerprint_hashes()), "unchanged")
            .otherwise("updated")
        )
        return self._table.read().select(*SOURCE_COLUMNS, outcome.alias("outcome"))

    def superseded(self) -> list[str]:
        """Return the directories that the table no longer references."""
        return self._table.superseded()


class VersionHistory:
    """Every version of each report, with its changed columns and validity period (SCD Type 2).

    A late-arriving release can fall anywhere in a report's history, so all updates are logged and
    each merge recomputes the history of the affected reports. A report's version count never
    decreases, so upserting by version number leaves no stale rows.
    """

    _SCHEMA = concat_schemas(
        make_schema(
            dr_no=TEXT, version_no=INT, valid_from=TIMESTAMP, valid_to=TIMESTAMP
        ),
        make_schema(changed_columns=TEXT),
        SOURCE_SCHEMA[1:],
    )

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        spark = workspace.spark
        path = workspace.path("version_history")
        self._log = UpdateLog(spark, f"{path}/releases", UPDATE_SCHEMA)
        self._table = KeyedTable(
            spark, f"{path}/versions", self._SCHEMA, "dr_no", "version_no"
        )

    def start_from(self, staged_df: DataFrame) -> None:
        """Store each report's latest staged row as version 1, unless the table already exists."""
        if not self._table.exists():
            initial_df = _get_latest_staged(staged_df, self._workspace).withColumn(
                "version_no", lit(1)
            )
            self._table.merge(conform_to_schema(initial_df, self._SCHEMA))

    def merge(self, updates_df: DataFrame) -> None:
        """Merge updates into the history in release order. Duplicate updates have no effect."""
        deduped_df = _filter_valid_keys(
            updates_df, "updates", self._workspace
        ).distinct()
        batch_df = materialize(deduped_df.withColumn("version_no", lit(1)))
        self._log.add(batch_df)
        first_versions_df = self._table.read(keys=batch_df)
        staged_df = conform_to_schema(
            first_versions_df.filter(col("valid_from").isNull()), UPDATE_SCHEMA
        )
        events_df = materialize(staged_df.unionByName(self._log.of_reports(batch_df)))
        self._table.merge(conform_to_schema(_get_changed_rows(events_df), self._SCHEMA))

    def read(self) -> DataFrame:
        """Return one row per report and ``version_no``."""
        return self._table.read()

    def superseded(self) -> list[str]:
        """Return the directories that the table no longer references."""
        return self._table.superseded()


class MonthlyCounts:
    """Incident counts per area and occurrence month, split into initial load and later updates."""

    def __init__(self, workspace: Workspace):
        self._tally = IncrementalAggregate(
            workspace.spark,
            workspace.path("monthly_counts"),
            identity=FINGERPRINT_SCHEMA,
            groups=make_schema(area=TEXT, month_period=DATE),
            measures=["incidents_before", "added"],
        )

    def start_from(self, staged_df: DataFrame) -> None:
        """Initialise the counts from staging, unless they exist. Merges never rescan staging."""
        if not self._tally.exists():
            self._count(staged_df, "incidents_before")

    def merge(self, updates_df: DataFrame) -> None:
        """Add incidents that have not been counted yet, including late arrivals for any month."""
        self._count(updates_df, "added")

    def read(self) -> DataFrame:
        """Return the stored counts, with their sum as ``incidents_after``."""
        total = col("incidents_before") + col("added")
        return self._tally.read().withColumn("incidents_after", total)

    def superseded(self) -> list[str]:
        """Return the directories that the table no longer references."""
        return self._tally.superseded()

    def _count(self, reports_df: DataFrame, measure: str) -> None:
        incidents_df = reports_df.filter(col("date_occ").isNotNull()).select(
            *fingerprint_hashes(),
            fill_missing("area").alias("area"),
            month_start("date_occ").alias("month_period"),
            col("date_rptd").alias("day"),
        )
        self._tally.add(self._tally.uncounted(incidents_df).withColumn(measure, lit(1)))


def _filter_valid_keys(
    df: DataFrame, source_name: str, workspace: Workspace
) -> DataFrame:
    workspace.set_aside(f"unnumbered_{source_name}", df.filter(col("dr_no").isNull()))
    return df.filter(col("dr_no").isNotNull())


def _get_latest_staged(staged_df: DataFrame, workspace: Workspace) -> DataFrame:
    return latest_per_key(
        _filter_valid_keys(staged_df, "staged_reports", workspace), "dr_no", ["id"]
    )


def _get_changed_rows(df: DataFrame) -> DataFrame:
    """Return rows that differ from the report's previous row. Staged (unpublished) rows sort first."""
    previous = col("previous")
    changed_cols = (
        when(~previous[name].eqNullSafe(col(name)), name) for name in SOURCE_COLUMNS
    )
    changes_df = (
        with_previous_row(df, "dr_no", _RELEASE_ORDER)
        .withColumn(
            "changed_columns", when(previous.isNotNull(), concat_ws(",", *changed_cols))
        )
        .filter(~col("changed_columns").eqNullSafe(""))
        .drop("previous")
    )
    # Compute version numbers and end times on a narrow projection, then join back to the full rows.
    changes_df = materialize(changes_df.withColumn("release", struct(*_RELEASE_ORDER)))
    keys_df = changes_df.select("dr_no", "release", lit(1).alias("one"))
    numbered_df = with_running_total(keys_df, "one", ["release"], per=["dr_no"])
    valid_to_df = numbered_df.select(
        "dr_no",
        (col("position") - 1).alias("position"),
        col("release.published_at").alias("valid_to"),
    )
    periods_df = numbered_df.join(valid_to_df, ["dr_no", "position"], "left")
    renames = {"position": "version_no", "published_at": "valid_from"}
    return changes_df.join(periods_df, ["dr_no", "release"]).withColumnsRenamed(renames)
