"""The staging table, which holds every report row ever loaded, typed but not cleaned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from blotter.functions.fingerprint import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    fingerprint_hashes,
)
from blotter.functions.times import month_start
from blotter.operators.columns import conform_to_schema, empty_dataframe
from blotter.operators.incidents import deduplicate_reports
from blotter.operators.ordering import with_row_number
from blotter.runs import ReportWindow
from blotter.schema import (
    DATE,
    LONG,
    SOURCE_COLUMNS,
    STAGING_SCHEMA,
    STAGING_LINEAGE_SCHEMA,
    make_schema,
    concat_schemas,
)
from blotter.scratch import materialize
from blotter.sources.buckets import BucketedTable
from blotter.sources.folders import AppendOnlyTable, Commit, OverwriteTable

# Commit labels: rows with existing ids, rows assigned sequential ids, and those also known to be new.
_PLAIN = "append"
_NUMBERED = "numbered"
_NEW = "new"


class StagingTable:
    """An append-only Parquet table in ``<root>/staging``, partitioned by report month.

    ``archive`` holds rows previously staged elsewhere. They are treated as part of the table, but
    are read in place rather than copied.

    Two narrow index tables let appends avoid scanning the stored rows: one of staged extract ids and
    one of row fingerprints. Each is updated incrementally when it is next needed.
    """

    def __init__(
        self, spark: SparkSession, root: str, archive: DataFrame | None = None
    ):
        self._archive = archive
        self._definition = OverwriteTable(spark, f"{root}/staging/definition")
        self._loads = AppendOnlyTable(
            spark,
            f"{root}/staging/loads",
            concat_schemas(STAGING_LINEAGE_SCHEMA, make_schema(report_month=DATE)),
            partition_by=["report_month"],
        )
        self._extracts = AppendOnlyTable(
            spark, f"{root}/staging/extracts", make_schema(extract_id=LONG)
        )
        self._fingerprints = BucketedTable(
            spark,
            f"{root}/staging/fingerprints",
            concat_schemas(FINGERPRINT_SCHEMA, make_schema(date_rptd=DATE)),
            key=FINGERPRINT_COLUMNS,
            sort_by=["date_rptd"],
        )

    def exists(self) -> bool:
        """Check whether the table has been created."""
        return bool(self._definition.commits())

    def create(self) -> bool:
        """Create the table if missing and return whether it was created. Stored rows are untouched."""
        if not self.exists():
            self._definition.replace(
                empty_dataframe(self._definition.spark, STAGING_SCHEMA)
            )
            return True
        existing_schema = self._definition.read().schema.simpleString()
        if existing_schema != STAGING_SCHEMA.simpleString():
            raise ValueError(
                f"{self._definition.path} defines another table: {existing_schema}"
            )
        return False

    def append(self, df: DataFrame) -> Commit:
        """Append rows that already have ids. Columns are matched by name; missing ones are null."""
        return self._store(df, _PLAIN, clustered=False)

    def append_numbered(self, df: DataFrame, order_by: Sequence[str]) -> list[Commit]:
        """Append rows with sequential ids starting after the maximum stored id.

        ``order_by`` should roughly follow the report date, as it also determines the file layout.
        Returns the new commit in a list, which is empty if there were no rows.
        """
        return self._store_numbered(df, order_by, _NUMBERED)

    def staged_extracts(self) -> DataFrame:
        """Return the ``extract_id`` of every extract with staged rows."""
        if pending := self._extracts.unfollowed(self.commits()):
            extract_ids = (
                self._loads.read(pending).select("extract_id").dropna().distinct()
            )
            self._extracts.append(extract_ids, pending[-1].follower_label())
        return self._extracts.read()

    def append_extracts(self, records: DataFrame) -> DataFrame:
        """Append records ordered by ``extract_id`` and ``first_place``, and return the stored rows."""
        return self.read_commits(
            self.append_numbered(records, ["extract_id", "first_place"])
        )

    def append_new(self, reports: DataFrame) -> list[Commit]:
        """Deduplicate reports and append those not yet stored, so reruns are idempotent."""
        self._index_stored_rows()
        new_reports = deduplicate_reports(reports).select(
            *SOURCE_COLUMNS, *fingerprint_hashes()
        )
        if self._fingerprints.commits():
            new_reports = self._fingerprints.unseen(materialize(new_reports))
        commits = self._store_numbered(
            new_reports, ["date_rptd", *FINGERPRINT_COLUMNS], _NEW
        )
        self._index_stored_rows()
        return commits

    def read(
        self, window: ReportWindow | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Read all rows, or those in ``window``. ``with_origin`` adds ``extract_id`` and ``run_date``."""
        df = self._rows()
        if window:
            df = df.filter(window.month_starts().holds("report_month") & window.holds())
        return df.select(
            (STAGING_LINEAGE_SCHEMA if with_origin else STAGING_SCHEMA).names
        )

    def commits(self) -> list[Commit]:
        """Return the commits of all loads, oldest first."""
        return self._loads.commits()

    def commits_of_new_rows(self) -> list[Commit]:
        """Return the commits written by `append_new`."""
        return [commit for commit in self.commits() if commit.label == _NEW]

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits, including ``extract_id`` and ``run_date``."""
        return self._loads.read(commits).drop("report_month")

    def _index_stored_rows(self) -> None:
        index = self._fingerprints
        if self._archive is not None:
            index.append_once(self._prints(self._laid_out(self._archive)), "archive")
        if pending := index.unfollowed(self.commits()):
            index.append(
                self._prints(self._loads.read(pending)), pending[-1].follower_label()
            )

    def _store_numbered(
        self, df: DataFrame, order_by: Sequence[str], label: str
    ) -> list[Commit]:
        numbered_df = with_row_number(df, "id", order_by, start=self._largest_id() + 1)
        return (
            []
            if numbered_df.isEmpty()
            else [self._store(numbered_df, label, clustered=True)]
        )

    def _store(self, df: DataFrame, label: str, clustered: bool) -> Commit:
        if not self.exists():
            raise FileNotFoundError(
                f"The staging table {self._loads.path} has not been created"
            )
        return self._loads.append(self._laid_out(df), label, clustered)

    def _rows(self) -> DataFrame:
        loads = self._loads.read()
        return (
            loads
            if self._archive is None
            else loads.unionByName(self._laid_out(self._archive))
        )

    def _largest_id(self) -> int:
        """Return the maximum id, scanning from the latest numbered load, whose ids exceed earlier ones."""
        commits = self.commits()
        numbered_indices = [
            i for i, commit in enumerate(commits) if commit.label != _PLAIN
        ]
        df = (
            self._loads.read(commits[numbered_indices[-1] :])
            if numbered_indices
            else self._rows()
        )
        return df.agg(coalesce(F.max("id"), lit(0))).first()[0]

    @staticmethod
    def _prints(df: DataFrame) -> DataFrame:
        return df.select(*fingerprint_hashes(), "date_rptd").distinct()

    @staticmethod
    def _laid_out(df: DataFrame) -> DataFrame:
        conformed_df = conform_to_schema(df, STAGING_LINEAGE_SCHEMA)
        return conformed_df.withColumn("report_month", month_start("date_rptd"))
