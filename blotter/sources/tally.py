"""Persisted aggregates that are updated incrementally without double counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from blotter.operators.columns import conform_to_schema
from blotter.schema import DATE, LONG, make_schema, concat_schemas
from blotter.scratch import materialize
from blotter.sources.buckets import BucketedTable
from blotter.sources.folders import OverwriteTable


class IncrementalAggregate:
    """Sums of ``measures`` grouped by ``groups``, backed by a ledger of the items already counted.

    A ledger entry has an item's ``identity`` key, its groups and measures, and a ``day`` shared by
    all its duplicates. The ledger is bucketed by identity and sorted by day, so a batch is checked
    only against the days it contains, and duplicates are detected no matter how late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        identity: StructType,
        groups: StructType,
        measures: Sequence[str],
    ):
        self._groups = groups.names
        self._measures = measures
        totals_schema = concat_schemas(
            groups, make_schema(**dict.fromkeys(measures, LONG))
        )
        ledger_schema = concat_schemas(identity, totals_schema, make_schema(day=DATE))
        self._totals = OverwriteTable(spark, f"{path}/totals", totals_schema)
        self._ledger = BucketedTable(
            spark, f"{path}/ledger", ledger_schema, identity.names, ["day"]
        )

    def exists(self) -> bool:
        """Check whether any totals have been committed."""
        return bool(self._totals.commits())

    def uncounted(self, items: DataFrame) -> DataFrame:
        """Return the distinct items that are not yet in the ledger."""
        items = items.distinct()
        return (
            self._ledger.unseen(materialize(items)) if self._ledger.commits() else items
        )

    def add(self, entries: DataFrame, once_as: str | None = None) -> None:
        """Append entries to the ledger and update the totals. Missing measures count as 0.

        Adding `uncounted` items is safe to retry after a failure. Other entries need ``once_as``,
        a commit label that serves as an idempotency key.
        """
        entries = conform_to_schema(entries, self._ledger.schema)
        if once_as:
            self._ledger.append_once(entries, once_as)
        else:
            self._ledger.append(entries)
        self._catch_up()

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._totals.read()

    def superseded(self) -> list[str]:
        """Return the folders of previous snapshots of the totals."""
        return self._totals.superseded()

    def _catch_up(self) -> None:
        """Add all pending ledger entries to the totals, including those from an interrupted run."""
        pending = self._totals.unfollowed(self._ledger.commits())
        if pending:
            totals = self._totals.read()
            combined = totals.unionByName(
                self._ledger.read(pending).select(totals.columns)
            )
            sum_exprs = [
                coalesce(F.sum(name), lit(0)).alias(name) for name in self._measures
            ]
            updated_totals = combined.groupBy(self._groups).agg(*sum_exprs)
            self._totals.replace(updated_totals, pending[-1].follower_label())
