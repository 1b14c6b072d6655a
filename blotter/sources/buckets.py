"""Tables bucketed by key, so that merging a batch never shuffles the existing data.

Only the incoming batch is repartitioned to match the buckets. Each task then streams its bucket of
stored rows through a hash join, with the batch's keys as the build side.
"""

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.types import StructType

from blotter.operators.columns import empty_dataframe
from blotter.operators.dates import collect_distinct_dates, is_in_dates
from blotter.schema import INT, make_schema, concat_schemas
from blotter.session import min_shuffle_partitions, estimate_num_partitions
from blotter.sources.folders import AppendOnlyTable, Commit

# Read only on a table's first write. If unset, the bucket count is derived from that write's size.
NUM_BUCKETS_CONF_KEY = "spark.blotter.buckets"


class BucketedTable(AppendOnlyTable):
    """An append-only table bucketed by ``key`` and sorted by ``sort_by`` within each bucket.

    Spark reads bucketing metadata only from its catalog, so the directory is registered as an
    external table with one partition per commit. The directory remains the source of truth.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        like: "BucketedTable | None" = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._sort_by = list(sort_by)
        self._like = like

    def bucket_count(self) -> int:
        """Return the number of buckets, inherited from the ``like`` table if one was given.

        The count is set on the first write. Until then it is Spark's default parallelism.
        """
        if self._like:
            return self._like.bucket_count()
        if marker_files := self._glob("_BUCKETS.*"):
            return int(marker_files[0].rpartition(".")[2])
        return self.spark.sparkContext.defaultParallelism

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits (all by default) using a bucketed scan."""
        commits = self.commits() if commits is None else commits
        if not commits:
            return empty_dataframe(self.spark, self.schema)
        table_name = self._registered()
        partitions = [_parse_commit_partition(commit.path) for commit in commits]
        partition_specs = " ".join(
            f"PARTITION (commit = '{partition}')" for partition in partitions
        )
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        stored_df = self.spark.table(table_name).filter(col("commit").isin(partitions))
        return stored_df.select(self.schema.names)

    def probes(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys of ``df``, co-partitioned as the build side of a hash join."""
        keys = df.select(self.key).distinct()
        return keys.repartition(self.bucket_count(), *self.key).hint("shuffle_hash")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose non-null key is not already in the table.

        ``df`` is evaluated several times. The table must be sorted by a single date column, and
        rows with the same key must have the same date. This lets the scan skip the parts of each
        file that contain none of the dates in ``df``.
        """
        (date_col,) = self._sort_by
        stored_keys = (
            self.read()
            .filter(is_in_dates(date_col, collect_distinct_dates(df, date_col)))
            .select(self.key)
        )
        matched_keys = stored_keys.join(self.probes(df), self.key, "left_semi")
        return df.join(matched_keys, self.key, "left_anti")

    def _save(self, df: DataFrame, path: str) -> None:
        # Reserve the directory first so files from a failed write cannot end up in the next commit.
        self._files.make_folder(path)
        self._fix_bucket_count(df)
        num_buckets = self.bucket_count()
        table_name = self._registered()
        bucketed_df = df.select(self.schema.names).repartition(num_buckets, *self.key)
        with min_shuffle_partitions(df.sparkSession, num_buckets):
            bucketed_df.withColumn(
                "commit", lit(_parse_commit_partition(path))
            ).write.insertInto(table_name)

    def _fix_bucket_count(self, df: DataFrame) -> None:
        """Record the bucket count in a marker file if it has not been set yet.

        Unless configured, it is sized for ``df`` and rounded up to a multiple of the core count.
        """
        if self._like:
            self._like._fix_bucket_count(df)
        elif not self._glob("_BUCKETS.*"):
            num_buckets = self.spark.conf.get(NUM_BUCKETS_CONF_KEY, None)
            if num_buckets is None:
                num_cores = self.spark.sparkContext.defaultParallelism
                num_buckets = num_cores * math.ceil(
                    estimate_num_partitions(df.count(), len(self.schema)) / num_cores
                )
            self._files.write_text(f"{self.path}/_BUCKETS.{int(num_buckets)}")

    def _registered(self) -> str:
        sort_clause = f"SORTED BY ({', '.join(self._sort_by)})" if self._sort_by else ""
        column_defs = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        location = (
            self._files.qualified(self.path).replace("\\", "\\\\").replace("'", "\\'")
        )
        table_ddl = f"""({column_defs}, commit string) USING parquet PARTITIONED BY (commit)
            CLUSTERED BY ({', '.join(self.key)}) {sort_clause} INTO {self.bucket_count()} BUCKETS
            LOCATION '{location}'"""
        table_name = f"blotter_{hashlib.sha256(table_ddl.encode()).hexdigest()[:24]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        return table_name


class KeyedTable:
    """A merge-on-read table that supports upserts and has one row per non-null key.

    To avoid rewriting a large table for a small upsert, each merge writes only its own rows. These
    changes override the base rows at read time, bucket by bucket, and are compacted into the base
    once they exceed a quarter of its size.
    """

    _FOLD_AT = 0.25

    def __init__(self, spark: SparkSession, path: str, schema: StructType, *key: str):
        self.key = list(key)
        self._base = BucketedTable(spark, f"{path}/base", schema, key)
        changes_schema = concat_schemas(schema, make_schema(merge=INT))
        self._changes = BucketedTable(
            spark, f"{path}/changes", changes_schema, key, like=self._base
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._base.commits())

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing existing rows with the same key. This is idempotent."""
        if not self.exists():
            self._base.append(df)
            return
        last_commit_number = max(
            (commit.number for commit in self._changes.commits()), default=0
        )
        new_commit = self._changes.append(
            df.withColumn("merge", lit(last_commit_number))
        )
        base_size = self._base.size_in_bytes(self._base.commits()[-1:])
        if self._changes.size_in_bytes(self._unfolded()) > self._FOLD_AT * base_size:
            self._base.append(self.read(), new_commit.follower_label())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to ``keys``."""
        uncompacted_commits = self._unfolded()
        base_df, changes_df = self._base.read(
            self._base.commits()[-1:]
        ), self._changes.read(uncompacted_commits)
        if keys is not None:
            lookup_keys = self._base.probes(keys)
            base_df, changes_df = (
                df.join(lookup_keys, self.key, "left_semi")
                for df in (base_df, changes_df)
            )
        unchanged_df = base_df.join(
            changes_df.select(self.key).hint("shuffle_hash"), self.key, "left_anti"
        )
        if len(uncompacted_commits) > 1:
            latest_merge = F.max("merge").over(Window.partitionBy(self.key))
            changes_df = changes_df.withColumn("_latest", latest_merge).filter(
                "merge = _latest"
            )
        columns = self._base.schema.names
        return unchanged_df.select(columns).union(changes_df.select(columns))

    def superseded(self) -> list[str]:
        """Return the paths of old base snapshots and compacted change commits.

        The latest change commit is always excluded so that commit numbering is preserved.
        """
        uncompacted_commits = self._unfolded()
        compacted_commits = [
            commit
            for commit in self._changes.commits()[:-1]
            if commit not in uncompacted_commits
        ]
        return [commit.path for commit in self._base.commits()[:-1] + compacted_commits]

    def _unfolded(self) -> list[Commit]:
        return self._base.unfollowed(self._changes.commits())


class UpdateLog:
    """The full history of published updates for each report, used to order late-arriving updates.

    A single report can have many updates, so its rows are salted across buckets to limit skew.
    """

    _SALTS = 16

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        salted_schema = concat_schemas(schema, make_schema(salt=INT))
        self._table = BucketedTable(spark, path, salted_schema, ["dr_no", "salt"])

    def add(self, updates_df: DataFrame) -> None:
        """Append updates without reading the log. Duplicates are dropped on read."""
        salt = pmod(F.hash("update_id"), lit(self._SALTS))
        self._table.append(updates_df.withColumn("salt", salt))

    def of_reports(self, reports_df: DataFrame) -> DataFrame:
        """Return the deduplicated updates for the report numbers in ``reports_df``."""
        salts = explode(sequence(lit(0), lit(self._SALTS - 1)))
        lookup_keys = self._table.probes(
            reports_df.select("dr_no").distinct().withColumn("salt", salts)
        )
        return (
            self._table.read()
            .join(lookup_keys, self._table.key, "left_semi")
            .distinct()
            .drop("salt")
        )


def _parse_commit_partition(commit_path: str) -> str:
    return commit_path.rpartition("/commit=")[2]
