"""Output tables with atomic commits, safe against job failures and retries.

Spark's overwrite mode deletes the old rows before the new ones exist, and its append mode cannot
distinguish a retry from new data. Each write therefore goes to a new folder ``commit=<number>-<label>``,
which is visible to readers only once it has a marker file. This avoids atomic renames, which object
stores lack. A table supports one writer at a time. Nothing is ever deleted; `superseded` lists the
folders that a retention policy may expire.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.filesystem import FileSystem
from blotter.operators.columns import empty_dataframe

_COMMIT_MARKER = "_COMMITTED"
_THROUGH_PREFIX = "through."


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True, order=True)
class Commit:
    """A single write to a table."""

    number: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        """Parse a commit from its folder path."""
        number, _, label = path.rpartition("/commit=")[2].partition("-")
        return cls(int(number), label, path)

    def follower_label(self) -> str:
        """Return the label a downstream table uses to record this commit as its high-water mark."""
        return f"{_THROUGH_PREFIX}{self.number}"


class _FolderTable:
    """A table stored as commit folders. Reading it before the first write requires a ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._files = FileSystem(spark, path)

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        markers = self._glob(f"commit=*/{_COMMIT_MARKER}")
        return sorted(Commit.at(marker.rpartition("/")[0]) for marker in markers)

    def has_commit(self, label: str) -> bool:
        """Check whether a completed commit has this label."""
        return bool(self._glob(f"commit={'[0-9]' * 8}-{label}/{_COMMIT_MARKER}"))

    def unfollowed(self, upstream_commits: Sequence[Commit]) -> list[Commit]:
        """Return the upstream commits that this table has not processed yet."""
        labels = [
            commit.label
            for commit in self.commits()
            if commit.label.startswith(_THROUGH_PREFIX)
        ]
        high_water_mark = int(labels[-1].removeprefix(_THROUGH_PREFIX)) if labels else 0
        return [
            commit for commit in upstream_commits if commit.number > high_water_mark
        ]

    def size_in_bytes(self, commits: Sequence[Commit]) -> int:
        """Return the total file size of the given commits."""
        return sum(self._files.size_in_bytes(commit.path) for commit in commits)

    def _write(
        self, rows: DataFrame, label: str, subfolders: Sequence[str] = ()
    ) -> Commit:
        number = 1 + max(
            (Commit.at(path).number for path in self._glob("commit=*")), default=0
        )
        path = f"{self.path}/commit={number:08d}-{label}"
        self._save(rows, path)
        for name in subfolders:
            self._files.make_folder(f"{path}/{name}")
        self._mark_finished(path)
        return Commit(number, label, path)

    def _save(self, rows: DataFrame, path: str) -> None:
        writer = rows.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer.partitionBy(*self.partition_by).save(path)

    def _mark_finished(self, path: str) -> None:
        self._files.write_text(f"{path}/{_COMMIT_MARKER}")

    def _read(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.options(
            basePath=self.path, **self.file_format.read_options
        )
        df = reader.load(list(paths), self.file_format.name, schema)
        if schema is None:
            return df.drop("commit")
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _glob(self, pattern: str) -> list[str]:
        return self._files.glob(f"{self.path}/{pattern}")


class OverwriteTable(_FolderTable):
    """A table whose latest commit is its current snapshot."""

    def replace(self, rows: DataFrame, label: str = "replace") -> DataFrame:
        """Overwrite the table and return the stored rows. A failure leaves the old snapshot intact."""
        return self._read([self._write(rows, label).path], rows.schema)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read([commit.path for commit in self.commits()[-1:]])

    def superseded(self) -> list[str]:
        """Return the folders of previous snapshots."""
        return [commit.path for commit in self.commits()[:-1]]


class AppendOnlyTable(_FolderTable):
    """A table made up of all its commits. Each append is atomic."""

    def append(
        self, rows: DataFrame, label: str = "append", clustered: bool = False
    ) -> Commit:
        """Append rows as a new commit.

        Rows are rebalanced unless ``clustered`` says that each task already writes to few partitions.
        Rebalancing avoids small files while still splitting very large partitions.
        """
        if self.partition_by and not clustered:
            rows = rows.hint("rebalance", *self.partition_by)
        return self._write(rows, label)

    def append_once(self, rows: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping the write if ``label`` is already committed."""
        if not self.has_commit(label):
            self.append(rows, label)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, or all commits by default."""
        commits = self.commits() if commits is None else commits
        return self._read([commit.path for commit in commits])


class RunPartitionedTable(_FolderTable):
    """A table with one ``run_date=<date>`` partition per run, read from the latest commit that has it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, path, schema, ["run_date"], file_format)

    def replace(self, rows: DataFrame, run_dates: Sequence[date]) -> None:
        """Atomically overwrite the ``run_dates`` partitions. A run with no rows gets an empty one."""
        if len(run_dates) > 1:
            rows = rows.hint("rebalance", "run_date")
        self._write(rows, "runs", [f"run_date={run_date}" for run_date in run_dates])

    def folders(self) -> dict[date, str]:
        """Map each run date to its current partition folder."""
        return {
            date.fromisoformat(path[-10:]): path for path in self._finished_outputs()
        }

    def read(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the partitions of the given run dates, or all partitions by default."""
        folders = self.folders()
        selected_dates = (
            folders if run_dates is None else folders.keys() & set(run_dates)
        )
        return self._read([folders[run_date] for run_date in sorted(selected_dates)])

    def superseded(self) -> list[str]:
        """Return the partition folders that a rerun has replaced."""
        return sorted(set(self._finished_outputs()) - set(self.folders().values()))

    def _finished_outputs(self) -> list[str]:
        committed_paths = {commit.path for commit in self.commits()}
        partition_paths = self._glob("commit=*/run_date=*")
        return sorted(
            path
            for path in partition_paths
            if path.rpartition("/")[0] in committed_paths
        )
