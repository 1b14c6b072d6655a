"""Helpers that write intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from blotter.filesystem import FileSystem
from blotter.session import overridden

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A temporary folder stands in only when the setting is absent and Spark runs in one process.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="blotter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so later steps do not recompute it."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    Unlike `checkpoint`, this allows column pruning and gives joins accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    _materialized_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files as soon as each action finishes.

    Otherwise they remain until garbage collection. Use this for steps that write out their results.
    """
    return overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def tidied_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialize` created within this context."""
    created_paths: list[str] = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in created_paths:
            FileSystem(spark, path).remove(path)
