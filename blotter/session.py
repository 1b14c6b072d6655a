"""SparkSession creation and configuration helpers for the library's jobs."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

# These settings only affect performance, diagnostics and cleanup, never results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# About 100 MB of shuffled report data, small enough for a task to sort in memory.
_VALUES_PER_TASK = 16_000_000


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("blotter").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def estimate_num_partitions(row_count: int, column_count: int) -> int:
    """Estimate how many partitions are needed to keep partition size bounded as a table grows."""
    return max(1, math.ceil(row_count * column_count / _VALUES_PER_TASK))


def min_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager:
    """Return a context in which shuffles use at least ``num_partitions`` partitions."""
    setting = "spark.sql.shuffle.partitions"
    if int(spark.conf.get(setting)) >= num_partitions:
        return nullcontext()
    return overridden(spark, setting, str(num_partitions))
