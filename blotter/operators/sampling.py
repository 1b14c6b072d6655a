"""Sampling and subsetting operators for test runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    replace,
    row_number,
    uuid,
    xxhash64,
)

_NUM_HASH_BUCKETS = 1_000_000


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a hash-based sample of ``fraction`` of the non-null keys.

    The sample depends only on the key and the seed, so it is independent of partitioning and
    consistent across tables that share the key.
    """
    bucket = pmod(xxhash64(lit(seed), key), lit(_NUM_HASH_BUCKETS))
    return df.filter(col(key).isNotNull() & (bucket < fraction * _NUM_HASH_BUCKETS))


def with_random_id(df: DataFrame, name: str = "uuid") -> DataFrame:
    """Prepend a random 32-digit hex id column. Materialize the result before reusing it."""
    return df.select(replace(uuid(), lit("-")).alias(name), "*")


def take_first_rows(df: DataFrame, id_col: str, count: int) -> DataFrame:
    """Return the first ``count`` rows by the unique integer ``id_col``, adding a ``row_index``.

    A plain sort and limit would read every column and send ``count`` rows from every task to a
    single task. Counting rows per id range first gives an upper bound for predicate pushdown.
    """
    blocks_df = df.groupBy(expr(f"`{id_col}` div {count}").alias("block")).agg(
        F.count("*").alias("size"), F.max(id_col).alias("largest")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("block")) - col("size")
    first_blocks_df = (
        blocks_df.orderBy("block").limit(count).withColumn("earlier", preceding_rows)
    )
    (upper_bound,) = (
        first_blocks_df.filter(col("earlier") < count).agg(F.max("largest")).first()
    )

    row_index = row_number().over(Window.orderBy(id_col)) - 1
    head_df = df.filter(col(id_col) <= lit(upper_bound)).orderBy(id_col).limit(count)
    return head_df.select(row_index.alias("row_index"), "*")
