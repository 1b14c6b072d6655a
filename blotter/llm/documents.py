"""Helpers for document join keys, column selection and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: long, digest: long>"

_BUCKETS_PER_DOUBLING = 64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long, the type used in output schemas."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a join key that identifies a document even if its id is null or not unique.

    Rows with the same id and text share a key. Its type is `KEY_TYPE`.
    """
    return struct("doc_id", xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the join ``key`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(document_key(), struct("*").alias("row"))


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` whole rows, with at most ``max_bytes`` of total text if given.

    Rows are hashed by id (and text, if ``max_bytes`` is set) into about 4,000 buckets of
    geometrically increasing size, and each bucket is selected if it still fits. The limits are thus
    guaranteed, a small table is returned in full, and the sample is independent of partitioning.
    """
    text = lit("") if max_bytes is None else text_or_empty()
    row_hash = shiftrightunsigned(xxhash64("doc_id", text), 1) + 1.0
    bucket = floor(log2(row_hash) * _BUCKETS_PER_DOUBLING)
    bucket_stats = df.groupBy(bucket).agg(count("*"), F.sum(octet_length(text)))
    selected_buckets = []
    rows_left = max_rows
    bytes_left = max_bytes or 0
    for bucket_id, num_rows, num_bytes in sorted(bucket_stats.collect()):
        if num_rows <= rows_left and num_bytes <= bytes_left:
            selected_buckets.append(bucket_id)
            rows_left = rows_left - num_rows
            bytes_left = bytes_left - num_bytes
    return df.filter(bucket.isin(selected_buckets))
