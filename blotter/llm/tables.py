"""Readers for the corpus tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, plus 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")
