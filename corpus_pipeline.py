"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the
last return the ``documents`` schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import (
    decontamination,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    tables,
)
from blotter.llm.tokens import Encoder, get_vocabulary_path
from blotter.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster: the smallest id, even if that row is duplicated."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and update ``n_chars``. No rows are dropped, and null texts stay null."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every document, then pack the chunks into 2,048-token sequences.

    A null text is encoded as just the EOS token. `packing.assemble_sequences` turns the result
    into padded training rows.
    """
    encoder = Encoder.from_file(get_vocabulary_path("word_bpe_49k.json"), end_id=1)
    return packing.pack(packing.chunk_documents(docs, encoder))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
