"""Queries that run each corpus operator with production parameters on a data directory's tables."""

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from blotter.llm import (
    decontamination,
    language_model,
    packing,
    quality_model,
    quality_rules,
    repeats,
    simhash,
    token_files,
    toxicity,
)
from blotter.llm.documents import document_id, text_or_empty
from blotter.llm.expressions import bind_once, total_span_length
from blotter.llm.measures import Measures, with_text_metrics
from blotter.llm.tables import read_benchmark, read_documents, read_labels
from blotter.llm.tokens import Encoder, count_token_ids, get_vocabulary_path
from blotter.scratch import new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on weak labels from heuristics."""
    docs = read_documents(spark, data_dir)
    return quality_model.score(docs, quality_model.train(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing language model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, of=7)
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a subword model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    model = toxicity.train(docs, read_labels(spark, data_dir).filter(~is_held_out))
    predicted = (col("score") >= 0.7).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_rules = quality_rules.BASE_RULES
    all_rules = {
        **base_rules,
        **quality_rules.order_rules(docs, quality_rules.STYLE_RULES),
    }

    def evaluate_rules(metrics: Measures) -> Column:
        def add_rule_flags(counts: Column) -> Column:
            # These counts are output for every document anyway, so the rules reuse them.
            precomputed = dataclasses.replace(
                metrics, **{name: counts[name] for name in metric_names}
            )
            base_failed = quality_rules.first_rejecting_rule(
                base_rules, precomputed
            ).isNotNull()
            is_kept = quality_rules.first_rejecting_rule(
                all_rules, precomputed
            ).isNull()
            return counts.withField("base_failed", base_failed).withField(
                "kept", is_kept
            )

        counts = (
            getattr(metrics, name).cast("long").alias(name) for name in metric_names
        )
        return bind_once(struct(*counts), add_rule_flags)

    return docs.select(
        document_id(), inline(array(with_text_metrics(text_or_empty(), evaluate_rules)))
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and summarize the result for each document."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = Encoder.from_file(get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    token_files.write_corpus(read_documents(spark, data_dir), encoder, output_dir)
    return token_files.read_corpus(spark, output_dir).select(
        "doc_id",
        "start",
        count_token_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return their positions."""
    encoder = Encoder.from_file(get_vocabulary_path("word_bpe_49k.json"), end_id=1)
    return packing.pack(
        packing.chunk_documents(read_documents(spark, data_dir), encoder).drop("ids")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    overlaps_df = decontamination.find_overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold``, based only on its ID. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
