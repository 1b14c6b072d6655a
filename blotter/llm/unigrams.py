"""Unigram baseline with add-one (Laplace) smoothing, for evaluating language models."""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, log10, when

from blotter.llm.arrays import lengths_to_offsets, segment_sums
from blotter.llm.texts import Words, slice_batches
from blotter.scratch import materialize

LOOKED_UP = "n_tokens long, n_known long, log_counts double, other_words array<binary>"
_MAX_COMMON_WORD_LENGTH = 24
_SLICES_PER_FLUSH = 16


@dataclass(frozen=True)
class BroadcastVocabulary:
    """The common words of a vocabulary, shipped to every task for map-side lookups."""

    words: pa.Array
    log_counts: np.ndarray
    texts: int

    def look_up(self, texts: pa.Array) -> dict:
        """Return the `LOOKED_UP` columns: per-text totals over common words and the end token."""
        words = Words.of(texts)
        strings = words.strings()
        vocab_indices = pc.index_in(strings, self.words).fill_null(-1).to_numpy()
        unmatched_offsets = lengths_to_offsets(vocab_indices < 0)[words.firsts]
        log_counts = segment_sums(
            np.append(self.log_counts, 0.0)[vocab_indices], words.firsts
        )
        return {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - np.diff(unmatched_offsets) + (self.texts > 0),
            "log_counts": log_counts + math.log10(self.texts + 1),
            "other_words": pa.ListArray.from_arrays(
                unmatched_offsets, strings.filter(vocab_indices < 0)
            ),
        }


@dataclass(frozen=True)
class Vocabulary:
    """Exact counts of all tokens: ASCII-lowercased words, plus one end token per text."""

    counts: DataFrame
    common: BroadcastVocabulary
    tokens: int
    distinct: int

    @classmethod
    def count(cls, docs: DataFrame, max_common: int = 2**21) -> "Vocabulary":
        """Build a vocabulary by counting every token in the documents.

        A word is common if it is short and its relative frequency is at least ``1 / max_common``,
        so there are at most ``max_common`` common words. All other words are looked up with a join.
        """
        partial_counts_df = docs.select("text").mapInArrow(
            _count_words, "word binary, count long"
        )
        counts_df = merge_partial_counts(partial_counts_df, "word")
        end_token_count = F.sum(when(length("word") == 0, col("count")))
        n_tokens, n_distinct, n_texts = (
            counts_df.agg(F.sum("count"), F.count("*"), end_token_count)
            .fillna(0)
            .first()
        )
        frequent_df = counts_df.filter(col("count") >= n_tokens / max_common)
        table = frequent_df.filter(
            length("word").between(1, _MAX_COMMON_WORD_LENGTH)
        ).toArrow()
        words = table["word"].combine_chunks().cast(pa.binary())
        common = BroadcastVocabulary(
            words, np.log10(table["count"].to_numpy() + 1), n_texts
        )
        return cls(counts_df, common, n_tokens, n_distinct)

    def complete(self, df: DataFrame) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` from the `LOOKED_UP` columns.

        ``df`` must have a unique ``row`` column to use as the join key, and is scanned twice.
        """
        rare_word_totals_df = (
            df.select("row", explode("other_words").alias("word"))
            .join(self.counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(log10(col("count") + 1)).alias("logs"),
            )
        )
        log_counts = col("log_counts") + coalesce("logs", lit(0.0))
        log_total = math.log10(self.tokens + self.distinct + 1)
        return (
            df.join(rare_word_totals_df, "row", "left")
            .withColumn("n_known", col("n_known") + coalesce("known", lit(0)))
            .withColumn("base_score", log_counts - col("n_tokens") * log_total)
            .drop("log_counts", "other_words", "known", "logs")
        )


def merge_partial_counts(partial_counts_df: DataFrame, key: str) -> DataFrame:
    """Sum the per-task partial counts into a total ``count`` per key and materialize the result.

    Repartitioning first avoids map-side aggregation, which would build a large hash table per task
    while combining few rows.
    """
    return materialize(
        partial_counts_df.repartition(key)
        .groupBy(key)
        .agg(F.sum("count").alias("count"))
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per group of slices. The empty word represents the end token."""
    for sub_batches in itertools.batched(slice_batches(batches), _SLICES_PER_FLUSH):
        words = [Words.of(sub_batch["text"]).strings() for sub_batch in sub_batches]
        word_counts = pa.chunked_array(
            [*words, pa.repeat(b"", sum(map(len, sub_batches)))]
        ).value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])
