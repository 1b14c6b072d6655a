"""Train the context-mixing model on a full corpus and score documents with it.

Training counts the corpus's events (see `blotter.llm.context_mixing`) and shards the distinct ones
by their last four bytes of context. Each shard thus holds all statistics for its long contexts and
builds its own hash tables for them, so a larger corpus adds shards instead of raising the load
factor. Only the few short contexts share one set of tables. Each shard trains a mixer online, and
the mixers are averaged. Both steps use every byte of every training text.

The model is frozen during scoring, so a text's score is independent of other rows and of
partitioning. The costs of the most frequent events are broadcast; all other events are shuffled to
their shard, which computes the same cost.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from blotter.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, segment_sums
from blotter.llm.context_mixing import (
    LONG_ORDERS,
    SHORT_ORDERS,
    Mixer,
    pack_counts,
    count_bits,
    extract_events,
    add_long_context_tables,
)
from blotter.llm.documents import document_id
from blotter.llm.texts import MEGABYTE, slice_batches
from blotter.llm.unigrams import LOOKED_UP, Vocabulary, merge_partial_counts
from blotter.scratch import materialize, eager_shuffle_cleanup, tidied_up
from blotter.session import overridden

_NUM_TABLE_CHUNKS = 32
_MAX_BUFFERED_EVENTS = 2**21
_EVENTS_PER_TASK = 2**20
_BUCKETS_PER_DOUBLING = 8
# Bytes of text converted to events at a time; each event needs several 8-byte values in memory.
_EVENT_SLICE_BYTES = MEGABYTE // 4


@dataclass(frozen=True)
class Predictors:
    """The ``count`` of each distinct ``event`` in a corpus, plus the short-context tables."""

    events: DataFrame
    shards: int
    short_tables: Broadcast

    def shard(self) -> Column:
        """Return the shard id for ``event``. Events that share a long context are co-located."""
        context = shiftrightunsigned("event", 8).bitwiseAND(256 ** min(LONG_ORDERS) - 1)
        return pmod(xxhash64(context), lit(self.shards)).cast("int").alias("shard")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: predictors, mixer, cached frequent-event costs and baseline vocabulary."""

    predictors: Predictors
    mixer: Mixer
    common_costs: Broadcast
    vocabulary: Vocabulary


def train(
    docs: DataFrame,
    table_bits: int = 21,
    events_per_shard: int = 2**17,
    max_common: int = 2**20,
) -> LanguageModel:
    """Train on the full text of every row, including duplicates. Empty input leaves it untrained.

    Each hash table has ``2 ** table_bits`` four-byte slots, and an event occupies up to eight.
    The costs of at most ``max_common`` events are broadcast; this does not affect scores.
    """
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), _small_arrow_batches(spark):
        vocabulary = Vocabulary.count(docs)
        partial_counts = docs.select("text").mapInArrow(
            _count_events, "event long, count long"
        )
        events = merge_partial_counts(partial_counts, "event")
        num_shards = max(1, math.ceil(events.count() / events_per_shard))
        with tidied_up(spark):
            short_tables = spark.sparkContext.broadcast(
                _build_short_context_tables(events, table_bits)
            )
            predictors = Predictors(events, num_shards, short_tables)
            mixer = _train_mixer(predictors)
            common_events = _most_frequent_events(events, max_common).select(
                col("event").alias("row"), "event"
            )
            cost_table = compute_total_bits(common_events, predictors, mixer).toArrow()
    costs = cost_table["row"].to_numpy().view(np.uint64), cost_table[
        "bits"
    ].to_numpy().astype(np.float32)
    return LanguageModel(
        predictors, mixer, spark.sparkContext.broadcast(costs), vocabulary
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the likelihood of each row's full text.

    Returns ``doc_id``, ``score`` (the log10 probability) and ``bits_per_byte``, which counts the
    end-of-text marker as a byte. The unigram baseline adds ``n_tokens``, ``n_known`` (tokens seen in
    training) and ``base_score``. A null or empty text is scored as just the end-of-text marker.
    Duplicate rows and null ids get no special handling, and empty input returns no rows.
    """
    spark = docs.sparkSession
    common_costs = model.common_costs
    common_words = model.vocabulary.common

    def look_up_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost_cache = _EventCostCache(*common_costs.value)
        for batch in slice_batches(batches, 2 * MEGABYTE):
            chunks = slice_batches([batch], _EVENT_SLICE_BYTES)
            event_lookups = pa.concat_arrays(
                [cost_cache.look_up(chunk["text"]) for chunk in chunks]
            )
            word_lookups = common_words.look_up(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "events": event_lookups, **word_lookups}
            )

    schema = f"doc_id long, events {_EventCostCache.LOOKED_UP}, {LOOKED_UP}"
    lookups = docs.select(document_id(), "text").mapInArrow(look_up_batches, schema)
    with eager_shuffle_cleanup(spark), _small_arrow_batches(spark):
        # Materialize so that a task retry cannot assign different row ids.
        indexed_df = materialize(
            lookups.withColumn("row", monotonically_increasing_id())
        )
        uncached_events = indexed_df.select(
            "row", explode("events.others").alias("event")
        )
        uncached_bits = materialize(
            compute_total_bits(uncached_events, model.predictors, model.mixer)
        )
    total_bits = col("events.bits") + coalesce("bits", lit(0.0))
    return (
        model.vocabulary.complete(indexed_df)
        .join(uncached_bits, "row", "left")
        .select(
            "doc_id",
            (-total_bits * math.log10(2)).alias("score"),
            (total_bits / col("events.size")).alias("bits_per_byte"),
            "n_tokens",
            "n_known",
            "base_score",
        )
    )


def compute_total_bits(
    queries: DataFrame,
    predictors: Predictors,
    mixer: Mixer,
    per_task: int = _EVENTS_PER_TASK,
) -> DataFrame:
    """For each ``row`` in ``queries``, sum the ``bits`` needed to encode its ``event`` values.

    To handle skew, a shard queried for more than ``per_task`` events is replicated and the queries
    are salted by row across its replicas. ``queries`` is read twice.
    """
    short_tables = predictors.short_tables

    def score_shard(shard_queries: pa.Table, shard_counts: pa.Table) -> pa.Table:
        tables = add_long_context_tables(
            short_tables.value, *_unpack_shard(shard_counts)
        )
        event_indices, events = pd.factorize(shard_queries["wanted"].to_numpy())
        row_indices, row_ids = pd.factorize(shard_queries["row"].to_numpy())
        costs = mixer.cost(tables, events.view(np.uint64))
        return pa.table(
            {
                "row": row_ids,
                "bits": np.bincount(row_indices, costs[event_indices]).astype(float),
            }
        )

    sharded_queries = queries.select(
        "row", col("event").alias("wanted"), predictors.shard()
    )
    num_replicas = ceil(count("*") / per_task).cast("int").alias("copies")
    replica_counts = materialize(sharded_queries.groupBy("shard").agg(num_replicas))
    salted_queries = sharded_queries.join(replica_counts, "shard").select(
        "shard", pmod(F.hash("row"), "copies").alias("copy"), "row", "wanted"
    )
    replicated_events = (
        predictors.events.select("event", "count", predictors.shard())
        .join(replica_counts, "shard")
        .withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        .select("shard", "copy", "event", "count")
    )
    cogrouped = _repartition_and_group(salted_queries, "shard", "copy").cogroup(
        _repartition_and_group(replicated_events, "shard", "copy")
    )
    partial_bits = cogrouped.applyInArrow(score_shard, "row long, bits double")
    return partial_bits.groupBy("row").agg(F.sum("bits").alias("bits"))


class _EventCostCache:
    """Task-local cache of event costs that avoids querying the shards."""

    LOOKED_UP = "struct<size: long, bits: double, others: array<long>>"

    def __init__(self, events: np.ndarray, costs: np.ndarray):
        # An odd multiplier keeps events distinct and spreads similar ones across the hash index.
        self._index = pd.Index(events * GOLDEN_RATIO)
        self._costs = np.append(costs.astype(float), 0.0)

    def look_up(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's event count, total bits for cached events, and uncached events."""
        events, offsets = extract_events(texts)
        indices = self._index.get_indexer(events * GOLDEN_RATIO)
        is_miss = indices < 0
        uncached = pa.ListArray.from_arrays(
            lengths_to_offsets(is_miss)[offsets], events[is_miss].view("i8")
        )
        fields = [
            np.diff(offsets),
            segment_sums(self._costs[indices], offsets),
            uncached,
        ]
        return pa.StructArray.from_arrays(fields, ["size", "bits", "others"])


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE cannot coalesce small, CPU-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _most_frequent_events(events: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` events, taking the top count buckets (of about 500) that fit."""
    bucket = floor(log2("count") * _BUCKETS_PER_DOUBLING)
    histogram = sorted(events.groupBy(bucket).agg(count("*")).collect(), reverse=True)
    running_totals = itertools.accumulate(size for _, size in histogram)
    return events.where(
        bucket.isin(
            [
                bucket_id
                for (bucket_id, _), total in zip(histogram, running_totals)
                if total <= limit
            ]
        )
    )


def _small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Cap Arrow batch size: tasks holding the tables lack memory for 64 MB batches and copies."""
    return overridden(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 * MEGABYTE)
    )


def _count_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate event counts in a sorted buffer, flushing it whenever it exceeds the limit."""
    chunks = slice_batches(batches, 2 * MEGABYTE)
    for first_chunk in chunks:
        events = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for chunk in itertools.chain([first_chunk], chunks):
            subchunks = slice_batches([chunk], _EVENT_SLICE_BYTES)
            raw_events = np.concatenate(
                [extract_events(subchunk["text"])[0] for subchunk in subchunks]
            )
            chunk_events, chunk_counts = np.unique(raw_events, return_counts=True)
            positions = np.searchsorted(events, chunk_events)
            exists = positions != np.searchsorted(events, chunk_events, side="right")
            counts[positions[exists]] += chunk_counts[exists]
            events = np.insert(events, positions[~exists], chunk_events[~exists])
            counts = np.insert(counts, positions[~exists], chunk_counts[~exists])
            if len(events) > _MAX_BUFFERED_EVENTS:
                break
        partial_counts = pa.table({"event": events.view(np.int64), "count": counts})
        yield from partial_counts.to_batches(max_chunksize=2**17)


def _build_short_context_tables(events: DataFrame, table_bits: int) -> np.ndarray:
    """Sum per-task tables. Each ``part`` is the same slot range of all tables, to avoid skew."""

    def build_partial_tables(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        events, counts = _unpack_shard(pa.Table.from_batches(batches))
        for table_index, order in enumerate(SHORT_ORDERS):
            chunks = np.split(
                count_bits(events, counts, order, table_bits), _NUM_TABLE_CHUNKS
            )
            for chunk_index, chunk in enumerate(chunks):
                payload = chunk.astype(np.float32).tobytes()
                yield pa.record_batch(
                    {"part": [chunk_index], "table": [table_index], "counts": [payload]}
                )

    def sum_chunks(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(SHORT_ORDERS), (2 << table_bits) // _NUM_TABLE_CHUNKS))
        for batch in batches:
            for table_index, payload in zip(
                batch["table"].to_pylist(), batch["counts"]
            ):
                total[table_index] += np.frombuffer(payload.as_buffer(), np.float32)
        yield pa.record_batch(
            {"part": key, "counts": [pack_counts(total.reshape(-1, 2)).tobytes()]}
        )

    truncated_event = (
        col("event").bitwiseAND(256 ** (max(SHORT_ORDERS) + 1) - 1).alias("event")
    )
    short_events = merge_partial_counts(
        events.select(truncated_event, "count"), "event"
    )
    num_buckets = max(1, math.ceil(short_events.count() / _EVENTS_PER_TASK))
    grouped = short_events.withColumn(
        "lot", pmod(xxhash64("event"), lit(num_buckets))
    ).groupBy("lot")
    partial_chunks = grouped.applyInArrow(
        build_partial_tables, "part long, table long, counts binary"
    )
    summed_chunks = partial_chunks.groupBy("part").applyInArrow(
        sum_chunks, "part long, counts binary"
    )
    tables = np.zeros(
        (len(SHORT_ORDERS), _NUM_TABLE_CHUNKS, (1 << table_bits) // _NUM_TABLE_CHUNKS),
        "<u4",
    )
    for chunk_index, counts in summed_chunks.collect():
        tables[:, chunk_index] = np.frombuffer(counts, "<u4").reshape(
            len(SHORT_ORDERS), -1
        )
    return tables.reshape(len(SHORT_ORDERS), -1)


def _train_mixer(predictors: Predictors) -> Mixer:
    """Train one mixer per shard and average their parameters."""
    short_tables = predictors.short_tables

    def train_shard(shard: pa.Table) -> pa.Table:
        events, counts = _unpack_shard(shard)
        mixer = Mixer.learn(
            add_long_context_tables(short_tables.value, events, counts), events, counts
        )
        params = np.append(mixer.weights, mixer.corrections).astype(float)
        return pa.table({"parameter": np.arange(len(params)), "value": params})

    shards = _repartition_and_group(
        predictors.events.select("event", "count", predictors.shard()), "shard"
    )
    shard_params = shards.applyInArrow(train_shard, "parameter long, value double")
    mean_params = (
        shard_params.groupBy("parameter").agg(avg("value").alias("value")).toArrow()
    )
    initial_mixer = Mixer.untrained()
    params = np.append(initial_mixer.weights, initial_mixer.corrections)
    params[mean_params["parameter"].to_numpy()] = mean_params["value"].to_numpy()
    weights, corrections = np.split(params, [initial_mixer.weights.size])
    return Mixer(weights.reshape(initial_mixer.weights.shape), corrections)


def _unpack_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return shard["event"].to_numpy().view(np.uint64), shard["count"].to_numpy()
