"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of the minimum match length. For exact results, identical windows must be
routed to the same shard, so routing depends only on a window's *anchor* (its minimizer): the
smallest hash of its k-mers. Adjacent windows with the same destination are shuffled as one *segment*.

1. Count the anchors. A window with a unique anchor cannot repeat, so its bytes are not shuffled.
2. Assign every other anchor one of its locations as its partition key, ``home``. The anchors of a
   duplicated passage pick the same location, so the passage is shuffled as one segment.
3. Build a suffix array per shard. Windows are duplicates if the longest common prefix (LCP) of
   their suffixes is at least the window length.
4. Salt skewed keys that are too large for one shard, such as a passage in a third of all documents.
   Each salted shard forwards one occurrence of each distinct window to another pass with longer
   k-mers. Eventually the anchor covers the whole window.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from blotter.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    sliding_argmin,
)
from blotter.llm.documents import KEY_TYPE, document_key, text_or_empty
from blotter.llm.expressions import complement_spans, merge_spans, span
from blotter.llm.suffix_array import build_plcp_array, build_suffix_array
from blotter.llm.texts import MEGABYTE, to_binary_array, flatten, slice_batches
from blotter.scratch import checkpoint, materialize, eager_shuffle_cleanup, tidied_up

_HASHED_AT_ONCE = 2**15
_HOME_BYTES = 2**14
_NARROWING = 17


def remove_repeats(
    docs: DataFrame, length: int = 400, shard_bytes: int = MEGABYTE
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns each row's ``doc_id``, its UTF-8 size ``n_bytes``, the maximal removed ``spans`` and the
    ``kept`` bytes. ``kept`` is binary because a span may end inside a character. All occurrences
    are removed, including those that overlap within one text. Matches never cross text boundaries.

    Null and empty texts yield no kept bytes and no spans. Duplicate rows count as copies of each
    other. Every input row, even with a null ID, has an output row. Empty input returns no rows.
    """
    texts_df = docs.select(
        document_key(), text_or_empty().cast("binary").alias("bytes")
    )
    with tidied_up(docs.sparkSession), eager_shuffle_cleanup(docs.sparkSession):
        spans_df = checkpoint(_find_repeated_spans(texts_df, length, shard_bytes))
    # Never broadcast the spans: they grow with the corpus, and a checkpoint's size is only an estimate.
    joined_df = texts_df.join(spans_df.hint("merge"), "key", "left")
    annotated_df = joined_df.withColumn("spans", coalesce("spans", array()))
    kept_slices = transform(
        complement_spans(col("spans"), F.length("bytes")),
        lambda gap: _slice_bytes(gap["start"], gap["end"]).cast("string"),
    )
    return annotated_df.select(
        "key.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        concat_ws("", kept_slices).cast("binary").alias("kept"),
    )


def classify_windows(
    text: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start offsets of all duplicated windows and of each window's first occurrence."""
    suffix_array = build_suffix_array(text)
    is_new_prefix = (build_plcp_array(text, suffix_array) < length)[suffix_array]
    # A window that would cross a segment boundary does not count as an occurrence.
    is_window = np.zeros(len(text), bool)
    is_window[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    is_valid = is_window[suffix_array]
    starts = suffix_array[is_valid]
    group_ids = np.cumsum(is_new_prefix)[is_valid]
    duplicate_starts = starts[np.bincount(group_ids)[group_ids] > 1]
    return np.sort(duplicate_starts), np.sort(
        np.minimum.reduceat(starts, find_run_starts(group_ids))
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the merged duplicate ``spans`` for each ``key`` that has any."""
    texts_df = texts_df.filter(F.length("bytes") >= length).withColumn("at", lit(0))
    pass_results = []
    num_kmers = math.ceil(0.7 * length)
    while not pass_results or not texts_df.isEmpty():
        segments_df = materialize(_find_candidate_segments(texts_df, length, num_kmers))
        # A shard must hold several windows, or deduplicating within it would not shrink the data.
        shards = _assign_shards(segments_df, max(shard_bytes, 8 * length))
        pass_results.append(materialize(_search_shards(shards, length)))
        texts_df = (
            pass_results[-1]
            .filter(col("bytes").isNotNull())
            .select("key", "at", "bytes")
        )
        num_kmers = math.ceil(num_kmers / _NARROWING)
    duplicates_df = reduce(DataFrame.union, pass_results).filter(col("bytes").isNull())
    spans = collect_set(span(col("at"), col("end")))
    return duplicates_df.groupBy("key").agg(merge_spans(spans).alias("spans"))


def _find_candidate_segments(
    texts_df: DataFrame, length: int, num_kmers: int
) -> DataFrame:
    """Return segments with non-unique anchors, with partition key ``home`` and row ID ``serial``.

    In both the input and the output, ``bytes`` is the content at offset ``at`` of document ``key``.
    Spans here are measured in windows rather than bytes, so no window is assigned to two segments.
    """

    def extract_anchor_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column="bytes"):
            text_ids, run_columns = _find_anchor_runs(batch["bytes"], length, num_kmers)
            source_columns = {
                name: batch[name].take(text_ids) for name in ("key", "at")
            }
            yield pa.record_batch({**source_columns, **run_columns})

    schema = f"key {KEY_TYPE}, at int, start int, end int, anchor long, occurrences int"
    runs_df = materialize(texts_df.mapInArrow(extract_anchor_runs, schema))
    location_hash = xxhash64("key", floor((col("at") + col("start")) / _HOME_BYTES))
    partition_key = F.min(location_hash if num_kmers > 1 else "anchor").alias("home")
    anchors_df = runs_df.groupBy("anchor").agg(
        F.sum("occurrences").alias("n"), partition_key
    )
    candidates_df = (
        runs_df.join(materialize(anchors_df.filter(col("n") > 1).drop("n")), "anchor")
        .groupBy("key", "at", "home")
        .agg(merge_spans(collect_set(struct("start", "end"))).alias("spans"))
        .select("key", "at", "home", inline("spans"))
        .groupBy("key", "at")
        .agg(collect_list(struct("start", "end", "home")).alias("wanted"))
    )
    segment_structs = transform(
        "wanted",
        lambda candidate: struct(
            (col("at") + candidate["start"]).alias("at"),
            candidate["home"].alias("home"),
            _slice_bytes(candidate["start"], candidate["end"] + length - 1).alias(
                "bytes"
            ),
        ),
    )
    segments_df = texts_df.join(candidates_df, ["key", "at"]).select(
        "key", inline(segment_structs)
    )
    return segments_df.withColumn("serial", monotonically_increasing_id())


def _assign_shards(segments_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each segment a ``shard``. A ``salted`` shard holds part of one skewed ``home`` key."""
    key_sizes_df = materialize(
        segments_df.groupBy("home").agg(F.sum(F.length("bytes")).alias("size"))
    )
    num_shards = math.ceil(
        (key_sizes_df.agg(F.sum("size")).first()[0] or 1) / shard_bytes
    )
    num_salts = ceil(col("size") / shard_bytes)
    skewed_keys_df = key_sizes_df.filter(num_salts > 1).select(
        "home", num_salts.alias("salts")
    )
    is_salted = col("salts").isNotNull()
    salted_shard = xxhash64("home", pmod(xxhash64("serial"), "salts"))
    shard = when(is_salted, salted_shard).otherwise(
        pmod(xxhash64("home"), lit(num_shards))
    )
    return segments_df.join(skewed_keys_df, "home", "left").select(
        "key", "at", "bytes", shard.alias("shard"), is_salted.alias("salted")
    )


def _find_anchor_runs(
    texts: pa.Array, length: int, num_kmers: int
) -> tuple[np.ndarray, dict]:
    """Return the text index and output columns for each run of windows that share an anchor.

    A window's anchor is the minimum of its ``num_kmers`` k-mer hashes. In periodic text, the same
    anchor appears at many positions in one run; ``occurrences`` counts them. Every text must be
    at least one window long.
    """
    data, offsets = flatten(texts)
    text_bounds = np.concatenate([offsets, offsets - length + 1])
    starts, positions, anchors = [], [], []
    for block_start in range(0, len(data) - length + 1, _HASHED_AT_ONCE):
        block = data[block_start : block_start + _HASHED_AT_ONCE + length - 1]
        hashes = _rolling_hashes(block, length - num_kmers + 1)
        min_indices = sliding_argmin(hashes, num_kmers)
        change_points = find_run_starts(min_indices)
        starts.append(block_start + change_points)
        positions.append(block_start + min_indices[change_points])
        anchors.append(hashes[min_indices[change_points]])
    position_changes = find_run_starts(np.concatenate(positions))
    starts = np.concatenate(starts)[position_changes]
    anchors = np.concatenate(anchors)[position_changes]

    # Windows between two split points share an anchor position and lie in the same text, or in none.
    split_points = np.union1d(
        starts,
        text_bounds[(text_bounds >= 0) & (text_bounds <= len(data) - length + 1)],
    )
    anchors = anchors[np.searchsorted(starts, split_points[:-1], side="right") - 1]
    starts, ends = split_points[:-1], split_points[1:]
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = ends - 1 + length <= offsets[text_ids + 1]
    text_ids = text_ids[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    anchors = anchors[in_bounds]

    text_starts = offsets[text_ids]
    run_starts = find_run_starts(
        text_ids, anchors, (starts - text_starts) // _HOME_BYTES
    )
    occurrences = np.diff(run_starts, append=len(text_ids))
    return text_ids[run_starts], {
        "start": (starts - text_starts)[run_starts].astype(np.int32),
        "end": (ends - text_starts)[run_starts + occurrences - 1].astype(np.int32),
        "anchor": anchors[run_starts].view(np.int64),
        "occurrences": occurrences.astype(np.int32),
    }


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position by repeatedly combining the hashes of two halves."""
    hashes = (data + np.uint64(1)) * GOLDEN_RATIO
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= GOLDEN_RATIO
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def _search_shards(shards: DataFrame, length: int) -> DataFrame:
    """Find duplicate windows in each shard and return them as runs from ``at`` to ``end``.

    Duplicate runs have null ``bytes``. Rows with ``bytes`` are runs forwarded to the next pass.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        text, offsets = flatten(shard["bytes"].combine_chunks())

        def build_runs(starts: np.ndarray, include_bytes: bool) -> pa.Table:
            segment_ids = np.searchsorted(offsets, starts, side="right") - 1
            run_starts = find_run_starts(starts - np.arange(len(starts)), segment_ids)
            run_segments = segment_ids[run_starts]
            sizes = np.diff(run_starts, append=len(starts)) - 1 + length
            doc_offsets = (
                shard["at"].to_numpy()[run_segments]
                + starts[run_starts]
                - offsets[run_segments]
            )
            content = pa.nulls(len(run_starts), pa.binary())
            if include_bytes:
                content = to_binary_array(
                    text[concat_ranges(starts[run_starts], sizes)],
                    lengths_to_offsets(sizes),
                )
            bounds = {
                "at": doc_offsets.astype(np.int32),
                "end": (doc_offsets + sizes).astype(np.int32),
            }
            return pa.table(
                {"key": shard["key"].take(run_segments), **bounds, "bytes": content}
            )

        duplicate_starts, first_starts = classify_windows(text, offsets, length)
        forwarded_starts = (
            first_starts if shard["salted"][0].as_py() else first_starts[:0]
        )
        return pa.concat_tables(
            [build_runs(duplicate_starts, False), build_runs(forwarded_starts, True)]
        )

    schema = f"key {KEY_TYPE}, at int, end int, bytes binary"
    return shards.groupBy("shard", "salted").applyInArrow(search_shard, schema)


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring("bytes", start + 1, end - start)
