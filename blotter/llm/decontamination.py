"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

The minimum n-gram hash in each sliding window of words is selected as a fingerprint. Identical
windows select the same fingerprint, so joining documents to benchmark items on it has no false
negatives. Each candidate is then extended word by word in both directions, so the result is exact.

A bitmap of the benchmark fingerprints filters out nearly all of the corpus before the join. Its
size is fixed; a larger benchmark only raises its false positive rate.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    reverse,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    zip_with,
)

from blotter.llm.arrays import (
    GOLDEN_RATIO,
    splitmix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    sliding_argmin,
)
from blotter.llm.documents import KEY_TYPE, document_key, with_document_key
from blotter.llm.expressions import merge_spans, span
from blotter.llm.texts import Words, slice_batches
from blotter.scratch import materialize

# A word is a run of ASCII alphanumeric or non-ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_BITMAP_BITS = 26
_FINGERPRINT_SCHEMA = (
    "fingerprint long, window int, position long, before binary, onward binary"
)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find the spans where a document shares ``window`` consecutive words with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than the window must match in full.
    Texts are not truncated, and ASCII case and punctuation are ignored. Returns each row's
    ``doc_id``, ``n_words``, maximal matching ``spans``, and ``item_ids`` (sorted, distinct strings).

    Null and empty texts have no words and never match. An item with a null id produces spans but is
    omitted from ``item_ids``. Duplicate documents and null ids each get an output row. An empty
    benchmark produces no spans, and empty input returns no rows.
    """
    overlaps = _compute_overlaps(docs, benchmark, window, gram)
    return overlaps.select("key.doc_id", "n_words", "spans", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return the rows for which `find_overlaps` finds no overlap, unchanged."""
    overlaps = _compute_overlaps(docs, benchmark, window, gram)
    # Materialize so Spark knows the size and, if it is small, can avoid shuffling the texts.
    contaminated = materialize(overlaps.filter(F.size("spans") > 0).select("key"))
    return (
        with_document_key(docs).join(contaminated, "key", "left_anti").select("row.*")
    )


def winnow(
    words: Words, text_indices: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the positions and hashes of the n-grams selected as fingerprints of the given texts."""
    gram = min(gram, window)
    starts = concat_ranges(
        words.firsts[text_indices],
        np.maximum(words.counts[text_indices] - window + 1, 0),
    )
    word_hashes = ngram_hashes = words.hashes()
    for shift in range(1, gram):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO + word_hashes[shift:]
    ngram_hashes = splitmix64(ngram_hashes + np.uint64(window))
    positions = sliding_argmin(ngram_hashes, window - gram + 1)[starts]
    positions = positions[find_run_starts(positions)]
    return positions, ngram_hashes[positions]


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    item_fingerprints = materialize(_fingerprint_benchmark(benchmark, window, gram))
    # Window sizes in use: the full window, plus the length of any shorter item.
    window_sizes = [
        row["window"] for row in item_fingerprints.select("window").distinct().collect()
    ]
    fingerprinted_docs = materialize(
        _fingerprint_documents(
            docs, window_sizes or [window], gram, _build_bitmap(item_fingerprints)
        )
    )

    doc_fingerprints = fingerprinted_docs.select("key", inline("prints")).alias("doc")
    candidates = doc_fingerprints.join(
        item_fingerprints.alias("item"), ["fingerprint", "window"]
    )
    left_length = _common_prefix_length(
        reverse(_split_words("doc.before")), reverse(_split_words("item.before"))
    )
    right_length = _common_prefix_length(
        _split_words("doc.onward"), _split_words("item.onward")
    )
    position = col("doc.position")
    matches = (
        candidates.select(
            "key",
            "item_id",
            "window",
            span(position - left_length, position + right_length).alias("span"),
        )
        .filter(col("span.end") - col("span.start") >= col("window"))
        .groupBy("key")
        .agg(
            collect_set("span").alias("spans"), collect_set("item_id").alias("item_ids")
        )
    )
    return fingerprinted_docs.join(matches, "key", "left").select(
        "key",
        "n_words",
        merge_spans(coalesce("spans", array())).alias("spans"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"], SEPARATORS)
            window_sizes = np.minimum(words.counts, window)
            for size in np.unique(window_sizes[window_sizes > 0]).tolist():
                positions, hashes = winnow(
                    words, np.flatnonzero(window_sizes == size), size, gram
                )
                item_indices, fingerprints = _attach_context(
                    words, positions, hashes, size, gram
                )
                yield fingerprints.append_column(
                    "item_id", batch["item_id"].take(item_indices)
                )

    items = benchmark.select(col("item_id").cast("string"), "text")
    return items.mapInArrow(
        fingerprint_batches, f"{_FINGERPRINT_SCHEMA}, item_id string"
    )


def _fingerprint_documents(
    docs: DataFrame, window_sizes: list[int], gram: int, bitmap: np.ndarray
) -> DataFrame:
    """Return each row's ``key``, ``n_words`` and bitmap-filtered fingerprints (``prints``)."""

    def find_candidates(words: Words, window: int) -> tuple[np.ndarray, pa.RecordBatch]:
        positions, hashes = winnow(words, np.arange(len(words.counts)), window, gram)
        bit_indices = hashes >> (64 - _BITMAP_BITS)
        in_bitmap = (bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
        return _attach_context(
            words, positions[in_bitmap], hashes[in_bitmap], window, gram
        )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"], SEPARATORS)
            text_indices, fingerprints = zip(
                *(find_candidates(words, window) for window in window_sizes)
            )
            text_indices = np.concatenate(text_indices)
            order = np.argsort(text_indices, kind="stable")
            by_text = pa.ListArray.from_arrays(
                np.searchsorted(text_indices[order], np.arange(len(batch) + 1)),
                pa.concat_arrays(
                    [records.to_struct_array() for records in fingerprints]
                ).take(order),
            )
            yield pa.record_batch(
                {"key": batch["key"], "n_words": words.counts, "prints": by_text}
            )

    schema = (
        f"key {KEY_TYPE}, n_words long, prints array<struct<{_FINGERPRINT_SCHEMA}>>"
    )
    return docs.select(document_key(), "text").mapInArrow(fingerprint_batches, schema)


def _attach_context(
    words: Words, positions: np.ndarray, hashes: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return each fingerprint's text index and a row with the words of all windows containing it."""
    text_indices = offsets_to_segment_ids(words.firsts)[positions]
    context_starts = np.maximum(
        positions - max(window - gram, 0), words.firsts[text_indices]
    )
    context_ends = np.minimum(positions + window, words.firsts[text_indices + 1])
    return text_indices, pa.record_batch(
        {
            "fingerprint": hashes.view(np.int64),
            "window": np.full(len(text_indices), window, np.int32),
            "position": positions - words.firsts[text_indices],
            "before": words.phrases(context_starts, positions),
            "onward": words.phrases(positions, context_ends),
        }
    )


def _build_bitmap(fingerprints: DataFrame) -> np.ndarray:
    bit_indices = fingerprints.select(
        shiftrightunsigned("fingerprint", 64 - _BITMAP_BITS).alias("bit")
    )
    by_cell = bit_indices.groupBy(shiftright("bit", 6).alias("cell"))
    nonzero_cells = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _split_words(col_name: str) -> Column:
    return array_remove(split(col(col_name).cast("string"), " "), "")


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1
