"""Vectorized text processing on flat Arrow byte buffers, avoiding loops over rows or words."""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
MEGABYTE = 2**20
_SPACE = ord(" ")


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of `flatten`. Offsets count ``data`` items, not bytes."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def wrap_with_markers(column: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    texts = column.cast(pa.binary()).fill_null(b"")
    return pc.binary_join_element_wise(prefix, texts, suffix, b"")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // max_bytes)
        for start, end in itertools.pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one flat buffer, each followed by exactly one space."""

    data: np.ndarray
    bounds: np.ndarray  # byte offset of each word, followed by the total byte length
    firsts: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(
        cls, column: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ) -> "Words":
        """Split on ASCII ``separators``, which must include space. ``lower`` only affects A-Z."""
        table = bytes.maketrans(separators, b" " * len(separators))
        raw, offsets = flatten(wrap_with_markers(column, b"", b" "))
        data = np.frombuffer(
            raw.tobytes().translate(table.lower() if lower else table), np.uint8
        )
        in_word = data != _SPACE
        prev_in_word = np.roll(in_word, 1)
        text_offsets = np.searchsorted(np.flatnonzero(prev_in_word & ~in_word), offsets)
        data = data[in_word | prev_in_word]
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]),
            text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        return to_binary_array(
            self.data[self.data != _SPACE], self.bounds - np.arange(len(self.bounds))
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the space-joined words of each ``[start, end)`` range as a binary array."""
        lengths = np.maximum(self.bounds[ends] - self.bounds[starts] - 1, 0)
        return to_binary_array(
            self.data[concat_ranges(self.bounds[starts], lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte lanes."""
        lengths = np.diff(self.bounds) - 1
        lane_counts = (lengths + 7) >> 3
        byte_offsets = 8 * concat_ranges(0, lane_counts)
        lanes = sliding_uint64(self.data)[
            np.repeat(self.bounds[:-1], lane_counts) + byte_offsets
        ]
        word_offsets = lengths_to_offsets(lane_counts)
        lanes[word_offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        return segment_sums(
            splitmix64(lanes + byte_offsets.view(np.uint64) * GOLDEN_RATIO),
            word_offsets,
        )
