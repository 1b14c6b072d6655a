"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents are split into chunks, which are hash-partitioned into groups of a few thousand so that
no source or long document can cause skew. Each group is packed into context windows of nearly equal
length, starting with the minimum possible number of windows and adding more until none overflows.
"""

import bisect
import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from blotter.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, concat_ranges
from blotter.llm.documents import document_id
from blotter.llm.texts import to_binary_array, flatten
from blotter.llm.tokens import TOKEN_ID_DTYPE, Encoder
from blotter.scratch import materialize

_WINDOW_BITS = 24

# A window is a (total length, chunk indices) pair. A partial partition is a list of its non-empty
# windows, shortest first.
_Window = tuple[int, list[int]]
_get_total_length = itemgetter(0)


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, max_rest: int = 512
) -> DataFrame:
    """Tokenize each full text and split its token ids, including the EOS token, into chunks.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and ``ids``. A document
    first yields as many chunks of ``capacity`` tokens as possible. The remainder is split every
    ``max_rest`` tokens: smaller chunks reduce padding but fragment more documents.

    A null or empty text yields one chunk containing only the EOS token. Duplicate rows and null ids
    get no special handling, and empty input returns no rows.
    """
    encode = encoder.for_tasks(docs.sparkSession)

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            data, offsets = flatten(batch["ids"])
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            num_full, remainder = np.divmod(np.diff(offsets), capacity)
            chunk_counts = num_full - (-remainder // max_rest)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
            chunk_indices = concat_ranges(0, chunk_counts)
            starts = chunk_indices * max_rest + np.minimum(
                chunk_indices, num_full[doc_indices]
            ) * (capacity - max_rest)
            chunk_offsets = np.append(offsets[doc_indices] + starts, offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": np.diff(offsets)[doc_indices],
                    "ids": to_binary_array(data.view(TOKEN_ID_DTYPE), chunk_offsets),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    chunks = docs.select(document_id(), "text").mapInArrow(split_into_chunks, schema)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def pack(chunks: DataFrame, capacity: int = 2048, group_size: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Input columns pass through,
    except that existing ``sequence_id`` and ``offset`` columns are overwritten. Sequence ids are
    unique but not consecutive, and the assignment depends on input order.
    """
    input_df = chunks.drop("sequence_id", "offset")
    row = struct("*").alias("row")
    # A unique row id spreads out duplicate chunks, which would otherwise hash to the same group.
    indexed_df = materialize(
        input_df.select(row, "length", monotonically_increasing_id().alias("n"))
    )
    num_groups = max(1, math.ceil(indexed_df.count() / group_size))

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("n")
        lengths = group["length"].to_numpy()
        windows = pack_windows(lengths.tolist(), capacity)
        order = np.concatenate(windows)
        window_offsets = lengths_to_offsets([len(window) for window in windows])
        window_ids = offsets_to_segment_ids(window_offsets)
        token_offsets = lengths_to_offsets(lengths[order])
        return pa.table(
            {
                "row": group["row"].take(order),
                "sequence_id": (key[0].as_py() << _WINDOW_BITS) + window_ids,
                "offset": token_offsets[:-1]
                - token_offsets[window_offsets[window_ids]],
            }
        )

    schema = (
        indexed_df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    grouped = indexed_df.withColumn(
        "group", pmod(xxhash64("n"), lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(pack_group, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Build one training row per ``sequence_id``, with ``n_tokens`` and the padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_chunks, lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    padded = rpad(
        "ids",
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    ids = when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    return sequences.withColumn("ids", ids)


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the chunk indices for each window. No window is empty or exceeds ``capacity``."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    full_windows = [
        [index] for index, length in enumerate(lengths) if length == capacity
    ]
    remaining = {
        index: length for index, length in enumerate(lengths) if length < capacity
    }
    num_windows, overflow, windows = 0, sum(remaining.values()), []
    while overflow:
        num_windows += math.ceil(overflow / capacity)
        windows = karmarkar_karp_partition(remaining, num_windows)
        overflow = sum(max(0, total - capacity) for total, _ in windows)
    return full_windows + [indices for _, indices in windows]


def karmarkar_karp_partition(
    lengths: dict[int, int], num_windows: int
) -> list[_Window]:
    """Partition chunks into at most ``num_windows`` windows of nearly equal length.

    Each chunk starts as its own partial partition. The two with the largest difference between their
    longest and shortest windows are merged until one remains. Ties go to the lower chunk index.
    """

    def make_heap_entry(index: int, windows: list[_Window]) -> tuple:
        min_length = _get_total_length(windows[0]) if len(windows) == num_windows else 0
        return min_length - _get_total_length(windows[-1]), index, windows

    heap = [
        make_heap_entry(index, [(length, [index])]) for index, length in lengths.items()
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, index, partition = heapq.heappop(heap)
        heapq.heapreplace(
            heap,
            make_heap_entry(
                index, _merge_partitions(partition, heap[0][2], num_windows)
            ),
        )
    return heap[0][2]


def _merge_partitions(
    a: list[_Window], b: list[_Window], num_windows: int
) -> list[_Window]:
    """Merge two partitions, pairing the longest windows of one with the shortest of the other."""
    smaller, larger = sorted((a, b), key=len)
    num_pairs = max(0, len(smaller) + len(larger) - num_windows)
    merged = [
        (len_a + len_b, chunks_a + chunks_b)
        for (len_a, chunks_a), (len_b, chunks_b) in zip(
            reversed(smaller[:num_pairs]), larger
        )
    ]
    del larger[:num_pairs]
    for window in merged + smaller[num_pairs:]:
        bisect.insort(larger, window, key=_get_total_length)
    return larger
