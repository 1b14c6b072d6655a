"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated before the search. Two fingerprints within the Hamming radius differ
in at most that many bit blocks, so each is bucketed by every combination of blocks that could still
match (Manku, Jain and Das Sarma, 2007) and is compared only within its own buckets.

Each bucket is split into shards of bounded size, with one BK-tree per shard. Trees are replicated
to the shards of their bucket through a shuffle, so fingerprints are never collected on the driver.
Each search emits only enough edges to connect its matches, rather than all matching pairs.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from blotter.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, concat_ranges
from blotter.llm.bk_trees import Forest
from blotter.llm.documents import KEY_TYPE, document_key, with_document_key
from blotter.llm.texts import Words, slice_batches
from blotter.operators.components import (
    connected_components,
    relabel_nodes,
    local_connected_components,
)
from blotter.scratch import materialize

_SEED = 42
_TEXT_BATCH_SIZE = 2048
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, tree_size: int = 4096
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate cluster ``component_id``.

    Documents match if their fingerprints differ in at most ``radius`` bits. A cluster is a
    connected component of matches, identified by its smallest ID. Texts without words, including
    nulls, have fingerprint 0 and are matched as usual. Duplicate rows are preserved. A null ID is
    used as the cluster ID only if the cluster has no other ID. Empty input returns no rows.
    """
    return _cluster_documents(docs, shingle, radius, tree_size).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, tree_size: int = 4096
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` cluster: one whose ID is the cluster ID."""
    clusters_df = _cluster_documents(docs, shingle, radius, tree_size)
    canonical_df = clusters_df.filter(col("key") == col("first")).select("key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated_df = (
        with_document_key(docs).withColumn("copy", row_number).filter(col("copy") == 1)
    )
    return deduplicated_df.join(canonical_df, "key", "left_semi").select("row.*")


def compute_simhashes(texts: pa.Array, shingle: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on whitespace and ASCII-lowercased. A text with fewer than ``shingle`` words
    is treated as a single shingle.
    """
    words = Words.of(texts)
    shingle_counts = np.minimum(words.counts, np.maximum(words.counts - shingle + 1, 1))
    text_ids = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    ends = np.minimum(starts + shingle, words.firsts[text_ids + 1])
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    byte_ranges = zip(words.bounds[starts].tolist(), (words.bounds[ends] - 1).tolist())
    hashes = np.fromiter(
        (digest(data[a:b], _SEED) for a, b in byte_ranges), "<u8", len(starts)
    )

    def count_set_bits(byte_lane: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            256 * text_ids + byte_lane, minlength=256 * len(shingle_counts)
        )
        return histogram.reshape(-1, 256).astype(float) @ _BYTE_TO_BITS

    bit_counts = np.hstack(
        [
            count_set_bits(byte_lane)
            for byte_lane in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return majority_bits.view("<i8").ravel()


def find_similarity_edges(
    distinct_df: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of matching pairs.
    """
    fingerprint = col("fingerprint")
    buckets = [
        xxhash64(lit(mask), fingerprint.bitwiseAND(mask))
        for mask in _build_block_masks(radius)
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    candidate_buckets_df = (
        bucketed_df.groupBy("bucket").count().filter(col("count") > 1)
    )
    shard_counts_df = materialize(
        candidate_buckets_df.select(
            "bucket", ceil(col("count") / tree_size).alias("shards")
        )
    )
    shards_df = materialize(
        bucketed_df.join(shard_counts_df, "bucket")
        .groupBy(
            "bucket", "shards", pmod(xxhash64(fingerprint), "shards").alias("shard")
        )
        .agg(sort_array(collect_list(fingerprint)).alias("nodes"))
        .mapInArrow(
            _build_bk_trees,
            "bucket long, shards long, shard long, nodes array<long>, "
            "parents array<int>, distances array<byte>",
        )
    )
    # Matches are symmetric, so each tree is replicated only to its own shard and later ones.
    target_shards = explode(sequence("tree", col("shards") - 1))
    trees_df = shards_df.withColumnRenamed("shard", "tree").withColumn(
        "shard", target_shards
    )
    probes_df = shards_df.select(
        "bucket",
        "shard",
        explode(sequence(lit(0).cast("long"), "shard")).alias("tree"),
        col("nodes").alias("probes"),
    )

    def search_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_arrays = (
                batch[name].flatten().to_numpy() for name in ("parents", "distances")
            )
            forest = Forest(*_unpack_lists(batch["nodes"]), *tree_arrays)
            values, offsets = _unpack_lists(batch["probes"])
            yield _spanning_edges(
                forest.search(values, offsets_to_segment_ids(offsets), radius)
            )

    joined_df = trees_df.join(probes_df.hint("merge"), ["bucket", "shard", "tree"])
    search_input_df = joined_df.select("nodes", "parents", "distances", "probes")
    return search_input_df.mapInArrow(search_trees, "a long, b long").distinct()


def _cluster_documents(
    docs: DataFrame, shingle: int, radius: int, tree_size: int
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint`` and its cluster's canonical key, ``first``."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                chunk = batch.slice(start, _TEXT_BATCH_SIZE)
                fingerprints = compute_simhashes(chunk["text"], shingle)
                yield pa.record_batch(
                    {"key": chunk["key"], "fingerprint": fingerprints}
                )

    texts_df = docs.select(document_key(), "text")
    fingerprints_df = materialize(
        texts_df.mapInArrow(fingerprint_batches, f"key {KEY_TYPE}, fingerprint long")
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    components = connected_components(
        find_similarity_edges(distinct_df, radius, tree_size)
    )
    singletons_df = distinct_df.withColumn("component", col("fingerprint"))
    labelled_df = materialize(relabel_nodes(singletons_df, "component", components))
    # Materialize each side before the join so Spark can split a skewed cluster across many tasks.
    canonical_df = materialize(
        labelled_df.groupBy("component").agg(F.min("rank")["key"].alias("first"))
    )
    return fingerprints_df.join(
        labelled_df.join(canonical_df, "component"), "fingerprint"
    )


def _build_block_masks(radius: int) -> list[int]:
    """Return a signed 64-bit mask for every pair of the ``radius + 2`` bit blocks."""
    boundaries = [64 * block // (radius + 2) for block in range(radius + 3)]
    blocks = [
        (1 << end) - (1 << start) for start, end in itertools.pairwise(boundaries)
    ]
    masks = [a | b for a, b in itertools.combinations(blocks, 2)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_bk_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = Forest.grow(*_unpack_lists(batch["nodes"]))
        for name, values in {
            "parents": forest.parents,
            "distances": forest.distances,
        }.items():
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(forest.offsets, values)
            )
        yield batch


def _unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    values = lists.flatten().to_numpy().view(np.uint64)
    return values, lengths_to_offsets(lists.value_lengths().to_numpy())


def _spanning_edges(matches: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Reduce matches to at most one edge per fingerprint, to the minimum of its local component."""
    edges = [np.zeros((2, 0), np.uint64)]
    num_compacted = 0
    num_pending = 0
    for a, b in matches:
        edges.append(np.array([a, b])[:, a != b])
        num_pending += edges[-1].shape[1]
        if num_pending > 4 * num_compacted:
            edges = [np.array(local_connected_components(*np.hstack(edges)))]
            num_compacted, num_pending = edges[0].shape[1], 0
    nodes, roots = np.array(local_connected_components(*np.hstack(edges))).view(
        np.int64
    )
    return pa.record_batch({"a": roots[nodes != roots], "b": nodes[nodes != roots]})
