"""Distributed connected components for graphs of any size and topology.

Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the member of
its neighbourhood with the lowest hash. Each iteration removes a constant fraction of the nodes on
average, so even a long path converges in a logarithmic number of iterations, and a high-degree node
costs only a min aggregation over its edges. If the graph has subgraphs of a known, bounded size,
callers can label those first.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from blotter.scratch import materialize

# Pickle this module's helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the id of one of the member nodes.

    ``edges`` must have node id columns ``a`` and ``b`` of type long.
    """
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")))
    merge_maps = []
    while not edges.isEmpty():
        # A checkpoint would keep the joins' size estimates, which compound until planning stalls.
        merge_maps.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_maps)))
        )
        edges = materialize(contract_edges(edges, merge_maps[-1]))
    if not merge_maps:
        return edges.toDF("node", "component")
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        labels = relabel_nodes(merge_map, "component", labels)
    return labels


def connected_components_by_tile(edges: DataFrame) -> DataFrame:
    """Like `connected_components`, for ``edges`` that each lie within one ``tile`` (a long id).

    Every node must belong to a single tile, and each tile's edges must fit in one task's memory.
    """
    partitioned_edges = (
        edges.select("tile", "a", "b").repartition("tile").sortWithinPartitions("tile")
    )
    return partitioned_edges.mapInArrow(
        _label_complete_tiles, "node long, component long"
    )


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component ids, leaving unlabelled nodes as is."""
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, then drop self-loops and duplicate edges."""
    relabelled = relabel_nodes(relabel_nodes(edges, "a", labels), "b", labels).filter(
        col("a") != col("b")
    )
    return relabelled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node id in each one's component.

    Uses vectorised union-find: attach each tree to its smallest neighbour and compress paths, until
    no edge spans two trees.
    """
    nodes, endpoints = np.unique([a, b], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash node among it and its neighbours."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _label_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components batch by batch, buffering the last tile as it may span the next batch."""

    def label_edges(edges: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(local_connected_components(*edges[1:])), ["node", "component"]
        )

    buffered_edges = np.zeros((3, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [buffered_edges, [column.to_numpy() for column in batch.columns]]
        )
        complete_edges, buffered_edges = np.hsplit(
            edges, [np.searchsorted(edges[0], edges[0, -1])]
        )
        yield label_edges(complete_edges)
    yield label_edges(buffered_edges)
