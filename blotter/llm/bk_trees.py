"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, vectorised across many trees.

A node has at most one child per Hamming distance, and every value in that child's subtree is at
that distance from the node. By the triangle inequality, a radius search only needs to follow edges
whose distance is within the radius of the query's own distance to the node.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from blotter.llm.arrays import offsets_to_segment_ids, concat_ranges

_EDGE_BITS = 8
_VISIT_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class Forest:
    """BK-trees stored contiguously in flat arrays, each with its root first."""

    values: np.ndarray  # uint64
    offsets: np.ndarray
    parents: np.ndarray  # parent index relative to the tree's root; -1 for the root
    distances: np.ndarray  # Hamming distance to the parent

    @classmethod
    def grow(cls, values: np.ndarray, offsets: np.ndarray) -> "Forest":
        """Build one tree per segment of distinct values, equivalent to inserting them in order."""
        roots = offsets[offsets_to_segment_ids(offsets)]
        parents = roots.copy()
        distances = np.zeros(len(values), np.int8)
        pending = np.flatnonzero(roots != np.arange(len(values)))
        while len(pending):
            distances[pending] = np.bitwise_count(
                values[pending] ^ values[parents[pending]]
            )
            edge_keys = (parents[pending] << _EDGE_BITS) + distances[pending]
            _, first_indices, edge_ids = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edge_children = pending[first_indices[edge_ids]]
            has_collision = edge_children != pending
            pending = pending[has_collision]
            parents[pending] = edge_children[has_collision]
        parents[roots] -= 1
        return cls(values, offsets, (parents - roots).astype(np.int32), distances)

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, value) matches within ``radius``, from each query's own tree."""
        children = np.flatnonzero(self.parents >= 0)
        parents = (self.offsets[offsets_to_segment_ids(self.offsets)] + self.parents)[
            children
        ]
        edge_keys = (parents << _EDGE_BITS) + self.distances[children]
        sort_order = np.argsort(edge_keys)
        edge_keys = edge_keys[sort_order]
        children = children[sort_order]

        stack = [(queries, self.offsets[tree_ids].astype(np.int64))]
        while stack:
            queries, nodes = stack.pop()
            if len(nodes) > _VISIT_BATCH_SIZE:
                stack += zip(np.array_split(queries, 2), np.array_split(nodes, 2))
                continue
            distances = np.bitwise_count(queries ^ self.values[nodes])
            is_match = distances <= radius
            yield queries[is_match], self.values[nodes[is_match]]
            search_keys = (nodes << _EDGE_BITS) + distances
            starts = np.searchsorted(edge_keys, search_keys - radius)
            counts = (
                np.searchsorted(edge_keys, search_keys + radius, side="right") - starts
            )
            if counts.any():
                stack.append(
                    (
                        np.repeat(queries, counts),
                        children[concat_ranges(starts, counts)],
                    )
                )
