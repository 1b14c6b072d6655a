"""Proximity clustering on integer axes without an all-pairs comparison.

Space is divided into grid cells, and each cell is equi-joined to a fixed number of nearby cells.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from blotter.functions.geo import grid_cell_index
from blotter.operators.components import (
    connected_components,
    contract_edges,
    connected_components_by_tile,
    relabel_nodes,
)
from blotter.scratch import checkpoint, materialize

_BLOCK_CELLS = 4
_CELLS_PER_TILE = 2**15
_SALTS = 1024


def cluster_adjacent_cells(
    cells: DataFrame,
    axes: Sequence[str],
    group_cols: Sequence[str] = (),
    link_condition: Column | None = None,
) -> DataFrame:
    """Add a ``component`` id shared by transitively adjacent cells, including diagonal neighbours.

    ``cells`` must have one row per ``group_cols`` and ``axes`` combination, with a unique long
    ``node`` id. It is scanned several times. ``link_condition`` is an optional extra predicate on
    two adjacent cells, exposed as the structs ``near`` and ``far``.

    Cells are first merged within square or cubic tiles, which hold a bounded number of cells. Only
    the edges between tiles then need distributed contraction.
    """
    tile_width = round(_CELLS_PER_TILE ** (1 / len(axes)))

    def tile_id(cell_col: str) -> Column:
        return xxhash64(
            *group_cols,
            *(grid_cell_index(col(cell_col)[axis], tile_width) for axis in axes),
        )

    pairs = _find_adjacent_pairs(cells, axes, group_cols)
    edges = materialize(
        (pairs if link_condition is None else pairs.filter(link_condition)).select(
            when(tile_id("near") == tile_id("far"), tile_id("near")).alias("tile"),
            col("near.node").alias("a"),
            col("far.node").alias("b"),
        )
    )
    tile_labels = materialize(
        connected_components_by_tile(edges.filter(col("tile").isNotNull()))
    )
    cross_tile_labels = connected_components(
        contract_edges(edges.filter(col("tile").isNull()), tile_labels)
    )
    initial_df = cells.withColumn("component", col("node"))
    return relabel_nodes(
        relabel_nodes(initial_df, "component", tile_labels),
        "component",
        cross_tile_labels,
    )


def cluster_nearby_points(
    points: DataFrame, id_col: str, group_col: str, max_distances: Mapping[str, int]
) -> DataFrame:
    """Add a ``component`` id shared by all transitively linked points (single-linkage clustering).

    Two points in the same group are linked if they differ by at most ``max_distances[axis]`` on
    every axis. Cells are one unit wider than that distance, so all points in a cell are linked
    without being compared, and the number of distinct positions per cell is bounded however many
    points it contains.
    """
    axes = [f"_cell_{axis}" for axis in max_distances]
    cell_indices = [
        grid_cell_index(col(axis), distance + 1)
        for axis, distance in max_distances.items()
    ]
    # Salt the join key so a dense cell's points are spread over many tasks in the label join.
    salt = pmod(F.hash(id_col), lit(_SALTS))
    indexed_points = checkpoint(points).withColumns(
        {**dict(zip(axes, cell_indices)), "_salt": salt}
    )
    cells = checkpoint(
        indexed_points.groupBy(group_col, *axes).agg(
            F.min(id_col).alias("node"),
            collect_set(struct(*max_distances)).alias("positions"),
            collect_set("_salt").alias("salts"),
        )
    )
    link_condition = exists(
        "near.positions",
        lambda a: exists(
            "far.positions", lambda b: _is_within_distance(a, b, max_distances)
        ),
    )
    labels = cluster_adjacent_cells(cells, axes, [group_col], link_condition).select(
        group_col, *axes, explode("salts").alias("_salt"), "component"
    )
    return indexed_points.join(labels.hint("merge"), [group_col, *axes, "_salt"]).drop(
        *axes, "_salt"
    )


def _find_adjacent_pairs(
    cells: DataFrame, axes: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return each pair of adjacent cells once, as the structs ``near`` and ``far``.

    Replicating a cell to each neighbour would create 13 copies in three dimensions. Instead it is
    replicated to the 4 x 4 x 4 blocks containing those neighbours: fewer than 3 copies on average.
    """
    near_df = cells.select(*group_cols, struct(*cells.columns).alias("near"))
    far_df = cells.select(*group_cols, struct(*cells.columns).alias("far"))
    for axis in axes:
        coordinate = col("near")[axis]
        neighbour_bounds = (
            coordinate if axis == axes[0] else coordinate - 1,
            coordinate + 1,
        )
        blocks = sequence(
            *(grid_cell_index(bound, _BLOCK_CELLS) for bound in neighbour_bounds)
        )
        near_df = near_df.withColumn(axis, explode(blocks))
        far_df = far_df.withColumn(
            axis, grid_cell_index(col("far")[axis], _BLOCK_CELLS)
        )

    a, b = col("near"), col("far")
    is_ordered = struct(*(a[axis] for axis in axes)) < struct(
        *(b[axis] for axis in axes)
    )
    is_adjacent = _is_within_distance(a, b, dict.fromkeys(axes, 1))
    # Force a sort-merge join: size estimates ignore the explode, so Spark could wrongly broadcast.
    return near_df.join(far_df.hint("merge"), [*group_cols, *axes]).filter(
        is_adjacent & is_ordered
    )


def _is_within_distance(
    a: Column, b: Column, max_distances: Mapping[str, int]
) -> Column:
    return reduce(
        operator.and_,
        (F.abs(a[axis] - b[axis]) <= max_distances[axis] for axis in max_distances),
    )
