"""Check connected components and proximity clustering against a brute-force reference."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from blotter.operators.components import (
    connected_components,
    connected_components_by_tile,
)
from blotter.operators.proximity import cluster_nearby_points
from blotter.plans.reports import places
from tests.comparison import values
from tests.factories import report, make_staged_df


def collect_components(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def brute_force_components(edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *itertools.pairwise(range(400)),
        *((-1, leaf) for leaf in range(1000, 1300)),
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)),
        (2**62, 2**62),
        (1, 0),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_components(components_df.collect()) == brute_force_components(
        [(a, b) for a, b in edges if a != b]
    )


def test_tile_spanning_multiple_arrow_batches_is_labelled_consistently(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    edges = [(a, a + 1) for a in range(300) if (a + 1) % 50]
    tiled_edges_df = spark.createDataFrame(edges, "a long, b long").withColumn(
        "tile", expr("a div 100")
    )
    node_labels = connected_components_by_tile(tiled_edges_df).collect()
    assert len(node_labels) == 300
    assert collect_components(node_labels) == brute_force_components(edges)


def test_path_requiring_many_iterations_converges_to_one_component(spark):
    edges_df = spark.range(200_000).selectExpr("id AS a", "id + 1 AS b")
    component_sizes_df = connected_components(edges_df).groupBy("component").count()
    assert values(component_sizes_df, "count") == [200_001]


@pytest.mark.parametrize(
    "centre", [0, 150], ids=["where_eight_tiles_meet", "inside_one_tile"]
)
def test_cluster_nearby_points_matches_brute_force(spark, centre):
    rng = random.Random(6)
    coords = [
        (rng.randint(-70, 70), rng.randint(-70, 70), rng.randint(-40, 40))
        for _ in range(700)
    ]
    coords = [
        [centre + value for value in coord] for coord in coords + [coords[0]] * 300
    ]
    points = [(i, i % 2, *coord) for i, coord in enumerate(coords)]
    edges = [
        (p[0], q[0])
        for p, q in itertools.combinations_with_replacement(points, 2)
        if p[1] == q[1]
        and all(abs(p[i] - q[i]) <= d for i, d in ((2, 10), (3, 10), (4, 7)))
    ]
    points_df = spark.createDataFrame(
        points, "id long, kind int, y int, x int, day int"
    )
    clustered_df = cluster_nearby_points(
        points_df, "id", "kind", {"y": 10, "x": 10, "day": 7}
    )
    node_labels = values(clustered_df, "id", "component")
    assert len(node_labels) == len(points)
    assert collect_components(node_labels) == brute_force_components(edges)


def test_chain_spanning_many_tiles_is_one_component(spark):
    chain_df = spark.range(-3000, 3000).selectExpr(
        "id", "1 AS kind", "10 * id AS x", "-id AS y"
    )
    clustered_df = cluster_nearby_points(chain_df, "id", "kind", {"x": 10, "y": 1})
    assert values(clustered_df.groupBy("component").count(), "count") == [6000]


def test_dense_points_are_clustered_without_pairwise_comparison(spark):
    dense_points_df = spark.range(300_000).selectExpr(
        "id", "1 AS kind", "int(id % 15) AS x"
    )
    clustered_df = cluster_nearby_points(dense_points_df, "id", "kind", {"x": 10})
    assert values(clustered_df.groupBy("component").count(), "count") == [300_000]


def test_versions_of_same_report_are_not_near_repeats(spark):
    reports = [
        report("1", lat=10.0),
        report("1", lat=10.0, status_desc="Arrest"),
        report("2", date_occ="2023-11-01"),
        report("3", date_occ="2023-11-08", lat=41.501),
        report("4", date_occ="2023-11-16", lat=41.501),
        report("5", date_occ="2023-11-08", lat=41.5021),
    ]
    chains_df = places.find_near_repeats(make_staged_df(spark, reports))
    assert values(chains_df, "chain_id", "reports", "incidents") == [(3, 2, 2)]
