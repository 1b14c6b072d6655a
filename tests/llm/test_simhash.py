"""Tests for SimHash fingerprints, BK-tree search and clustering against brute-force references."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from blotter.llm import queries, simhash, tables
from blotter.llm.bk_trees import Forest
from tests.comparison import values
from tests.llm.corpora import (
    assert_same_rows,
    make_docs_df,
    lower,
    generate_text,
    read_rows,
    split_words,
)
from tests.plans import get_physical_plan, iter_file_scans


def reference_simhash(text):
    words = split_words(lower(text))
    shingles = (
        [words[pos : pos + 3] for pos in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(fingerprints, edges):
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def brute_force_clusters(fingerprints, radius=3):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= radius]
    )


def generate_nearby_fingerprints(seed, size, max_flips):
    """Generate distinct fingerprints, each within ``max_flips`` bit flips of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(size):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


def test_simhash_groups_match_brute_force(spark, any_corpus):
    docs = [(doc_id, reference_simhash(text)) for doc_id, text in read_rows(any_corpus)]
    clusters = brute_force_clusters([value for _, value in docs])

    def get_cluster_id(value):
        return min(
            (i for i, v in docs if v in clusters[value] and i is not None), default=None
        )

    expected = [
        (doc_id, f"{value:016x}", get_cluster_id(value)) for doc_id, value in docs
    ]
    assert_same_rows(queries.simhash_groups(spark, any_corpus), expected)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_search_returns_exactly_the_target_tree_values_within_radius(radius):
    trees = [
        generate_nearby_fingerprints(1, 700, 4),
        [2**64 - 1],
        generate_nearby_fingerprints(1, 50, 9),
    ]
    offsets = np.cumsum([0, *map(len, trees)])
    forest = Forest.grow(np.array(sum(trees, []), np.uint64), offsets)
    probes = generate_nearby_fingerprints(1, 900, 4)
    for tree_index, tree in enumerate(trees):
        match_batches = forest.search(
            np.array(probes, np.uint64), np.full(len(probes), tree_index), radius
        )
        actual = [
            pair for a, b in match_batches for pair in zip(a.tolist(), b.tolist())
        ]
        expected = [
            (a, b) for a in probes for b in tree if (a ^ b).bit_count() <= radius
        ]
        assert sorted(actual) == sorted(expected)


def test_node_has_at_most_one_child_per_distance():
    fingerprints = generate_nearby_fingerprints(2, 500, 6)
    forest = Forest.grow(
        np.array(fingerprints, np.uint64), np.array([0, len(fingerprints)])
    )
    edges = list(zip(forest.parents.tolist(), forest.distances.tolist()))[1:]
    assert len(set(edges)) == len(edges)
    assert all(
        (value ^ fingerprints[p]).bit_count() == d
        for value, (p, d) in zip(fingerprints[1:], edges)
    )


@pytest.mark.parametrize(
    "tree_size", [4096, 25], ids=["one_tree_per_bucket", "hot_buckets_split"]
)
def test_connected_components_match_brute_force(spark, tree_size, as_on_a_cluster):
    fingerprints = generate_nearby_fingerprints(
        3, 900, 5
    ) + generate_nearby_fingerprints(4, 400, 1)
    signed_rows = (
        np.array(fingerprints, np.uint64).view(np.int64).reshape(-1, 1).tolist()
    )
    edges_df = simhash.find_similarity_edges(
        spark.createDataFrame(signed_rows, "fingerprint long"), 3, tree_size
    )
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert find_components(fingerprints, unsigned_edges) == brute_force_clusters(
        fingerprints
    )


def test_deduplication_shuffles_text_column_once(spark, small_data, as_on_a_cluster):
    deduplicated_df = simhash.drop_near_duplicates(
        tables.read_documents(spark, small_data)
    )
    (ancestors,) = [
        ops
        for scan, ops in iter_file_scans(get_physical_plan(deduplicated_df))
        if "text:string" in scan
    ]
    assert ancestors.count("Exchange") == 1


def test_deduplication_keeps_one_row_per_cluster(spark):
    original = generate_text(1, 3_000)
    other = generate_text(2, 300)
    rows = [
        (5, original),
        (5, original),
        (None, original),
        (9, original + " extra"),
        (7, other),
    ]
    rows += [(n, other.replace("a", "A")) for n in range(100, 400)] + [
        (None, generate_text(3, 50))
    ]
    assert values(
        simhash.drop_near_duplicates(make_docs_df(spark, rows)), "doc_id"
    ) == [None, 5, 7]
