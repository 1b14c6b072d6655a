"""Tests for suffix arrays and exact substring deduplication against brute-force references."""

import hashlib
import itertools
import random
from collections import Counter
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import array, transform

from blotter.llm import queries, repeats
from blotter.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.corpora import assert_same_rows, make_docs_df, generate_text, read_rows


def brute_force_remove_repeats(rows, length):
    """Yield each row's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), spans.tolist(), np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, length, **options):
    actual_df = repeats.remove_repeats(make_docs_df(spark, rows), length, **options)
    span_arrays = transform("spans", lambda span: array(span["start"], span["end"]))
    assert_same_rows(
        actual_df.withColumn("spans", span_arrays),
        list(brute_force_remove_repeats(rows, length)),
    )


runs_strategy = strategies.tuples(
    strategies.binary(max_size=4) | strategies.text("ab", max_size=4).map(str.encode),
    strategies.integers(1, 9),
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(strategies.lists(runs_strategy, max_size=12), strategies.integers(1, 3))
def test_induced_sorting_matches_naive_suffix_sort(runs, copies):
    text = b"".join(pattern * count for pattern, count in runs) * copies
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == expected
    adjacent_pairs = itertools.pairwise([len(text), *expected])
    expected_lcp = [len(commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs]
    assert (
        build_plcp_array(symbols, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_suffix_array_is_sorted_for_text_longer_than_one_stride():
    text = generate_text(1, 40_000).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(suffix_array) == list(range(len(text)))
    assert all(
        text[a : a + 99] < text[b : b + 99] for a, b in itertools.pairwise(suffix_array)
    )


def test_repeat_removal_matches_brute_force(spark, any_corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            read_rows(any_corpus), 400
        )
    ]
    assert_same_rows(queries.repeat_removal(spark, any_corpus), expected)


def test_only_full_windows_within_document_boundaries_match(spark):
    passage = generate_text(1, 500).replace("é", "e")
    texts = [
        f"<{passage[:399]}>",
        f"[{passage[:399]}]",
        f"é{passage[500:900]}é",
        f"©{passage[500:900]}è",
        passage[1000:1800],
        f"{generate_text(2, 90)} {passage[1000:1399]}",
        f"{passage[1399:1798]}!{generate_text(3, 90)}",
        "y" * 400,
        "z" * 401,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400)


@pytest.mark.parametrize("length", [1, 2, 14])
def test_short_windows_over_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aé", k=rng.randrange(60))) + chr(48 + n) for n in range(40)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_frequent_passage_is_split_across_shards_to_limit_skew(spark, as_on_a_cluster):
    passage = generate_text(0, 90)
    line = generate_text(1, 48)
    max_shard_sizes = []
    texts = [
        f"{generate_text(n + 2, 40)} {[passage, line, ''][n % 3]} {generate_text(n + 999, 40)}"
        for n in range(450)
    ]

    def spy_search_shards(shards_df, length, original_search=repeats._search_shards):
        sizes_df = shards_df.groupBy("shard").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        max_shard_sizes.append(sizes_df.agg(F.max("size")).first()[0] or 0)
        return original_search(shards_df, length)

    with patch.object(repeats, "_search_shards", spy_search_shards):
        assert_matches_brute_force(
            spark,
            list(enumerate(texts)) + [(0, texts[0])] * 200,
            400,
            shard_bytes=10_000,
        )
    assert len(max_shard_sizes) >= 3 and max(max_shard_sizes) < 40_000


def test_passages_alternating_between_sources_are_not_double_counted(spark):
    rng = random.Random(1)
    source = generate_text(1, 60)
    mutated_texts = [
        "".join(c if rng.random() > 0.04 else "#" for c in source) for _ in range(12)
    ]
    assert_matches_brute_force(spark, list(enumerate(mutated_texts)), 30)
