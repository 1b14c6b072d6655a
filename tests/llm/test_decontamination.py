"""Tests that compare winnowing-based decontamination with a brute-force lookup of every window."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.llm import decontamination, queries, sql
from blotter.llm.texts import Words
from tests.comparison import assert_same_table, values
from tests.llm.corpora import (
    assert_same_rows,
    make_docs_df,
    lower,
    generate_text,
    read_rows,
    run_sql,
)


def normalised_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_contamination(docs, items, window=10):
    """Yield each document's id, word count, matched word positions and matched benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalised_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = normalised_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_ngram.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def test_benchmark_overlaps_matches_brute_force(spark, any_corpus):
    benchmark_rows = pq.read_table(f"{any_corpus}/benchmark.parquet").to_pylist()
    items = [(item["item_id"], item["text"]) for item in benchmark_rows]
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force_contamination(
            read_rows(any_corpus), items
        )
    ]
    assert_same_rows(queries.benchmark_overlaps(spark, any_corpus), expected)


def test_benchmark_overlaps_matches_reference_sql(spark, medium_data):
    expected = run_sql(sql.BENCHMARK_OVERLAPS, medium_data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlaps(spark, medium_data), expected)


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_finds_all_overlaps_despite_hash_ties_and_near_matches(
    spark, gram, as_on_a_cluster
):
    rng = random.Random(gram)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice(" ,_\n") for _ in range(num_words)
        )

    docs = [(n, make_random_text(rng.randrange(70))) for n in range(150)]
    items = [(n, make_random_text(rng.randrange(7, 25))) for n in range(12)] + [
        (100, "a " * 12)
    ]
    benchmark_df = make_docs_df(spark, items, "item_id")
    overlaps_df = decontamination.find_overlaps(
        make_docs_df(spark, docs), benchmark_df, 10, gram
    )
    positions_expr = "flatten(transform(spans, s -> sequence(s.start, s.end - 1)))"
    expected = list(brute_force_contamination(docs, items))
    assert_same_rows(
        overlaps_df.selectExpr("doc_id", "n_words", positions_expr, "item_ids"),
        expected,
    )


def test_winnowing_selects_a_third_of_ngrams_and_covers_every_window():
    words = Words.of(pa.array([generate_text(1, 6_000)]))
    selected_positions, _ = decontamination.winnow(
        words, np.array([0]), window=10, gram=6
    )
    assert len(selected_positions) == pytest.approx(2_000, rel=0.05)
    assert np.diff(selected_positions).max() <= 5


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = generate_text(1, 30).split()
    docs = [
        (n, f"before {' '.join(item_words[5 : 5 + n])} after") for n in (9, 10, 25)
    ] + [(1, None)]
    benchmark_df = make_docs_df(spark, [(1, " ".join(item_words))], "item_id")
    decontaminated_df = decontamination.drop_contaminated(
        make_docs_df(spark, docs), benchmark_df
    )
    assert values(decontaminated_df, "doc_id") == [1, 9]
