"""Tests for the unigram baseline and for the context-mixing model on held-out text."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from blotter.llm import language_model, queries, tables
from blotter.llm.context_mixing import Mixer, extract_events, add_long_context_tables
from blotter.llm.unigrams import Vocabulary
from tests.comparison import values
from tests.llm.corpora import (
    assert_same_rows,
    make_docs_df,
    lower,
    generate_text,
    read_rows,
    split_words,
)


def reference_score(train_counts, text):
    """Return the token count, in-vocabulary count and log10 probability; "" marks end of text."""
    tokens = [*split_words(lower(text)), ""]
    total = train_counts.total() + len(train_counts) + 1
    log_prob = math.fsum(
        math.log10((train_counts[token] + 1) / total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in train_counts for token in tokens),
        round(log_prob, 4) + 0.0,
    )


def count_tokens(texts):
    return Counter(token for text in texts for token in [*split_words(lower(text)), ""])


def get_shard_ids(model, events):
    contexts, inverse = np.unique(events >> 8 & 0xFFFFFFFF, return_inverse=True)
    hashes = np.array(
        [xxhash.xxh64_intdigest(c.tobytes(), 42) for c in contexts], np.uint64
    )
    return hashes.view(np.int64)[inverse] % model.predictors.shards


def iter_shard_tables(model):
    event_counts = model.predictors.events.toArrow()
    events = event_counts["event"].to_numpy().view(np.uint64)
    counts = event_counts["count"].to_numpy()
    short_tables = model.predictors.short_tables.value
    shard_ids = get_shard_ids(model, events)
    for shard in range(model.predictors.shards):
        yield add_long_context_tables(
            short_tables, events[shard_ids == shard], counts[shard_ids == shard]
        )


def compute_event_bits(model, events):
    """Compute the cost of each event in bits, locally on the driver."""
    shard_ids = get_shard_ids(model, events)
    bits = np.zeros(len(events))
    for shard, shard_tables in enumerate(iter_shard_tables(model)):
        bits[shard_ids == shard] = model.mixer.cost(
            shard_tables, events[shard_ids == shard]
        )
    return bits


def bits_per_byte(model, texts):
    return compute_event_bits(model, extract_events(pa.array(texts))[0]).mean()


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return language_model.train(
        tables.read_documents(spark, medium_data).filter("doc_id % 5 > 0")
    )


@pytest.fixture(scope="module")
def unseen_texts(medium_data):
    return [text for doc_id, text in read_rows(medium_data) if doc_id % 5 == 0]


def test_unigram_baseline_matches_reference(spark, any_corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = read_rows(any_corpus)
    scores_df = queries.language_model_scores(spark, any_corpus)
    train_counts = count_tokens(
        text for doc_id, text in rows if not is_held_out(doc_id)
    )
    expected = [
        (i, is_held_out(i), train_counts.total(), *reference_score(train_counts, text))
        for i, text in rows
    ]
    select_exprs = (
        "doc_id held_out train_tokens n_tokens n_known round(base_score,4)".split()
    )
    assert_same_rows(scores_df.selectExpr(*select_exprs), expected)
    assert all(-math.inf < score < 0 for score in values(scores_df, "score"))


def test_joined_and_broadcast_words_are_scored_consistently(
    spark, model, as_on_a_cluster
):
    rows = [(n, generate_text(n, 300)) for n in range(40)]
    vocabulary = Vocabulary.count(make_docs_df(spark, rows[:20]), max_common=200)
    assert 0 < len(vocabulary.common.words) < vocabulary.distinct / 10
    scores_df = language_model.score(
        make_docs_df(spark, rows), replace(model, vocabulary=vocabulary)
    )
    train_counts = count_tokens(text for _, text in rows[:20])
    actual_df = scores_df.selectExpr(
        "doc_id", "n_tokens", "n_known", "round(base_score, 4)"
    )
    assert_same_rows(
        actual_df,
        [(doc_id, *reference_score(train_counts, text)) for doc_id, text in rows],
    )


def test_event_context_is_four_bytes_and_extends_for_long_words():
    events, offsets = extract_events(pa.array(["ab cdefghijk", None]))
    event_bytes = [int(event).to_bytes(8).lstrip(b"\0") for event in events]
    assert offsets.tolist() == [0, 13, 14]
    assert event_bytes[:2] == [b"\n\n\n\na", b"\n\n\nab"]
    assert event_bytes[5:10] == [b"b cde", b" cdef", b" cdefg", b" cdefgh", b" cdefghi"]
    assert event_bytes[-2:] == [b"efghijk\xff", b"\n\n\n\n\xff"]


@pytest.mark.parametrize("context", [b" the", b"\n\n\n\n", b"\x01\x02zq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    events = np.uint64(int.from_bytes(context) << 8) + np.arange(256, dtype=np.uint64)
    bits = compute_event_bits(model, events)
    assert (2.0**-bits).sum() == pytest.approx(1, abs=1e-4)


def test_learned_weights_and_refinement_each_reduce_held_out_bits_per_byte(
    model, unseen_texts
):
    unrefined_mixer = replace(model.mixer, corrections=Mixer.untrained().corrections)
    untrained_bpb, unrefined_bpb, refined_bpb = (
        bits_per_byte(replace(model, mixer=mixer), unseen_texts)
        for mixer in (Mixer.untrained(), unrefined_mixer, model.mixer)
    )
    corpus_bytes = "".join(unseen_texts).encode()
    assert (
        refined_bpb
        < unrefined_bpb
        < untrained_bpb
        < 8 * len(zlib.compress(corpus_bytes, 9)) / len(corpus_bytes)
    )


def test_garbled_text_has_much_higher_bits_per_byte(model, unseen_texts):
    # Deliberately corrupt the text by reversing it.
    reversed_texts = [text[::-1] for text in unseen_texts]
    assert bits_per_byte(model, reversed_texts) > 2 * bits_per_byte(model, unseen_texts)


def test_document_score_is_sum_of_event_log_probabilities(spark, model, unseen_texts):
    texts = [*unseen_texts, "", generate_text(1, 250_000), *unseen_texts[:9]]
    scores_df = language_model.score(
        make_docs_df(spark, list(enumerate(texts))).coalesce(1), model
    )
    events = np.concatenate([extract_events(pa.array([text]))[0] for text in texts])
    sizes = np.array([len(text.encode()) + 1 for text in texts])
    expected_bpb = np.array(
        [
            bits.mean()
            for bits in np.split(compute_event_bits(model, events), sizes.cumsum()[:-1])
        ]
    )
    _, actual_scores, actual_bpb = zip(
        *values(scores_df, "doc_id", "score", "bits_per_byte")
    )
    np.testing.assert_allclose(actual_bpb, expected_bpb, rtol=1e-5)
    np.testing.assert_allclose(
        actual_scores, -expected_bpb * sizes * math.log10(2), rtol=1e-5
    )


def test_sharded_training_preserves_short_tables_and_mixer_quality(
    spark, medium_data, model, unseen_texts
):
    docs_df = (
        tables.read_documents(spark, medium_data)
        .filter("doc_id % 5 > 0")
        .repartition(5)
    )
    sharded_model = language_model.train(docs_df, events_per_shard=100_000)
    np.testing.assert_array_equal(
        *(m.predictors.short_tables.value for m in (sharded_model, model))
    )
    assert bits_per_byte(sharded_model, unseen_texts) < 1.02 * bits_per_byte(
        model, unseen_texts
    )


def test_shard_count_scales_with_corpus_size_to_keep_load_factor_low(
    spark, medium_data, model, unseen_texts
):
    docs_df = tables.read_documents(spark, medium_data).filter("doc_id % 5 = 1")
    small_model = language_model.train(docs_df, max_common=1000)
    assert 0 < len(small_model.common_costs.value[0]) <= 1000
    assert small_model.predictors.shards < model.predictors.shards
    assert all(
        (shard_tables[-1] > 0).mean() < 0.5 for shard_tables in iter_shard_tables(model)
    )
    assert bits_per_byte(model, unseen_texts) < bits_per_byte(small_model, unseen_texts)


def test_replicating_hot_shard_preserves_total_bits(
    spark, model, unseen_texts, as_on_a_cluster
):
    events = extract_events(pa.array([*unseen_texts[:3], "z" * 20_000]))[0]
    row_ids = np.arange(len(events)) % 50
    events_df = spark.createDataFrame(
        pa.table({"row": row_ids, "event": events.view(np.int64)})
    )
    actual_df = language_model.compute_total_bits(
        events_df, model.predictors, model.mixer, per_task=5000
    )
    expected = np.bincount(row_ids, compute_event_bits(model, events))
    np.testing.assert_allclose(
        [bits for _, bits in sorted(actual_df.collect())], expected, rtol=1e-6
    )
