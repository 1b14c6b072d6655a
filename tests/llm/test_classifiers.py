"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from blotter.llm import quality_model, queries, tables, toxicity
from blotter.llm.documents import bounded_sample
from blotter.llm.weak_labels import ABSTAIN, LABELING_FUNCTIONS, LabelModel
from tests.comparison import values
from tests.llm.corpora import make_docs_df, generate_text, read_rows, write_corpus


def positive_rate_by_label(scored_df, labels_df, label_col, prediction_col):
    """Return the fraction of documents predicted positive for each label value."""
    by_label = scored_df.join(labels_df, "doc_id").groupBy(label_col)
    return dict(by_label.agg(avg(col(prediction_col).cast("int"))).collect())


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_every_row_gets_a_probability(spark, query, any_corpus):
    scores = values(query(spark, any_corpus), "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == values(
        tables.read_documents(spark, any_corpus), "doc_id"
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_label_model_recovers_simulated_labeling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = rng.random((40_000, 1)) < 0.7
    votes = (true_labels == (rng.random((40_000, 5)) < accuracies)).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.prior, *model.accuracies()], [0.7, *accuracies], atol=0.02
    )
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == true_labels.T).mean() > (
        majority_vote == true_labels.T
    ).mean() + 0.05


def test_quality_model_agrees_with_held_out_labels(spark, medium_data):
    scored_df = queries.quality_scores(spark, medium_data)
    keep_rates = positive_rate_by_label(
        scored_df, tables.read_labels(spark, medium_data), "quality", "kept"
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_quality_model_drops_only_null_and_blank_texts_from_clean_corpus(spark):
    docs_df = make_docs_df(
        spark,
        [(n, generate_text(n, 40 + 5 * n)) for n in range(200)]
        + [(-1, None), (-2, " ")],
    )
    model = quality_model.train(docs_df)
    assert model.accuracies.keys() == LABELING_FUNCTIONS.keys()
    dropped_df = quality_model.score(docs_df, model).filter("NOT kept")
    assert values(dropped_df, "doc_id", "score") == [(-2, 0), (-1, 0)]


def test_toxicity_model_flags_held_out_toxic_documents(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data).filter("held_out")
    flag_rates = positive_rate_by_label(
        scored_df, tables.read_labels(spark, medium_data), "toxic", "predicted"
    )
    assert flag_rates[1] > 0.8 and flag_rates[0] < 0.02


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    flipped_labels = [
        (doc_id, 1 - toxic if zlib.crc32(str(doc_id).encode()) % 3 == 1 else toxic)
        for doc_id, toxic in read_rows(small_data, "labels", "toxic")
    ]
    flipped_data_dir = write_corpus(
        tmp_path, read_rows(small_data), toxic=flipped_labels
    )
    before, after = (
        values(queries.toxicity_scores(spark, data_dir), "doc_id", "score")
        for data_dir in (small_data, flipped_data_dir)
    )
    assert before == after


def test_toxicity_model_detects_unseen_misspellings(spark):
    # "Grobnizzard" is an insult made up for the test.
    def make_text_with_term(seed, term):
        words = generate_text(seed, 100).split() + [term] * 3
        random.Random(seed).shuffle(words)
        return " ".join(words)

    train_df = make_docs_df(
        spark,
        [(n, make_text_with_term(n, "grobnizzard" * (n % 4 == 0))) for n in range(200)],
    )
    labels_df = train_df.select(
        "doc_id", (col("doc_id") % 4 == 0).cast("int").alias("toxic")
    )
    model = toxicity.train(train_df, labels_df)
    unseen_words = ["GROBNIZZARDS", "gr0bnizzard", "grobnizzerd", "gardener", ""]
    test_df = make_docs_df(
        spark,
        [
            (n, make_text_with_term(900 + n, word))
            for n, word in enumerate(unseen_words)
        ],
    )
    assert values(toxicity.score(test_df, model).filter("score >= 0.7"), "doc_id") == [
        0,
        1,
        2,
    ]
    untrained_model = toxicity.train(train_df, labels_df.limit(0))
    assert set(values(toxicity.score(test_df, untrained_model), "score")) == {0.5}


@pytest.mark.parametrize("rows, size", [(500, 10**9), (10**9, 5_000)])
def test_bounded_sample_respects_limits_regardless_of_partitioning(spark, rows, size):
    docs_df = make_docs_df(
        spark, [(n, "ten bytes!") for n in range(20_000)] + [(-1, "x" * 6_000)] * 600
    )
    single_partition_ids, multi_partition_ids = (
        values(bounded_sample(docs_df.repartition(n), rows, size), "doc_id")
        for n in (1, 7)
    )
    assert (
        single_partition_ids == multi_partition_ids
        and 480 <= len(single_partition_ids) <= 500
    )
