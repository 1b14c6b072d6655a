"""A weakly supervised quality classifier that needs no hand-labeled examples.

The label model in `blotter.llm.weak_labels` converts heuristic votes into the probability that a
text is high quality. These soft labels train a logistic regression on hashed features, which can
also score texts on which the heuristics abstain or disagree.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from blotter.llm.arrays import (
    splitmix64,
    offsets_to_segment_ids,
    find_run_starts,
    sigmoid,
)
from blotter.llm.descent import Adam
from blotter.llm.documents import bounded_sample, document_id, text_or_empty
from blotter.llm.texts import MEGABYTE, Words, slice_batches
from blotter.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunctions,
    fit_label_model,
    compute_votes,
)

_FEATURE_BITS = 18
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-4
# Maps each byte to its word-shape class: digit, uppercase letter, other letter, or the byte itself.
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_CHAR_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_CHAR_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPE_TABLE[ord("a") : ord("z") + 1] = _CHAR_SHAPE_TABLE[128:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Estimated labeling function accuracies and the classifier trained on their votes."""

    accuracies: dict[str, float]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, features: "Features") -> np.ndarray:
        """Return the probability that each text is high quality."""
        terms = self.weights[features.buckets] * features.values
        return sigmoid(np.bincount(features.texts, terms, features.size) + self.bias)


@dataclass(frozen=True)
class Features:
    """A sparse (COO) matrix with ``size`` rows, one per text, and one column per hashed feature."""

    texts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract three features per word: the word itself, its shape and its repetition flags.

        A feature's value is the square root of its count per word of the text.
        """
        words = Words.of(texts, lower=False)
        text_indices = offsets_to_segment_ids(words.firsts)
        word_hashes = words.hashes()
        first_pos = words.bounds[:-1]
        last_pos = words.bounds[1:] - 2
        shape_positions = (first_pos, np.minimum(first_pos + 1, last_pos), last_pos)
        shapes = sum(
            _CHAR_SHAPE_TABLE[words.data[pos]] << 8 * i
            for i, pos in enumerate(shape_positions, start=1)
        )

        word_keys = word_hashes + splitmix64(text_indices)
        prev_keys = np.roll(word_keys, 1)
        prev_keys[find_run_starts(text_indices)] = 0
        repeat_flags = (
            _duplicate_mask(word_keys),
            _duplicate_mask(word_keys + splitmix64(prev_keys)),
            word_keys == prev_keys,
        )
        repeat_codes = sum(
            flag.astype(np.uint64) << i for i, flag in enumerate(repeat_flags)
        )

        buckets = (
            splitmix64(np.array([word_hashes, shapes, repeat_codes]))
            >> 64 - _FEATURE_BITS
        )
        flat_indices = text_indices << _FEATURE_BITS | buckets.view(np.int64)
        unique_indices, counts = np.unique(flat_indices, return_counts=True)
        text_indices, bucket_indices = np.divmod(unique_indices, 1 << _FEATURE_BITS)
        return cls(
            text_indices,
            bucket_indices,
            np.sqrt(counts / words.counts[text_indices]),
            len(texts),
        )


def train(
    docs: DataFrame,
    labeling_functions: LabelingFunctions = LABELING_FUNCTIONS,
    max_rows: int = 10_000,
    max_bytes: int = 16 * MEGABYTE,
    steps: int = 400,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on a soft-labeled sample.

    The sample is limited to ``max_rows`` untruncated texts and ``max_bytes``; each of the ``steps``
    uses a 0.5 MB mini-batch. A model trained on empty input predicts 0.5 for every text.
    """
    label_model = fit_label_model(docs, labeling_functions)
    sample_df = bounded_sample(docs, max_rows, max_bytes).select(
        text_or_empty().alias("text"),
        compute_votes(labeling_functions).alias("votes"),
        xxhash64("text", "doc_id").alias("order"),
    )
    batches = [
        (
            Features.of(batch["text"]),
            label_model.posterior(np.array(batch["votes"].to_pylist())),
        )
        for batch in slice_batches(
            sample_df.toArrow().sort_by("order").to_batches(), MEGABYTE // 2
        )
    ]
    accuracies = dict(zip(labeling_functions, label_model.accuracies().tolist()))
    model = QualityModel(accuracies, np.zeros(1 << _FEATURE_BITS), np.zeros(1))
    optimizer = Adam([model.weights, model.bias], _LEARNING_RATE, steps)
    sample_weight = len(batches) / max(1, sum(features.size for features, _ in batches))
    for features, labels in itertools.islice(itertools.cycle(batches), steps):
        errors = sample_weight * (model.predict(features) - labels)
        gradient_terms = errors[features.texts] * features.values
        gradient = np.bincount(features.buckets, gradient_terms, len(model.weights))
        optimizer.step(gradient + _WEIGHT_DECAY * model.weights, errors.sum())
    return model


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, a ``score`` in [0, 1] and a ``kept`` flag.

    The threshold is inclusive. Null texts and texts without words score 0. Duplicate rows and null
    ids get no special handling, and empty input returns no rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = Features.of(batch["text"])
            has_words = np.bincount(features.texts, minlength=len(batch)) > 0
            scores = model.predict(features) * has_words
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored_df = docs.select(document_id(), "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored_df.withColumn("kept", col("score") >= threshold)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.minimum.reduceat(order, find_run_starts(values[order]))] = False
    return is_duplicate
