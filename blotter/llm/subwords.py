"""A fastText-style character n-gram classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each n-gram of each word is hashed to an embedding bucket. A text is represented by the mean of its
embeddings, which a linear softmax layer maps to class probabilities. An out-of-vocabulary
misspelling still shares most of its n-grams, and therefore embeddings, with the correct spelling.
"""

import io
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    GOLDEN_RATIO,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sigmoid,
    segment_sums,
)
from blotter.llm.descent import Adam
from blotter.llm.texts import WHITESPACE, Words, wrap_with_markers, flatten

NGRAM_LENGTHS = (4, 5, 6)

# Digits and symbols such as @, $ and ! are not separators, since they may substitute for letters.
_SEPARATORS = WHITESPACE + b'.,;:?"()[]{}|'
# Number of zero vectors added to every bag, so one spurious n-gram cannot dominate a very short text.
_PADDING = 200
_LEARNING_RATE = 0.3
_PRIOR_COUNT = 4


@dataclass(frozen=True)
class Bags:
    """Sparse bag-of-n-grams features for a batch of texts.

    Stored in two levels (text to words, word to n-grams) so each distinct word is hashed only once.
    """

    words: np.ndarray  # IDs of the distinct words in each text
    shares: (
        np.ndarray
    )  # each word's count divided by the padded n-gram count of its text
    text_offsets: np.ndarray
    buckets: np.ndarray  # the hashed n-grams of each word
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> "Bags":
        """Extract n-grams from the full, ASCII-lowercased texts. Spaces mark word boundaries."""
        tokens = Words.of(texts, _SEPARATORS)
        encoded = tokens.strings().dictionary_encode()
        buckets, word_offsets = _hash_ngrams(encoded.dictionary, bucket_bits)
        pairs, counts = np.unique(
            offsets_to_segment_ids(tokens.firsts) << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        text_ids = pairs >> 32
        word_ids = pairs & 0xFFFFFFFF
        text_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        bag_sizes = (
            segment_sums(counts * np.diff(word_offsets)[word_ids], text_offsets)
            + _PADDING
        )
        word_weights = (counts / bag_sizes[text_ids]).astype(np.float32)
        return cls(
            word_ids.astype(np.int32), word_weights, text_offsets, buckets, word_offsets
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's n-grams."""
        word_values = segment_sums(bucket_values.take(self.buckets), self.word_offsets)
        return segment_sums(
            word_values.take(self.words) * self.shares, self.text_offsets
        )

    def spread(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Apply the transpose of `average`, scatter-adding weighted text values into buckets."""
        contributions = np.repeat(text_values, np.diff(self.text_offsets)) * self.shares
        word_values = np.bincount(self.words, contributions, len(self.word_offsets) - 1)
        return np.bincount(
            self.buckets,
            np.repeat(word_values, np.diff(self.word_offsets)),
            num_buckets,
        )

    def only(self, bucket_mask: np.ndarray) -> "Bags":
        """Filter to the buckets in ``bucket_mask`` and reindex. Averages keep their denominators."""
        ngram_mask = bucket_mask[self.buckets]
        ngram_counts = np.diff(lengths_to_offsets(ngram_mask)[self.word_offsets])
        entry_mask = (ngram_counts > 0)[self.words]
        return Bags(
            lengths_to_offsets(ngram_counts > 0)[self.words[entry_mask]],
            self.shares[entry_mask],
            lengths_to_offsets(entry_mask)[self.text_offsets],
            lengths_to_offsets(bucket_mask)[self.buckets[ngram_mask]],
            lengths_to_offsets(ngram_counts[ngram_counts > 0]),
        )


@dataclass(frozen=True)
class SubwordModel:
    """A binary classifier over subword embeddings."""

    embeddings: np.ndarray  # shape: (buckets, dimensions)
    output: np.ndarray  # shape: (dimensions, classes)
    bias: np.ndarray

    @classmethod
    def from_bytes(cls, content: bytes) -> "SubwordModel":
        """Deserialize a model written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialize to a compressed NumPy archive, which is small as most embeddings are zero."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **vars(self))
        return archive.getvalue()

    @property
    def bucket_bits(self) -> int:
        """The number of hash bits used to index the embedding table."""
        return len(self.embeddings).bit_length() - 1

    def predictor(self) -> Callable[[Bags], np.ndarray]:
        """Return a function that computes the softmax probability of class 1 for each text.

        The output layer is linear, so it is applied once per embedding instead of once per text.
        """
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = self.bias[1] - self.bias[0]
        return lambda bags: sigmoid(bags.average(margins).astype(float) + intercept)


def fit(
    batches: list[Bags],
    labels: np.ndarray,
    bucket_bits: int,
    dimensions: int = 8,
    steps: int = 80,
    weight_decay: float = 1e-5,
) -> SubwordModel:
    """Jointly train the embeddings and output layer with class-balanced cross-entropy loss.

    There are far more n-grams than texts, so plain gradient descent would overfit. Weight decay is
    therefore stronger for n-grams that are less associated with either class, and most embeddings
    stay at zero. With no training data, the model predicts equal probabilities for both classes.
    """
    batch_ends = np.cumsum([len(bags.text_offsets) - 1 for bags in batches], dtype=int)
    log_odds = _shrunk_log_odds(batches, np.split(labels, batch_ends), 1 << bucket_bits)
    batches = [bags.only(log_odds > 0) for bags in batches]
    scale = log_odds[log_odds > 0, None] ** 2
    sample_weights = 0.5 / np.bincount(labels)[labels]

    vectors = np.zeros((len(scale), dimensions))
    output = np.random.default_rng(0).normal(size=(dimensions, 2))
    bias = np.zeros(2)
    optimiser = Adam([vectors, output, bias], _LEARNING_RATE, steps)
    for _ in range(steps if batches else 0):
        model = SubwordModel(scale * vectors, output, bias)
        errors = sample_weights * (
            np.concatenate(list(map(model.predictor(), batches))) - labels
        )
        bucket_grads = sum(
            b.spread(e, len(scale))
            for b, e in zip(batches, np.split(errors, batch_ends))
        )
        class_grads = np.outer(bucket_grads, [-1, 1])
        optimiser.step(
            scale * (class_grads @ output.T) + weight_decay * vectors,
            model.embeddings.T @ class_grads + weight_decay * output,
            errors.sum() * np.array([-1, 1]),
        )
    embeddings = np.zeros((len(log_odds), dimensions), np.float32)
    embeddings[log_odds > 0] = scale * vectors
    return SubwordModel(embeddings, output.astype(np.float32), bias)


def _shrunk_log_odds(
    batches: list[Bags], labels: list[np.ndarray], num_buckets: int
) -> np.ndarray:
    """Return each bucket's log odds ratio towards either class, shrunk by two standard errors."""
    counts = np.zeros((2, num_buckets))
    for bags, batch_labels in zip(batches, labels):
        unweighted_bags = replace(bags, shares=np.ones_like(bags.shares))
        counts += [
            unweighted_bags.spread(batch_labels == label, num_buckets)
            for label in (0, 1)
        ]
    prior = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    totals = counts.sum(axis=0) + _PRIOR_COUNT
    posterior = (counts + _PRIOR_COUNT * prior) / totals
    lower_bound = np.maximum(
        posterior - 2 * np.sqrt(posterior * (1 - posterior) / (totals + 1)), prior
    )
    return np.log((lower_bound * (1 - prior)) / (prior * (1 - lower_bound))).max(axis=0)


def _hash_ngrams(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all words' n-grams and each word's offset into that array."""
    padded_words = (
        flatten(wrap_with_markers(words, b" ", b" "))[0]
        .tobytes()
        .decode(errors="replace")
    )
    code_points = np.frombuffer(padded_words.encode("utf-32-le"), "<u4")
    offsets = np.append(np.flatnonzero(code_points == ord(" "))[::2], len(code_points))
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    buckets = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO + np.roll(
            code_points, 1 - length
        )
        if length in NGRAM_LENGTHS:
            buckets.append(
                (splitmix64(rolling_hashes) >> 64 - bucket_bits).astype(np.int32)
            )
    in_bounds = remaining_chars[:, None] >= NGRAM_LENGTHS
    return (
        np.stack(buckets, axis=1)[in_bounds],
        lengths_to_offsets(in_bounds.sum(axis=1))[offsets],
    )
