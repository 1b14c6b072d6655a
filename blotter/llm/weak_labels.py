"""Weak supervision: estimate the reliability of heuristic labeling functions from their agreement.

The label model follows Dawid and Skene (1979): labeling functions vote independently given a text's
true class, with unknown probabilities. Expectation-maximization (EM) estimates those probabilities
from the frequency of each vote pattern across the corpus.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, try_divide, when

from blotter.llm.arrays import sigmoid
from blotter.llm.documents import text_or_empty
from blotter.llm.expressions import bind_once
from blotter.llm.measures import Measures, with_text_metrics

BAD, GOOD, ABSTAIN = 0, 1, 2
LabelingFunctions = Mapping[str, Callable[[Measures], Column]]

# Vote patterns are collected to the driver; 3^12 of them still take only a few megabytes.
_MAX_LABELING_FUNCTIONS = 12
_SMOOTHING = 0.5
_TOLERANCE = 1e-7


def vote(is_bad: Column, is_good: Column) -> Column:
    """Build a labeling function's vote, abstaining when neither condition holds."""
    return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def _vote_by_ratio(
    numerator: Column, denominator: Column, good_below: float, bad_above: float
) -> Column:
    return bind_once(
        try_divide(numerator, denominator),
        lambda x: vote(x > bad_above, x < good_below),
    )


LABELING_FUNCTIONS: LabelingFunctions = {
    "symbols": lambda m: _vote_by_ratio(m.n_symbols, m.n_words, 0.02, 0.2),
    "non_letters": lambda m: _vote_by_ratio(
        m.word_chars - m.n_letters, m.word_chars, 0.08, 0.2
    ),
    "capitals": lambda m: _vote_by_ratio(m.n_capitals, m.word_chars, 0.1, 0.4),
    "stutters": lambda m: _vote_by_ratio(m.n_stutters, m.n_words, 0.03, 0.2),
    "repeated_phrases": lambda m: _vote_by_ratio(
        m.n_repeat_words, m.n_words, 0.15, 0.5
    ),
    "repeated_lines": lambda m: _vote_by_ratio(m.n_dup_lines, m.n_lines, 0.1, 0.4),
    # Vocabulary size grows sublinearly with text length (Heaps' law), so damp the word count.
    "monotony": lambda m: _vote_by_ratio(
        F.pow(m.n_words, 0.85), m.n_distinct_words, 0.65, 0.9
    ),
    "run_on": lambda m: _vote_by_ratio(m.n_words, m.n_sentences + 1, 30, 80),
}


@dataclass(frozen=True)
class LabelModel:
    """The good-class prior, and vote probabilities indexed by class, labeling function and vote."""

    prior: float
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run EM on distinct vote patterns and their counts until the likelihood converges.

        At initialization, each bad vote halves a text's probability of being good. This breaks the
        symmetry between the two classes.
        """
        one_hot_votes = np.eye(3)[votes]
        p_good = 0.5 ** (votes == BAD).sum(axis=1)
        prev_objective = -np.inf
        while True:
            class_weights = np.array([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cr,rlv->clv", class_weights, one_hot_votes) + _SMOOTHING
            )
            prior = (class_weights[GOOD].sum() + _SMOOTHING) / (
                counts.sum() + 2 * _SMOOTHING
            )
            model = cls(prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            smoothing_term = np.log(model.chances).sum() + np.log(prior * (1 - prior))
            objective = (
                counts @ np.logaddexp(*model._log_joint(votes))
                + _SMOOTHING * smoothing_term
            )
            if objective - prev_objective <= _TOLERANCE * (counts.sum() + 1):
                return model
            p_good = model.posterior(votes)
            prev_objective = objective

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_p_bad, log_p_good = self._log_joint(votes)
        return sigmoid(log_p_good - log_p_bad)

    def accuracies(self) -> np.ndarray:
        """Return each labeling function's estimated accuracy when it does not abstain."""
        joint = (
            self.chances[:, :, :ABSTAIN]
            * np.array([1 - self.prior, self.prior])[:, None, None]
        )
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint.sum(axis=(0, 2))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        log_likelihoods = np.log(self.chances)[:, np.arange(votes.shape[1]), votes].sum(
            axis=2
        )
        return log_likelihoods + np.log([[1 - self.prior], [self.prior]])


def compute_votes(labeling_functions: LabelingFunctions) -> Column:
    """Return an array column with each labeling function's vote on a document's full text."""
    return with_text_metrics(
        text_or_empty(), lambda m: array(*(lf(m) for lf in labeling_functions.values()))
    )


def fit_label_model(
    docs: DataFrame, labeling_functions: LabelingFunctions = LABELING_FUNCTIONS
) -> LabelModel:
    """Estimate the labeling functions' reliability from their votes on all documents."""
    if not 0 < len(labeling_functions) <= _MAX_LABELING_FUNCTIONS:
        raise ValueError(f"Give between 1 and {_MAX_LABELING_FUNCTIONS} labellers.")
    pattern_counts = sorted(
        docs.groupBy(compute_votes(labeling_functions)).count().collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
        -1, len(labeling_functions)
    )
    return LabelModel.fit(
        votes, np.array([count for _, count in pattern_counts], float)
    )
