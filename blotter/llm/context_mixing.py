"""Bit-level text prediction by logistic mixing of hashed contexts (Mahoney, 2005).

Each predictor looks up the counts of 0 and 1 bits for its context in a hash table. A mixer takes a
weighted sum of their logits, using a weight set selected by a *gate*: the bit's position in its
byte and the confidence of the two longest contexts. A final adaptive probability map (APM) refines
the mixed probability. The weights and the APM are trained online, one mini-batch at a time.

An *event* packs a byte and its full context into one 64-bit integer. The context is the four
preceding bytes, plus up to three more if they belong to the same word. Identical events have the
same coding cost, so each distinct event is evaluated only once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import sliding_uint64, splitmix64, concat_ranges, sigmoid
from blotter.llm.texts import wrap_with_markers, flatten

# Context length of each predictor, in bytes.
SHORT_ORDERS, LONG_ORDERS = (1, 2, 3), (4, 7)
ORDERS = SHORT_ORDERS + LONG_ORDERS
# One count table per context order.
CountTables = list[np.ndarray]

_START_MARKER = b"\n" * 7
# Never occurs in UTF-8. Predicting it makes the probabilities of all texts sum to at most one.
_END_MARKER = b"\xff"
_CONFIDENCE_THRESHOLDS = (0.5, 3.5, 31.5)
_NUM_GATES = 8 * (len(_CONFIDENCE_THRESHOLDS) + 1) ** 2
_LOGIT_LIMIT = 12
_PRIOR = np.float32(0.4)
_EVENTS_PER_STEP = 512
_EVENT_BATCH_SIZE = 2048
_MIXER_LEARNING_RATE = 0.05
_REFINEMENT_PRIOR = 20.0


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one event per byte and end marker of each text, and each text's event offset."""
    data, offsets = flatten(wrap_with_markers(texts, _START_MARKER, _END_MARKER))
    num_windows = len(data) - 7
    is_word_byte = data > ord(" ")
    in_same_word = is_word_byte[6:-1] & is_word_byte[5:-2] & is_word_byte[4:-3]
    masked_bits = np.full(num_windows, 24, np.uint8)
    for lag in (4, 5, 6):
        in_same_word &= is_word_byte[7 - lag : -lag]
        masked_bits -= in_same_word.view(np.uint8) << 3
    events = (
        sliding_uint64(data)[:num_windows].view(">u8").astype(np.uint64)
        << masked_bits
        >> masked_bits
    )
    start_marker_indices = concat_ranges(offsets[1:-1] - 7, np.full(len(texts) - 1, 7))
    return np.delete(events, start_marker_indices), offsets - 7 * np.arange(
        len(offsets)
    )


def count_bits(
    events: np.ndarray, weights: np.ndarray, order: int, table_bits: int
) -> np.ndarray:
    """Build one predictor's table of weighted 0-bit and 1-bit counts per hash slot."""
    counts = np.zeros(2 << table_bits)
    for start in range(0, len(events), _EVENT_BATCH_SIZE):
        batch = slice(start, start + _EVENT_BATCH_SIZE)
        bits, prefixes = _extract_bits(events[batch])
        indices = 2 * _compute_slots(events[batch], prefixes, order, table_bits) + bits
        np.add.at(counts, indices.ravel(), np.tile(weights[batch].astype(float), 8))
    return counts.reshape(-1, 2)


def pack_counts(counts: np.ndarray) -> np.ndarray:
    """Pack each slot's two counts into 32 bits, scaling both down proportionally on overflow."""
    overflow_slots = np.flatnonzero(counts > 0xFFFF) // 2
    packed = np.minimum(counts, 0xFFFF).astype("<u2")
    packed[overflow_slots] = np.rint(
        counts[overflow_slots]
        * 0xFFFF
        / counts[overflow_slots].max(axis=1, keepdims=True)
    )
    return packed.view("<u4").ravel()


def add_long_context_tables(
    short_tables: np.ndarray, events: np.ndarray, counts: np.ndarray
) -> CountTables:
    """Return the short-context tables followed by long-context tables built from ``events``."""
    table_bits = short_tables.shape[1].bit_length() - 1
    long_tables = (
        pack_counts(count_bits(events, counts, order, table_bits))
        for order in LONG_ORDERS
    )
    return [*short_tables, *long_tables]


@dataclass(frozen=True)
class Mixer:
    """Model parameters trained online: the mixing weights and the APM corrections."""

    weights: np.ndarray  # indexed by predictor and gate
    corrections: (
        np.ndarray
    )  # logit adjustments, indexed by bit prefix and floor of the logit

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer that averages the predictors and applies no correction."""
        weights = np.full((len(ORDERS), _NUM_GATES), 1 / len(ORDERS), np.float32)
        return cls(weights, np.zeros(256 * (2 * _LOGIT_LIMIT + 2), np.float32))

    @classmethod
    def learn(
        cls, tables: CountTables, events: np.ndarray, counts: np.ndarray
    ) -> "Mixer":
        """Train for one shuffled pass over events that are already counted in ``tables``.

        Predictions use leave-one-out counts; otherwise a context seen once would appear perfectly
        predictive. Frequent events are repeated, with their count split evenly across the repeats.
        """
        mixer = cls.untrained()
        grad_sq_sums = np.full(mixer.weights.shape, 1.0)
        curvature = np.full(mixer.corrections.shape, _REFINEMENT_PRIOR)
        repeats = np.ceil(counts / (8 * counts.mean())).astype(np.int64)
        indices = np.repeat(np.arange(len(events)), repeats)
        indices = indices[
            np.argsort(
                splitmix64(
                    splitmix64(events[indices])
                    + concat_ranges(0, repeats).view(np.uint64)
                )
            )
        ]
        for start in range(0, len(indices), _EVENTS_PER_STEP):
            batch = indices[start : start + _EVENTS_PER_STEP]
            sample_weight = (counts[batch] / repeats[batch]).astype(np.float32)
            bits, prefixes = _extract_bits(events[batch])
            inputs, gates = _compute_mixer_inputs(
                tables, events[batch], prefixes, left_out=bits
            )
            mixed_logits = mixer._mix(inputs, gates)
            refined_logits, bins, frac = mixer._refine(mixed_logits, prefixes)

            errors = sample_weight * (bits - sigmoid(mixed_logits))
            weight_grads = np.array(
                [_scatter_sum(gates, errors * logits, _NUM_GATES) for logits in inputs]
            )
            grad_sq_sums += weight_grads**2
            mixer.weights[:] += (
                _MIXER_LEARNING_RATE * weight_grads / np.sqrt(grad_sq_sums)
            )

            probs = sigmoid(refined_logits)
            for bin_ids, bin_weight in (
                (bins, sample_weight * (1 - frac)),
                (bins + 1, sample_weight * frac),
            ):
                correction_grads = _scatter_sum(
                    bin_ids, bin_weight * (bits - probs), len(curvature)
                )
                curvature += _scatter_sum(
                    bin_ids, bin_weight * probs * (1 - probs), len(curvature)
                )
                mixer.corrections[:] += correction_grads / (
                    curvature + np.abs(correction_grads)
                )
        return mixer

    def cost(self, tables: CountTables, events: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of each event's byte."""
        costs = np.zeros(len(events), np.float32)
        for start in range(0, len(events), _EVENT_BATCH_SIZE):
            batch = events[start : start + _EVENT_BATCH_SIZE]
            bits, prefixes = _extract_bits(batch)
            logits, _, _ = self._refine(
                self._mix(*_compute_mixer_inputs(tables, batch, prefixes)), prefixes
            )
            bit_costs = np.log2(1 + np.exp(np.where(bits, -logits, logits)))
            costs[start : start + len(batch)] = sum(bit_costs)
        return costs

    def _mix(self, inputs: list[np.ndarray], gates: np.ndarray) -> np.ndarray:
        mixed_logits = sum(
            logits * weights.take(gates)
            for logits, weights in zip(inputs, self.weights)
        )
        return np.clip(mixed_logits, -_LOGIT_LIMIT, _LOGIT_LIMIT)

    def _refine(
        self, mixed_logits: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the corrected logits, the lower interpolation bins and the upper bins' weights."""
        floored = np.floor(mixed_logits)
        frac = mixed_logits - floored
        bins = prefixes.astype(np.intp) * (2 * _LOGIT_LIMIT + 2) + floored.astype(
            np.intp
        )
        bins += _LOGIT_LIMIT
        low = self.corrections.take(bins)
        high = self.corrections.take(bins + 1)
        return mixed_logits + low + frac * (high - low), bins, frac


def _extract_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits of each event's byte and their prefixes (with a leading 1), in eight rows."""
    with_sentinel = (events & 0xFF).astype(np.uint16) | 0x100
    shifted = with_sentinel >> np.arange(7, -1, -1, dtype=np.uint16)[:, None]
    return (shifted & 1).astype(np.uint8), (shifted >> 1).astype(np.uint8)


def _compute_slots(
    events: np.ndarray, prefixes: np.ndarray, order: int, table_bits: int
) -> np.ndarray:
    """Return each bit's hash table slot. The four slots of a nibble share one cache line."""
    context = events >> 8 & (1 << 8 * order) - 1
    nibble_hashes = (
        splitmix64(np.array([context << 5, context << 5 | prefixes[4]]))
        >> 64 - table_bits
    )
    sentinel_bits = np.array([1, 2, 4, 8], np.uint8)[:, None]
    nibble_prefixes = prefixes.reshape(2, 4, -1) & sentinel_bits - 1 | sentinel_bits
    return (nibble_hashes.view(np.int64)[:, None] ^ nibble_prefixes).reshape(8, -1)


def _compute_mixer_inputs(
    tables: CountTables,
    events: np.ndarray,
    prefixes: np.ndarray,
    left_out: np.ndarray | None = None,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each predictor's logit for a 1 bit, and the gate, for all eight bits of each event."""
    inputs = []
    gates = np.arange(8, dtype=np.uint8)[:, None]
    for table, order in zip(tables, ORDERS):
        packed = table.take(
            _compute_slots(events, prefixes, order, len(table).bit_length() - 1)
        )
        zeros, ones = (
            n.view(np.int32).astype(np.float32) for n in (packed & 0xFFFF, packed >> 16)
        )
        if left_out is not None:
            zeros = np.maximum(zeros - (1 - left_out), 0)
            ones = np.maximum(ones - left_out, 0)
        inputs.append(np.log((ones + _PRIOR) / (zeros + _PRIOR)))
        if order in LONG_ORDERS:
            total_count = zeros + ones
            confidence = sum(
                (total_count > threshold).view(np.uint8)
                for threshold in _CONFIDENCE_THRESHOLDS
            )
            gates = gates * (len(_CONFIDENCE_THRESHOLDS) + 1) + confidence
    return inputs, gates.astype(np.intp)


def _scatter_sum(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices.ravel(), values.ravel(), size)
