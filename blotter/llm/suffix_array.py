"""Suffix array construction for one shard with SA-IS (Nong, Zhang and Chan, 2009), plus PLCP.

A suffix is *S-type* if it sorts before the suffix starting one symbol later, and *L-type*
otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Once the
LMS suffixes are sorted, two passes induce the order of all other suffixes.
"""

import numpy as np

from blotter.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    segment_sums,
)

_PENDING = -1
_MAX_STRIDE = 2**15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text of fewer than 2^31 non-negative symbols."""
    if not len(text):
        return np.zeros(0, np.int32)
    is_s_type, run_offsets = _classify_suffixes(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    sa = _induced_sort(
        text,
        is_s_type,
        run_offsets,
        lms_positions[np.argsort(text[lms_positions], kind="stable")],
    )
    if len(lms_positions) <= 1:
        return sa

    # The first induced sort orders the LMS substrings. Their ranks form a reduced text of at most
    # half the length, whose suffixes sort in the same order as the LMS suffixes.
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    substring_order = lms_index[sa]
    substring_order = substring_order[substring_order >= 0]
    reduced_text = np.empty(len(lms_positions), np.int32)
    reduced_text[substring_order] = _rank_lms_substrings(
        text, lms_positions, substring_order
    )
    all_unique = reduced_text[substring_order[-1]] == len(lms_positions) - 1
    suffix_order = substring_order if all_unique else build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, run_offsets, lms_positions[suffix_order])


def build_plcp_array(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return the permuted longest common prefix (PLCP) array of a byte text.

    Entry i is the LCP length of suffix i and its predecessor in the suffix array. If both are
    preceded by the same byte, it equals entry i - 1 minus one, so only the remaining *irreducible*
    positions are compared (Kaerkkaeinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    phi = np.full(size, size, np.int32)
    phi[sa[1:]] = sa[:-1]
    is_irreducible = (np.roll(text, 1) != text[phi - 1]) | (phi == 0) | (phi == size)
    is_irreducible[:1] = True
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[positions] = positions + _common_prefix_lengths(
        text, positions, phi[positions].astype(np.int64)
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _classify_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's S-type flag and its offset within its run of equal symbols.

    All suffixes in a run have the same type, determined by the symbol that follows the run.
    """
    run_starts = find_run_starts(text).astype(np.int32)
    symbols = text[run_starts]
    run_lengths = np.diff(run_starts, append=len(text))
    is_s_type = np.repeat(np.append(symbols[:-1] < symbols[1:], False), run_lengths)
    return is_s_type, np.arange(len(text), dtype=np.int32) - np.repeat(
        run_starts, run_lengths
    )


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    run_offsets: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the LMS suffixes.

    Suffixes are bucketed by first symbol, with L-type before S-type within each bucket.
    """
    size = len(text)
    counts = np.bincount(
        2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_offsets = lengths_to_offsets(counts)
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    # The empty suffix sorts before all buckets. Suffix 0 induces nothing, so it serves as a
    # placeholder for slots that the first pass should skip.
    sa = np.append(np.int32(size), np.where(is_s_slot, np.int32(0), np.int32(_PENDING)))
    sa[
        concat_ranges(
            bucket_offsets[1::2] + 1,
            np.bincount(text[lms_positions], minlength=len(counts) // 2),
        )
    ] = lms_positions

    _induction_pass(sa, bucket_offsets[:-1:2] + 1, text, ~is_s_type, run_offsets)
    sa = sa[1:]
    sa[is_s_slot] = _PENDING
    _induction_pass(sa[::-1], size - bucket_offsets[2::2], text, is_s_type, run_offsets)
    return sa


def _induction_pass(
    sa: np.ndarray,
    bucket_starts: np.ndarray,
    text: np.ndarray,
    is_target_type: np.ndarray,
    run_offsets: np.ndarray,
) -> None:
    """Scan ``sa`` and write each suffix's predecessor, if of the target type, to its bucket head.

    Each step processes a batch of suffixes up to the first pending slot. They can only write to
    pending slots, so the vectorized update is equivalent to a sequential one. A run of equal
    symbols would advance only one slot per step, so only its last position is induced this way.
    The rest of the run is filled in when the scan reaches that part of the bucket.
    """
    is_run_end = np.append(run_offsets[1:] == 0, True)
    predecessor_bucket = np.append(
        np.int32(-1), np.where(is_target_type & is_run_end, text, np.int32(-1))
    )
    heads, pos, stride = bucket_starts.copy(), 0, 1
    while pos < len(sa):
        if sa[pos] == _PENDING:
            run_ends = sa[bucket_starts[text[sa[pos - 1]]] : pos]
            distances = concat_ranges(1, run_offsets[run_ends])
            run_suffixes = np.repeat(run_ends, run_offsets[run_ends]) - distances
            sa[pos : pos + len(run_suffixes)] = run_suffixes[
                np.argsort(distances, kind="stable")
            ]

        suffixes = sa[pos : pos + stride]
        first_pending = suffixes.argmin()
        if suffixes[first_pending] == _PENDING:
            suffixes = suffixes[:first_pending]
        pos += len(suffixes)
        stride = min(2 * len(suffixes) + 1024, _MAX_STRIDE)

        buckets = predecessor_bucket.take(suffixes)
        (indices,) = (buckets >= 0).nonzero()
        sort_keys = buckets[indices].astype(np.int64) << 32 | indices
        sort_keys.sort()
        buckets = sort_keys >> 32
        rank = np.arange(len(sort_keys)) - buckets.searchsorted(buckets)
        sa[heads[buckets] + rank] = suffixes[sort_keys & 0xFFFFFFFF] - 1
        np.add.at(heads, buckets, 1)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of the sorted LMS substrings; equal substrings share a rank."""
    # The last LMS substring extends to the end of the text, so it is always unique.
    lengths = np.append(np.diff(lms_positions) + 1, 0)[substring_order]
    starts = lms_positions[substring_order]
    equals_next = lengths[1:] == lengths[:-1]
    pairs = np.flatnonzero(equals_next)
    pair_lengths = lengths[pairs]
    mismatches = (
        text[concat_ranges(starts[pairs], pair_lengths)]
        != text[concat_ranges(starts[pairs + 1], pair_lengths)]
    )
    equals_next[pairs] = ~segment_sums(mismatches, lengths_to_offsets(pair_lengths))
    return lengths_to_offsets(~equals_next)


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes of each pair of suffixes starting at ``a`` and ``b``.

    Suffixes are compared in 8-byte lanes, with more lanes per iteration as fewer pairs remain.
    """
    lanes = sliding_uint64(text)
    max_lcp = len(text) - np.maximum(a, b)
    lcp = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    n_lanes = 1
    while len(active):
        offsets = np.minimum(
            lcp[active, None] + 8 * np.arange(n_lanes), max_lcp[active, None]
        )
        diffs = lanes[a[active, None] + offsets] ^ lanes[b[active, None] + offsets]
        mismatch_lane = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(active)), mismatch_lane]
        equal_bytes = 8 * mismatch_lane + (
            np.bitwise_count(~first_diff & (first_diff - 1)) >> 3
        )
        lcp[active] += np.where(first_diff == 0, 8 * n_lanes, equal_bytes)
        active = active[(first_diff == 0) & (lcp[active] < max_lcp[active])]
        n_lanes = min(2 * n_lanes, 1 + _MAX_STRIDE // (len(active) + 1))
    return np.minimum(lcp, max_lcp)
