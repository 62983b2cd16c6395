"""Suffix array construction (SA-IS) and the permuted longest common prefix (PLCP) array for a single shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.arrays import concat_ranges, find_runs

_COMPARE_BATCH_BYTES = 1 << 21

# Number of final steps of each induction chain that are vectorized across all chains.
_BULK_STEPS = 5


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    if not len(text):
        return np.zeros(0, np.int64)
    return _sort_suffixes(np.r_[text.astype(np.uint16) + 1, np.uint16(0)])[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes recursively with SA-IS. ``text`` must end with a unique zero sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.r_[False, is_s_type[1:] & ~is_s_type[:-1]]
    lms_starts = np.flatnonzero(is_lms)
    # The right-to-left (S-type) pass is the left-to-right (L-type) pass over the reversed alphabet.
    l_pass = _InducedSortPass(text, ~is_s_type)
    s_pass = _InducedSortPass(text.max() - text, np.r_[is_s_type[:-1], False])

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts them by their LMS substrings.
    sorted_lms = s_pass.induce(
        l_pass.induce(_bucket_by_symbol(text, lms_starts))[::-1]
    )[::-1]
    sorted_lms = np.r_[lms_starts[-1], sorted_lms[is_lms.take(sorted_lms)]]
    ranks = _name_substrings(
        text, lms_starts, np.cumsum(is_lms, dtype=np.int32).take(sorted_lms) - 1
    )
    if ranks.max() < len(lms_starts) - 1:
        sorted_lms = lms_starts.take(_sort_suffixes(ranks))

    l_suffixes = l_pass.induce(sorted_lms)
    return _bucket_by_symbol(
        text, np.r_[lms_starts[-1], l_suffixes, s_pass.induce(l_suffixes[::-1])[::-1]]
    )


def _bucket_by_symbol(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Stable-sort suffixes by first symbol, 16 bits at a time because NumPy uses radix sort for 16-bit keys."""
    for shift in range(0, 8 * text.itemsize, 16):
        suffixes = suffixes.take(
            (text.take(suffixes) >> shift)
            .astype(np.uint16, copy=False)
            .argsort(kind="stable")
        )
    return suffixes


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last type."""
    starts, lengths = find_runs(text)
    return np.repeat(np.r_[text[starts[:-1]] < text[starts[1:]], True], lengths)


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive ``starts``, given their sorted ``order``."""
    offsets = starts[order]
    lengths = np.diff(starts, append=starts[-1])[order] + 1
    is_duplicate = np.r_[False, lengths[1:] == lengths[:-1]]
    candidates = np.flatnonzero(is_duplicate)
    positions = concat_ranges(offsets[candidates], lengths[candidates])
    shifts = np.repeat(
        offsets[candidates - 1] - offsets[candidates], lengths[candidates]
    )
    is_duplicate[
        np.repeat(candidates, lengths[candidates])[
            text[positions] != text[positions + shifts]
        ]
    ] = False
    ranks = np.empty(
        len(starts),
        np.uint16 if np.count_nonzero(~is_duplicate) < 1 << 16 else np.uint32,
    )
    ranks[order] = np.cumsum(~is_duplicate) - 1
    return ranks


class _InducedSortPass:
    """One induced-sorting pass: each suffix appends its predecessor, if of the target type, to that one's bucket."""

    def __init__(self, text: np.ndarray, is_target_type: np.ndarray):
        self._text = text
        positions = np.arange(1, len(text), dtype=np.int32)
        # Induction chain length: the number of consecutive predecessors that each suffix induces.
        self._chain = np.r_[
            np.int32(0),
            positions - np.maximum.accumulate(positions * ~is_target_type[:-1]),
        ]

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce the sorted suffixes of the target type from the sorted ``seeds``.

        The order of suffixes with ``n`` or more steps remaining depends only on those with more than ``n``. Only the
        few long chains therefore need a sequential scan, and each remaining step is a single counting sort.
        """
        chain_lengths = self._chain.take(seeds)
        visited = self._scan(seeds[chain_lengths >= _BULK_STEPS])
        for steps in range(_BULK_STEPS - 1, 0, -1):
            visited = _bucket_by_symbol(
                self._text,
                np.concatenate([visited - 1, seeds.compress(chain_lengths >= steps)]),
            )
        return _bucket_by_symbol(self._text, visited - 1)

    def _scan(self, seeds: np.ndarray) -> np.ndarray:
        """Return the seeds and the suffixes induced before the bulk steps, in scan order (seeds last per bucket)."""
        counts = self._chain[seeds] - _BULK_STEPS
        slots = _bucket_by_symbol(
            self._text, np.r_[concat_ranges(seeds - counts, counts), seeds]
        )
        bucket_starts, _ = find_runs(self._text[slots])
        bucket_heads = dict(
            zip(self._text[slots[bucket_starts]].tolist(), bucket_starts.tolist())
        )
        # Slots for induced suffixes start as placeholders. Each is overwritten before the scan reaches it.
        slots_view = memoryview(slots)
        text = memoryview(self._text)
        chain_lengths = memoryview(self._chain)
        for suffix in slots_view:
            if chain_lengths[suffix] > _BULK_STEPS:
                bucket = text[suffix - 1]
                slots_view[bucket_heads[bucket]] = suffix - 1
                bucket_heads[bucket] += 1
        return slots


def permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the preceding suffix in the suffix array.

    Most values are reducible (the previous position's value minus one). Only irreducible ones need byte comparisons.
    """
    size = len(text)
    phi = np.full(size, size, np.int32)
    phi[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (phi[1:] == phi[:-1] + 1) & (
        text[:-1] == text.take(phi[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _common_prefix_lengths(
        text, irreducible, phi[irreducible]
    )
    return np.repeat(match_ends, np.diff(irreducible, append=size)) - np.arange(size)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, increasing the stride as fewer pairs remain active."""
    max_lengths = len(text) - np.maximum(left, right)
    padded = np.r_[text, np.zeros(len(text) + 16, np.uint8)]
    matched = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    stride = 16
    while len(active):
        windows = np.lib.stride_tricks.sliding_window_view(padded, stride)
        mismatches = (
            windows[left[active] + matched[active]]
            != windows[right[active] + matched[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[:, 0] | (first_mismatch > 0)
        matched[active] += np.where(has_mismatch, first_mismatch, stride)
        active = active[~has_mismatch & (matched[active] < max_lengths[active])]
        stride = max(
            16, min(2 * stride, len(text), _COMPARE_BATCH_BYTES // max(1, len(active)))
        )
    return np.minimum(matched, max_lengths)
