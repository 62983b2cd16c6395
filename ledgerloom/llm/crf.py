"""Batched inference in a linear-chain conditional random field (CRF) over variable-length sequences."""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets, segment_indices, concat_ranges


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-token label marginals and the expected transition counts.

    ``emissions`` has one row of scores per token of the concatenated sequences, and ``transitions[a, b]`` scores
    label ``a`` followed by ``b``. Time step ``t`` is vectorized over all sequences with a token at position ``t``.
    """
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=2)[::-1])[::-1][1:]
    order = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")][
        concat_ranges(0, batch_sizes)
    ] + segment_indices(batch_sizes)
    offsets = lengths_to_offsets(batch_sizes).tolist()
    # For each time step after the first: its row slice, and the slice of the same sequences at the previous step.
    steps = [
        (slice(start, end), slice(prev_start, prev_start + end - start))
        for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
    ]
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[order]
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones_like(exp_transitions)

    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    for curr_rows, prev_rows in steps:
        message = (forward[prev_rows] @ exp_transitions) * exp_emissions[curr_rows]
        np.divide(message, message @ ones, out=forward[curr_rows])
    for curr_rows, prev_rows in reversed(steps):
        message = (backward[curr_rows] * exp_emissions[curr_rows]) @ exp_transitions.T
        np.divide(message, message @ ones, out=backward[prev_rows])

    prev_forward = forward[
        concat_ranges(lengths_to_offsets(batch_sizes)[:-2], batch_sizes[1:])
    ]
    weighted_backward = (backward * exp_emissions)[batch_sizes[0] :]
    expected_counts = exp_transitions * (
        (
            prev_forward
            / (((prev_forward @ exp_transitions) * weighted_backward) @ ones)
        ).T
        @ weighted_backward
    )
    forward *= backward
    marginals = np.empty_like(forward)
    marginals[order] = forward / (forward @ ones)
    return marginals, expected_counts
