"""Batched Viterbi decoding of many sequences at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Scores are quantized to this many steps per nat, so that sums are exact and independent of chunking.
_SCORE_SCALE = 256
_SEGMENT_LENGTH = 64


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_sequence_start: np.ndarray
) -> np.ndarray:
    """Return the state at each position on the highest-scoring path.

    The concatenated sequences are split into equal-length segments that are decoded in parallel, so one
    long sequence is as fast as many short ones. A segment is recomputed until the boundary values from
    its neighbour stop changing, which makes the result exact. Ties go to the lower state.

    Args:
        scores: the emission score of each position (row) in each state (column).
        transitions: the transition score from one state (row) to another (column).
        is_sequence_start: whether each position starts a new sequence.
    """
    n_positions, n_states = scores.shape
    if not n_positions:
        return np.zeros(0, np.int64)
    padding = -n_positions % _SEGMENT_LENGTH
    emissions = _to_step_major(
        np.pad(np.rint(scores * _SCORE_SCALE).astype(np.int32), [(0, padding), (0, 0)])
    )
    trans_scores = np.rint(transitions * _SCORE_SCALE).astype(np.int32)
    is_continuation = np.pad(~is_sequence_start, (0, padding + 1)).astype(np.int32)
    has_prev = _to_step_major(is_continuation[:-1])
    has_next = _to_step_major(is_continuation[1:])
    best_scores = np.empty_like(emissions)
    states = np.empty(has_prev.shape, np.int64)

    def forward(segments: np.ndarray, prev_scores: np.ndarray) -> np.ndarray:
        trellis = emissions.take(segments, axis=-1)
        mask = has_prev.take(segments, axis=-1)
        for step in range(_SEGMENT_LENGTH):
            trellis[step] += (
                prev_scores[:, None] + trans_scores[:, :, None] * mask[step]
            ).max(axis=0)
            trellis[step] -= trellis[step].max(axis=0)
            prev_scores = trellis[step]
        best_scores[..., segments] = trellis
        return np.pad(best_scores[-1, :, :-1], [(0, 0), (1, 0)])

    def backward(segments: np.ndarray, next_states: np.ndarray) -> np.ndarray:
        trellis = best_scores.take(segments, axis=-1)
        mask = has_next.take(segments, axis=-1)
        state = next_states[0]
        for step in reversed(range(_SEGMENT_LENGTH)):
            states[step, segments] = state = (
                trellis[step] + trans_scores.take(state, axis=1) * mask[step]
            ).argmax(axis=0)
        return np.pad(states[:1, 1:], [(0, 0), (0, 1)])

    _sweep_until_converged(forward, np.zeros((n_states, states.shape[1]), np.int32))
    _sweep_until_converged(backward, np.zeros((1, states.shape[1]), np.int64))
    return states.T.ravel()[:n_positions]


def _to_step_major(values: np.ndarray) -> np.ndarray:
    """Reshape per-position values so that the first axis is the step within a segment and the last is the segment."""
    return np.ascontiguousarray(
        np.moveaxis(values.reshape(-1, _SEGMENT_LENGTH, *values.shape[1:]), 0, -1)
    )


def _sweep_until_converged(
    sweep: Callable[[np.ndarray, np.ndarray], np.ndarray], inputs: np.ndarray
) -> None:
    """Run ``sweep`` on all segments, then rerun it on those whose ``inputs`` column changed, until convergence."""
    segments = np.arange(inputs.shape[1])
    while len(segments):
        next_inputs = sweep(segments, inputs.take(segments, axis=1))
        segments = np.flatnonzero((next_inputs != inputs).any(axis=0))
        inputs = next_inputs
