"""Batched Viterbi decoding with a fixed penalty for each label transition."""

from __future__ import annotations

import numpy as np

_BLOCK_STEPS = 64


def decode_spans(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span in the Viterbi paths, in order.

    `scores` has shape (steps, labels) and must contain at least one step. The sequences are concatenated, and
    `is_sequence_start` marks the first step of each.
    """
    transition_scores = np.where(is_sequence_start, 0, -penalty).astype(scores.dtype)
    path_scores = _forward_pass(scores, transition_scores)
    is_span_start = np.roll(path_scores, 1, axis=1) <= transition_scores
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32), axis=1
    )

    labels = np.full(len(scores), -1)
    ends = np.flatnonzero(np.roll(is_sequence_start, -1))
    while len(ends):
        best_labels = path_scores[:, ends].argmax(axis=0)
        starts = backpointers[best_labels, ends]
        labels[starts] = best_labels
        ends = starts[~is_sequence_start[starts]] - 1
    starts = np.flatnonzero(labels >= 0)
    return starts, labels[starts]


def _forward_pass(scores: np.ndarray, transition_scores: np.ndarray) -> np.ndarray:
    """Return the score of the best path ending at each label and step, relative to the best path at that step.

    Steps are split into blocks that are processed together, and a block is recomputed whenever its initial state
    changes. The result equals that of a sequential pass. Since no path trails the best by more than the penalty for
    long, a block soon stops depending on its initial state, and even long sequences converge in two or three iterations.
    """
    num_steps, num_labels = scores.shape
    padding = -num_steps % _BLOCK_STEPS
    scores = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, _BLOCK_STEPS, num_labels)
        .transpose(1, 2, 0)
    )
    transition_scores = (
        np.pad(transition_scores, (0, padding)).reshape(-1, _BLOCK_STEPS).T
    )
    path_scores = np.empty(scores.shape, scores.dtype)
    initial_states = np.zeros(scores.shape[1:], scores.dtype)
    pending = np.arange(transition_scores.shape[1])
    while len(pending):
        states = np.ascontiguousarray(scores[:, :, pending])
        previous = initial_states[:, pending]
        for state, transition_score in zip(states, transition_scores[:, pending]):
            state += np.maximum(previous, transition_score)
            state -= state.max(axis=0)
            previous = state
        path_scores[:, :, pending] = states
        old_initial_states = initial_states
        initial_states = np.maximum(
            np.roll(path_scores[-1], 1, axis=1), transition_scores[0]
        )
        pending = np.flatnonzero((old_initial_states != initial_states).any(axis=0))
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_steps]
