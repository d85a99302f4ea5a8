"""Batched Viterbi decoding of per-word labels, with a penalty for switching labels."""

from __future__ import annotations

import numpy as np

STRETCH_WORDS = 64


def decode_labels(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: int
) -> np.ndarray:
    """Return the labels that maximize each text's integer ``scores[label, word]`` minus penalties.

    Ties prefer the path that keeps its current label, then the lower label.
    """
    n_words = scores.shape[1]
    if not n_words:
        return np.zeros(0, np.int64)
    non_empty = np.diff(offsets) > 0
    text_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    penalties = np.full(n_words, switch_penalty, np.int32)
    penalties[text_starts] = 0
    score_gaps = _forward(scores, penalties)

    # The best path to a label switches where that label's previous score gap exceeds the penalty.
    is_span_start = np.ones(scores.shape, bool)
    is_span_start[:, 1:] = score_gaps[:, :-1] > switch_penalty
    is_span_start[:, text_starts] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(n_words, dtype=np.int32), axis=1
    )

    span_labels = np.full(n_words, -1)
    while len(ends):
        labels = score_gaps[:, ends - 1].argmin(axis=0)
        starts = backpointers[labels, ends - 1]
        span_labels[starts] = labels
        text_starts, ends = (
            text_starts[starts > text_starts],
            starts[starts > text_starts],
        )
    starts = np.flatnonzero(span_labels >= 0)
    return np.repeat(span_labels[starts], np.diff(starts, append=n_words))


def _forward(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return, per word, the score gap between each label's best path and the overall best path.

    Chunks of words are processed in parallel. Each is recomputed until its initial state matches
    the final state of the previous chunk, so the result is exact. Carried-over gaps are capped at
    the penalty, so the initial state soon stops mattering and two passes usually suffice.
    """
    n_labels, n_words = scores.shape
    padding = -n_words % STRETCH_WORDS
    scores = np.pad(scores, ((0, 0), (0, padding))).reshape(n_labels, -1, STRETCH_WORDS)
    scores = np.ascontiguousarray(scores.transpose(2, 0, 1))
    penalties = np.pad(penalties, (0, padding)).reshape(-1, STRETCH_WORDS).T

    score_gaps = np.empty_like(scores)
    initial_states = np.zeros_like(scores[0])
    stale_chunks = np.arange(scores.shape[2])
    while len(stale_chunks):
        state = initial_states.take(stale_chunks, axis=1)
        steps = scores.take(stale_chunks, axis=2)
        for step, penalty in zip(steps, penalties.take(stale_chunks, axis=1)):
            path_scores = step - np.minimum(state, penalty)
            state = np.subtract(path_scores.max(axis=0), path_scores, out=step)
        score_gaps[:, :, stale_chunks] = steps
        expected_states = np.minimum(np.roll(score_gaps[-1], 1, axis=1), penalties[0])
        initial_states, stale_chunks = expected_states, np.flatnonzero(
            (expected_states != initial_states).any(axis=0)
        )
    return score_gaps.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
