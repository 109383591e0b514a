"""Batched Viterbi decoding with a constant penalty for each label transition."""

import numpy as np

from firstsight.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Words per chunk. Chunks are processed in lockstep, so each step is a single vectorized operation.
CHUNK_LENGTH = 512


def viterbi(
    scores: np.ndarray,
    offsets: np.ndarray,
    priors: np.ndarray,
    penalty: float,
    lane: int = CHUNK_LENGTH,
) -> np.ndarray:
    """Return the labels that maximize total ``scores`` (word by label) minus penalties for each text in ``offsets``."""
    return _backtrack(
        _compute_score_gaps(scores, offsets, priors, penalty, lane), offsets, penalty
    )


def _compute_score_gaps(
    scores: np.ndarray,
    offsets: np.ndarray,
    priors: np.ndarray,
    penalty: float,
    lane: int,
) -> np.ndarray:
    """Compute the score of the best path ending at each word and label, relative to the best path to that word.

    Long texts are split into chunks of ``lane`` words, each initialized with the priors. A chunk is recomputed whenever
    its initial scores differ from the previous chunk's final scores, so the result is exact. Carried gaps are capped at
    the penalty, so the initial scores soon stop mattering and two passes are almost always enough.
    """
    chunk_counts = -(-np.diff(offsets) // lane)
    text_indices = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
    starts = offsets[text_indices] + lane * concat_ranges(0, chunk_counts)
    lengths = np.minimum(offsets[text_indices + 1] - starts, lane)
    has_next = starts + lengths < offsets[text_indices + 1]
    initial_scores = np.tile(priors.astype(scores.dtype), (len(starts), 1))
    score_gaps = np.empty_like(scores)

    pending = np.arange(len(starts))
    while len(pending):
        pending = pending[np.argsort(-lengths[pending], kind="stable")]
        pending_starts = starts[pending]
        path_scores = initial_scores[pending].T.copy()
        for step, num_active in enumerate(
            np.searchsorted(-lengths[pending], -np.arange(lengths[pending[0]])).tolist()
        ):
            word_indices = pending_starts[:num_active] + step
            active_scores = path_scores[:, :num_active]
            active_scores += scores.take(word_indices, axis=0).T
            active_scores -= active_scores.max(axis=0)
            score_gaps[word_indices] = active_scores.T
            np.maximum(active_scores, -penalty, out=active_scores)
        next_chunks = pending[has_next[pending]] + 1
        final_scores = path_scores.T[has_next[pending]]
        pending = next_chunks[(initial_scores[next_chunks] != final_scores).any(axis=1)]
        initial_scores[next_chunks] = final_scores
    return score_gaps


def _backtrack(
    score_gaps: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Backtrack each text's best path from its end, one run of identical labels at a time.

    A run starts after the last word where its label trailed by more than the penalty. That word takes its best label.
    """
    num_words = len(score_gaps)
    # Find the end of each run of words where a label trails by more than the penalty, indexed in label-major order.
    is_trailing = (score_gaps.T < -penalty).ravel()
    run_ends = np.append(-1, np.flatnonzero(is_trailing[:-1] & ~is_trailing[1:]))
    labels = np.full(num_words, -1)
    starts, positions = offsets[:-1], offsets[1:] - 1
    while (unfinished := positions >= starts).any():
        starts = starts[unfinished]
        positions = positions[unfinished]
        best_labels = score_gaps[positions].argmax(axis=1)
        positions = (
            run_ends[np.searchsorted(run_ends, best_labels * num_words + positions) - 1]
            - best_labels * num_words
        )
        labels[np.maximum(positions + 1, starts)] = best_labels
    change_points = np.flatnonzero(labels >= 0)
    return np.repeat(labels[change_points], np.diff(change_points, append=num_words))
