"""Vectorised Viterbi decoding of multiple sequences, with a uniform penalty for label transitions."""

import numpy as np

STEPS_PER_LANE = 128


def viterbi_decode(
    scores: np.ndarray, is_first: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first step, last step and label of each span on the highest-scoring paths, in order.

    Args:
        scores: Integer scores per label (row) and step (column), with all sequences concatenated.
        is_first: Boolean mask of the steps at which a sequence starts.
    """
    steps = np.arange(len(is_first))
    path_scores = _forward_pass(
        scores, np.where(is_first, 0, -penalty).astype(scores.dtype)
    )
    best_labels = path_scores.argmax(axis=0)
    span_starts = np.zeros_like(steps)
    for label, label_scores in enumerate(path_scores):
        is_span_start = is_first | (np.roll(label_scores, 1) < -penalty)
        span_starts[best_labels == label] = np.maximum.accumulate(
            steps * is_span_start
        )[best_labels == label]

    is_span_end = np.zeros_like(is_first)
    end_steps = steps[np.roll(is_first, -1)]
    while len(end_steps):
        is_span_end[end_steps] = True
        start_steps = span_starts[end_steps]
        end_steps = start_steps[~is_first[start_steps]] - 1
    return span_starts[is_span_end], steps[is_span_end], best_labels[is_span_end]


def _forward_pass(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Compute the best path score for each label and step, relative to the best score at that step.

    To vectorise a long sequence, the steps are split into lanes that are processed in parallel. A lane is recomputed
    until its initial scores match those carried over from the previous lane. Carried scores trail the best by at most
    the penalty, so lanes converge quickly and few run more than twice. The result is exact.
    """
    labels, steps = scores.shape
    padding = -steps % STEPS_PER_LANE
    lanes = (steps + padding) // STEPS_PER_LANE
    scores = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(labels, lanes, STEPS_PER_LANE)
        .transpose(2, 0, 1)
        .copy()
    )
    floors = np.pad(floors, (0, padding)).reshape(lanes, STEPS_PER_LANE).T.copy()
    path_scores = np.empty_like(scores)
    initial = np.zeros((labels, lanes), scores.dtype)
    stale = np.arange(lanes)
    while len(stale):
        block = scores.take(stale, axis=2)
        current = initial[:, stale]
        for step_scores, floor in zip(block, floors.take(stale, axis=1)):
            step_scores += np.maximum(current, floor)
            step_scores -= step_scores.max(axis=0)
            current = step_scores
        path_scores[:, :, stale] = block
        next_initial = np.maximum(np.roll(path_scores[-1], 1, axis=1), floors[0])
        stale = np.flatnonzero((next_initial != initial).any(axis=0))
        initial = next_initial
    return path_scores.transpose(1, 2, 0).reshape(labels, -1)[:, :steps]
