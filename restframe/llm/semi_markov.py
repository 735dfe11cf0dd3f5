"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for segment-level labelling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_EPOCHS = 3
_LEARNING_RATE = 0.5


class Lattice(NamedTuple):
    """Candidate segments over ``size`` tokens. ``ending_at(end)`` maps each candidate's start to its features.

    Ends are exclusive, and every segment has the same number of features. Tokens not covered by a
    selected segment get the outside label.
    """

    size: int
    ending_at: Callable[[int], Mapping[int, Sequence[str]]]


@dataclass(frozen=True)
class SemiMarkovCRF:
    """A model with per-kind feature weights and label transition weights. Label 0 is the outside label."""

    kinds: tuple[str, ...]
    rows: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Lattice) -> list[tuple[int, int, str]]:
        """Return the ``(start, end, kind)`` segments of the highest-scoring labelling using Viterbi decoding."""
        n_labels = len(self.kinds) + 1
        # For each position and label, track the best score and the start of the last segment.
        best = np.full((lattice.size + 1, n_labels), -np.inf)
        backpointers = np.repeat(np.arange(-1, lattice.size)[:, None], n_labels, axis=1)
        incoming = np.empty_like(best)
        best[0, 0] = 0
        for end in range(1, lattice.size + 1):
            incoming[end - 1] = (best[end - 1, :, None] + self.transitions).max(axis=0)
            best[end, 0] = incoming[end - 1, 0]
            if candidates := lattice.ending_at(end):
                starts = np.array(list(candidates))
                scores = incoming[starts, 1:] + self.weights[
                    self.feature_rows(candidates.values())
                ].sum(axis=1)
                best[end, 1:], backpointers[end, 1:] = (
                    scores.max(axis=0),
                    starts[scores.argmax(axis=0)],
                )

        segments = []
        end = lattice.size
        label = int(best[-1].argmax())
        while end:
            start = int(backpointers[end, label])
            if label:
                segments.append((start, end, self.kinds[label - 1]))
            end = start
            label = int((best[start] + self.transitions[:, label]).argmax())
        return segments[::-1]

    def feature_rows(self, segments: Iterable[Sequence[str]]) -> np.ndarray:
        """Map each segment's features to weight rows. Unknown features map to row 0, which has zero weight."""
        return np.array(
            [[self.rows.get(name, 0) for name in features] for features in segments]
        )


def train_crf(
    kinds: Sequence[str],
    examples: Sequence[tuple[Lattice, Sequence[tuple[int, int, str]]]],
) -> SemiMarkovCRF:
    """Maximise the likelihood of the gold segments with AdaGrad, skipping lattices that lack any of theirs."""
    valid_examples = []
    for (size, ending_at), gold in examples:
        candidates = {
            (start, end): feats
            for end in range(1, size + 1)
            for start, feats in ending_at(end).items()
        }
        if candidates and all(segment[:2] in candidates for segment in gold):
            valid_examples.append((size, candidates, gold))
    names = sorted(
        {
            name
            for _, candidates, _ in valid_examples
            for feats in candidates.values()
            for name in feats
        }
    )
    n_labels = len(kinds) + 1
    weights = np.zeros((len(names) + 1, len(kinds)))
    transitions = np.zeros((n_labels, n_labels))
    crf = SemiMarkovCRF(
        tuple(kinds),
        {name: row + 1 for row, name in enumerate(names)},
        weights,
        transitions,
    )
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    encoded = [
        (size, list(cands), crf.feature_rows(cands.values()), gold)
        for size, cands, gold in valid_examples
    ]
    for _ in range(_NUM_EPOCHS):
        for size, segments, rows, gold in encoded:
            segment_grad, transition_grad = _compute_marginals(
                size, segments, weights[rows].sum(axis=1), transitions
            )
            path, position = [0], 0
            for start, end, kind in gold:
                segment_grad[segments.index((start, end)), kinds.index(kind)] -= 1
                path = [*path, *[0] * (start - position), kinds.index(kind) + 1]
                position = end
            path += [0] * (size - position)
            np.subtract.at(transition_grad, (path[:-1], path[1:]), 1)

            active_rows, inverse = np.unique(rows, return_inverse=True)
            weight_grad = np.zeros((len(active_rows), len(kinds)))
            np.add.at(
                weight_grad, inverse.reshape(rows.shape), segment_grad[:, None, :]
            )
            weight_grad_sq[active_rows] += weight_grad**2
            weights[active_rows] -= (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[active_rows])
            )
            transition_grad_sq += transition_grad**2
            transitions -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )
    return crf


def _compute_marginals(
    size: int,
    segments: Sequence[tuple[int, int]],
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-kind segment marginals and expected transition counts using the forward-backward algorithm."""
    exp_transitions, (starts, ends) = np.exp(transitions), np.array(segments).T
    potentials = np.zeros((size + 1, size + 1, len(exp_transitions)))
    potentials[starts, ends, 1:] = np.exp(scores)
    potentials[np.arange(size), np.arange(1, size + 1), 0] = 1
    forward, incoming, backward, outgoing = np.zeros(
        (4, size + 1, len(exp_transitions))
    )
    forward[0, 0], backward[size] = 1, 1
    for position in range(size):
        incoming[position] = forward[position] @ exp_transitions
        forward += incoming[position] * potentials[position]
    for position in reversed(range(size)):
        outgoing[position] = (potentials[position] * backward).sum(axis=0)
        backward[position] = exp_transitions @ outgoing[position]
    normalizer = forward[size].sum()
    segments = incoming[starts] * potentials[starts, ends] * backward[ends]
    return (
        segments[:, 1:] / normalizer,
        forward.T @ outgoing * exp_transitions / normalizer,
    )
