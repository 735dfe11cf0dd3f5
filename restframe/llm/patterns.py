"""Sequence packing plans built from a length histogram with non-negative least squares (Krell et al., 2021).

The cost depends on the sequence capacity, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Above this capacity there are too many three-chunk patterns, so patterns are limited to two chunks.
_MAX_TRIPLE_PACKING_CAPACITY = 4096
_WORKING_SETS = 40
_STEPS_PER_SET = 150


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``contents`` given as (chunk length, multiplicity) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Bin-pack ``histogram[n]`` chunks of each length n into sequences of capacity ``len(histogram) - 1``.

    Repeat counts for all exact-fit patterns of up to three chunks are fitted to the histogram. The counts
    are rounded down or to the nearest integer, whichever yields fewer sequences, and the remaining chunks
    are packed with best-fit decreasing.
    """
    patterns = enumerate_exact_fit_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    plans = [
        _finalize_plan(patterns, round_fn(repeats), histogram)
        for round_fn in (np.floor, np.rint)
    ]
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def enumerate_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return the patterns that fill a sequence exactly, as zero-padded columns of three descending lengths."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    patterns = []
    for third in np.flatnonzero(
        is_present[
            : capacity // 3 + 1 if capacity <= _MAX_TRIPLE_PACKING_CAPACITY else 1
        ]
    ):
        second = np.arange(third, (capacity - third) // 2 + 1)
        second = second[is_present[second] & is_present[capacity - third - second]]
        patterns.append(
            [capacity - third - second, second, np.full(len(second), third)]
        )
    return np.hstack(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to ``histogram`` with non-negative least squares.

    A dense solution would round to zero, so a working set keeps it sparse. The set contains the active
    patterns and, for each length, the pattern that would reduce the error most.
    """
    repeats = np.zeros(patterns.shape[1])
    for _ in range(_WORKING_SETS):
        active = np.flatnonzero(repeats)
        gains = _compute_residual(patterns[:, active], repeats[active], histogram)[
            patterns
        ].sum(axis=0)
        if not (gains > 1e-2).any():
            break
        max_gains = np.zeros(len(histogram))
        np.maximum.at(max_gains, patterns[0], gains)
        candidates = np.flatnonzero(gains == max_gains[patterns[0]])
        candidates = candidates[
            np.unique(patterns[0, candidates], return_index=True)[1]
        ]
        working_set = np.union1d(active, candidates)
        repeats[working_set] = _projected_gradient_descent(
            patterns[:, working_set], repeats[working_set], histogram
        )
    return repeats


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.tile(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with per-pattern step sizes chosen to avoid overshooting."""
    length_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_sizes = 1 / length_counts[patterns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_STEPS_PER_SET):
        gains = _compute_residual(patterns, lookahead, histogram)[patterns].sum(axis=0)
        previous = repeats
        repeats = np.maximum(lookahead + step_sizes * gains, 0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def _finalize_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[PackingPattern]:
    """Cap each pattern's repeat count by the available chunks, then pack the rest with best-fit decreasing."""
    remaining, plan = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        contents = tuple(Counter(filter(None, patterns[:, index].tolist())).items())
        if count := min(
            int(repeats[index]),
            *(remaining[length] // multiplicity for length, multiplicity in contents),
        ):
            plan.append(PackingPattern(contents, count))
            for length, multiplicity in contents:
                remaining[length] -= count * multiplicity
    return plan + best_fit_decreasing(remaining)


def best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Pack chunks, longest first, into the tightest-fitting sequence. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    bins = [(capacity, PackingPattern((), sum(histogram)))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, (contents, repeats) = bins.pop(bisect_left(bins, (length,)))
            multiplicity = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // multiplicity)
            remaining -= num_filled * multiplicity
            insort(
                bins,
                (
                    free_space - multiplicity * length,
                    PackingPattern((*contents, (length, multiplicity)), num_filled),
                ),
            )
            if num_filled < repeats:
                insort(
                    bins, (free_space, PackingPattern(contents, repeats - num_filled))
                )
    return [pattern for _, pattern in bins if pattern.contents]
