"""Edit similarity between word sequences, computed with banded alignment."""

from __future__ import annotations

import numpy as np

_INITIAL_BAND_WIDTH = 256
_MIN_COLUMNS = 1024


def max_edit_distance(max_length, threshold: float):
    """Return the largest edit distance that meets the similarity ``threshold``, given the longer sequence's length."""
    return np.floor((1 - threshold) * max_length + 1e-9).astype(np.int64)


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether ``1 - edit distance / max length`` is at least ``threshold``. The result is exact."""
    max_distance = int(max_edit_distance(max(len(left), len(right)), threshold))
    length_diff = abs(len(left) - len(right))
    if length_diff > max_distance:
        return False
    for _ in range(2):
        min_length = min(len(left), len(right))
        mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
        # Try a single diagonal first. If that fails, strip the common prefix and reverse to handle the suffix.
        if len(mismatches) + length_diff <= max_distance:
            return True
        left = left[mismatches[0] :][::-1]
        right = right[mismatches[0] :][::-1]
    lower_bound = _bag_distance(left, right)
    while lower_bound <= max_distance:
        band = min(max(4 * lower_bound, _INITIAL_BAND_WIDTH), max_distance)
        if banded_distance(left.tolist(), right.tolist(), band) <= max_distance:
            return True
        lower_bound = band + 1
    return False


def banded_distance(rows: list, columns: list, band: int) -> int:
    """Return the edit distance if it is at most ``band``, and an upper bound otherwise.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the distance matrix is stored as two bit
    vectors, ``vp`` and ``vn``, which mark its positive and negative vertical deltas. They cover only the
    rows near the diagonal. The sequence lengths must not differ by more than ``band``.
    """
    top = bottom = top_score = vp = vn = 0
    block_size = max(2 * band, _MIN_COLUMNS)
    for start in range(0, len(columns), block_size):
        new_top = max(start - band, 0)
        new_bottom = min(start + block_size + band, len(rows))
        vp |= ((1 << new_bottom - bottom) - 1) << bottom - top
        dropped_mask = (1 << new_top - top) - 1
        top_score += (vp & dropped_mask).bit_count() - (vn & dropped_mask).bit_count()
        vp = vp >> new_top - top
        vn = vn >> new_top - top
        top = new_top
        bottom = new_bottom

        match_masks = {}
        band_mask = (1 << bottom - top) - 1
        for index, word in enumerate(rows[top:bottom]):
            match_masks[word] = match_masks.get(word, 0) | 1 << index
        for word in columns[start : start + block_size]:
            eq = match_masks.get(word, 0)
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | (d0 | hp) ^ band_mask) & band_mask
            vn = hp & d0 & band_mask
    return (
        top_score + len(columns) + vp.bit_count() - vn.bit_count() + len(rows) - bottom
    )


def _bag_distance(left: np.ndarray, right: np.ndarray) -> int:
    """Return a lower bound on the edit distance: the number of unmatched words when order is ignored."""
    words, codes = np.unique(np.concatenate((left, right)), return_inverse=True)
    counts = [
        np.bincount(part, minlength=len(words))
        for part in (codes[: len(left)], codes[len(left) :])
    ]
    return max(len(left), len(right)) - int(np.minimum(*counts).sum())
