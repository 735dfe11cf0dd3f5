"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from restframe.llm.texts import (
    HASH_BASE,
    Words,
    sizes_to_bounds,
    is_duplicated,
    bounds_to_group_ids,
    concat_ranges,
    mix_hashes,
)

_POSITION_BITS = np.uint64(32)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``sketches`` sketches, each from the ``picks`` lowest-hashing k-mers (k = ``words``) in text order.

    Two texts whose k-mers have weighted Jaccard similarity J and appear in the same order share a sketch with
    probability about 1 - (1 - J ** picks) ** sketches. With the defaults, this is nearly 1 for J >= 0.5.

    The defaults are tuned for an edit similarity of 0.8. For a long text, that gives J = 0.34 with random edits
    and J = 0.25 with an edit at every fifth word, for collision probabilities of 0.999 and 0.98. With five-word
    k-mers, the texts in the second case would have no k-mers in common.
    """

    words: int = 3
    picks: int = 2
    sketches: int = 64

    def sketch(self, words: Words) -> np.ndarray:
        """Return a row of 64-bit sketches per text. A text shorter than k words is treated as a single k-mer."""
        k_mer_counts = np.maximum(words.counts - self.words + 1, 1)
        bounds = sizes_to_bounds(k_mer_counts)
        k_mers = hash_with_occurrence_index(self._k_mers(words, k_mer_counts), bounds)
        # Pack a k-mer's rank into the high 32 bits and its position into the low 32, so one minimum yields both.
        high_bits = k_mers >> _POSITION_BITS << _POSITION_BITS
        positions = np.arange(len(k_mers), dtype=np.uint64)
        seeds = mix_hashes(np.arange(1, self.sketches + 1, dtype=np.uint64) * HASH_BASE)
        sketches = np.tile(seeds, (len(k_mer_counts), 1))
        for sketch_index, seed in enumerate(seeds):
            keys = high_bits ^ (seed << _POSITION_BITS)
            keys *= seed >> _POSITION_BITS | np.uint64(1)
            keys |= positions
            min_positions = np.empty((self.picks, len(k_mer_counts)), np.int64)
            for selected in min_positions:
                selected[:] = np.minimum.reduceat(keys, bounds[:-1]) & _POSITION_MASK
                keys[selected] |= ~_POSITION_MASK
            for selected in np.sort(min_positions, axis=0):
                sketches[:, sketch_index] = mix_hashes(
                    sketches[:, sketch_index] + k_mers[selected]
                )
        return sketches.view(np.int64)

    def _k_mers(self, words: Words, k_mer_counts: np.ndarray) -> np.ndarray:
        starts = sizes_to_bounds(k_mer_counts + self.words - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
        hashes = np.zeros(len(padded) - self.words + 1, np.uint64)
        for offset in range(self.words):
            hashes *= HASH_BASE
            hashes += padded[offset : offset + len(hashes)]
        return hashes[concat_ranges(starts[:-1], k_mer_counts)]


def hash_with_occurrence_index(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each element with its occurrence index, the number of equal elements before it in its group."""
    group_hashes = (
        hashes
        + mix_hashes(np.arange(len(bounds), dtype=np.uint64))[
            bounds_to_group_ids(bounds)
        ]
    )
    duplicates = np.flatnonzero(is_duplicated(group_hashes))
    duplicates = duplicates[np.argsort(group_hashes[duplicates], kind="stable")]
    occurrence_index = np.zeros(len(hashes), np.uint64)
    occurrence_index[duplicates] = np.arange(len(duplicates)) - np.searchsorted(
        group_hashes[duplicates], group_hashes[duplicates]
    )
    return mix_hashes(hashes + occurrence_index * HASH_BASE)
