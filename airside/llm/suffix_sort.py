"""Sort fixed-length byte strings with multikey quicksort and find their longest common prefixes."""

from typing import NamedTuple

import numpy as np

from airside.llm.batches import expand_counts

WORD_BYTES = 8


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each group is partitioned three ways on an eight-byte key, and only the partition equal to the
    pivot advances to the next key. All active groups are partitioned in one vectorized pass.
    """
    padded = np.pad(strings, ((0, 0), (0, -strings.shape[1] % WORD_BYTES)))
    words = padded.view(">u8").astype(np.uint64).ravel()
    width = padded.shape[1] // WORD_BYTES
    rng = np.random.default_rng(0)

    order = np.empty(len(strings), np.int64)
    indices = np.arange(len(strings))
    sizes, starts, depths = np.array([[len(strings)], [0], [0]])
    while len(indices):
        keys = words.take(indices * width + np.repeat(depths, sizes))
        group_offsets = np.cumsum(sizes) - sizes
        pivots = np.repeat(keys[group_offsets + rng.integers(sizes)], sizes)
        sides = (keys >= pivots).view(np.uint8) + (keys > pivots)
        partition_ids = sides * np.int64(len(sizes)) + np.repeat(
            np.arange(len(sizes)), sizes
        )
        indices = indices[np.argsort(sides, kind="stable")]

        sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(3, -1)
        starts = (starts + np.cumsum(sizes, axis=0) - sizes).ravel()
        sizes = sizes.ravel()
        depths = np.concatenate([depths, depths + 1, depths])
        is_active = (sizes > 1) & (depths < width)
        is_pending = np.repeat(is_active, sizes)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        group_ids, offsets = expand_counts(sizes[finished])
        order[starts[finished][group_ids] + offsets] = indices[~is_pending]
        indices = indices[is_pending]
        sizes = sizes[is_active]
        starts = starts[is_active]
        depths = depths[is_active]
    return order


class SortedStrings(NamedTuple):
    """Each string's sort rank, and the longest common prefix (LCP) array indexed by rank."""

    ranks: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> "SortedStrings":
        """Sort the rows of a byte matrix."""
        order = multikey_quicksort(strings)
        ranks = np.empty_like(order)
        sorted_strings = strings[order]
        ranks[order] = np.arange(len(order))
        mismatches = np.ones((len(order), strings.shape[1] + 1), bool)
        np.not_equal(sorted_strings[1:], sorted_strings[:-1], out=mismatches[1:, :-1])
        return cls(ranks, mismatches.argmax(axis=1))

    def longest_match(self) -> np.ndarray:
        """Return the length of the longest prefix each string shares with any other."""
        return np.maximum(self.shared, np.roll(self.shared, -1))[self.ranks]

    def prefix_classes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Return class IDs that group the selected strings by their first ``length`` bytes."""
        return np.cumsum(self.shared < length)[self.ranks[indices]]
