"""Bit-sliced Hamming search, which compares a fingerprint with 64 others per machine word.

Fingerprints are transposed into bit planes: word ``planes[b, block]`` holds bit ``b`` of the 64
fingerprints in that block, one per lane. Distance counters use the same layout, one word per bit.
"""

import numpy as np

from airside.llm.batches import iter_bounded_slices, expand_counts

LANES = 64
PLANES_PER_CHECK = 8

# Number of (fingerprint, block) pairs compared per batch.
COMPARISON_BATCH_SIZE = 2**14

_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)


def link_within_radius(
    fingerprints: np.ndarray, start: np.ndarray, stop: np.ndarray, radius: int
) -> np.ndarray:
    """Find connected components, comparing fingerprint ``i`` with those in ``start[i]:stop[i]``.

    Fingerprints within Hamming distance ``radius`` are linked. Returns the smallest index in each
    fingerprint's component. Edges are merged incrementally, which avoids materializing all the
    pairs of a dense cluster.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    n_blocks = np.where(start < stop, (stop - 1) // LANES - start // LANES + 1, 0)
    for batch in iter_bounded_slices(n_blocks, COMPARISON_BATCH_SIZE):
        queries, block_offsets = expand_counts(n_blocks[batch])
        queries += batch.start
        blocks = start[queries] // LANES + block_offsets
        low, high = (
            np.clip(bound[queries] - blocks * LANES, 0, LANES)
            for bound in (start, stop)
        )
        masks = _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]
        matched, masks = find_lanes_within_radius(
            planes, fingerprints[queries], blocks, masks, radius
        )
        hits, lanes = np.nonzero(_unpack_bits(masks))
        roots = _merged(
            roots, queries[matched][hits], blocks[matched][hits] * LANES + lanes
        )
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned 64-bit fingerprints into bit planes."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the comparisons with a match within ``radius``.

    Only lanes set in ``masks`` are considered. Counters are initialized to overflow at a distance
    of ``radius + 1``. A lane is cleared on overflow, and a block is pruned once no lanes remain.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counter_bits = [masks * (initial_count >> i & 1) for i in range(width)]
    indices = np.arange(len(queries))
    for bit in range(0, len(planes), 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ -(queries >> b & 1) for b in (bit, bit + 1)
        )
        # Use a carry-save adder to add two difference planes to the lowest counter bit at once.
        half_sum = diff_a ^ diff_b
        counter_bits[0], carry = counter_bits[0] ^ half_sum, (diff_a & diff_b) | (
            counter_bits[0] & half_sum
        )
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        masks = masks & ~carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            active = np.flatnonzero(masks)
            indices, queries, blocks, masks, *counter_bits = (
                values[active]
                for values in (indices, queries, blocks, masks, *counter_bits)
            )
    return indices, masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges, attaching larger roots to smaller ones."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
