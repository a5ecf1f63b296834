"""Compact encoding of all suffixes of a text, each truncated to a fixed-length window.

A window's anchor is its 16-byte substring with the smallest hash (a minimizer; Roberts et al.,
2004), so equal windows have equal anchors. Adjacent windows usually share an anchor and are stored
as one run: a row of bytes centred on the anchor, in which the windows start at offsets ``first``
to ``last``. This takes under 4 bytes per suffix, compared with 50 for storing each window.
"""

from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from airside.llm.batches import expand_counts, find_run_starts, splitmix64
from airside.llm.suffix_sort import WORD_BYTES, SortedStrings

ANCHOR_BYTES = 2 * WORD_BYTES

# ``position`` is the row's start offset in its text. In periodic text, duplicates of a run follow
# it for ``echo`` more bytes. ``settled`` flags a run that is already marked for removal.
HEADER_DTYPE = np.dtype(
    [
        ("rank", "<i8"),
        ("variant", "<i8"),
        ("position", "<i4"),
        ("echo", "<i4"),
        ("first", "<i2"),
        ("last", "<i2"),
        ("settled", "?"),
    ]
)


class TextSegment(NamedTuple):
    """A slice, at least one window long, of the text identified by ``rank`` and ``variant``."""

    rank: int
    variant: int
    position: int
    content: bytes


class RunLayout:
    """Builds, splits, serializes and compares runs of windows of a given ``length``."""

    def __init__(self, length: int):
        if not ANCHOR_BYTES <= length <= 1024:
            raise ValueError(f"a repeat must be from {ANCHOR_BYTES} to 1024 bytes long")
        self.length = length
        self.context = length - ANCHOR_BYTES
        self.width = length + self.context
        self.dtype = np.dtype([*HEADER_DTYPE.descr, ("row", "u1", self.width)])

    def runs_of(self, segments: list[TextSegment]) -> np.ndarray:
        """Build runs that cover every window of the segments exactly once."""
        ranks, variants, positions, contents = zip(*segments)
        sizes = np.fromiter(map(len, contents), np.int64)
        starts = np.cumsum(sizes) - sizes
        ends = starts + sizes - self.length + 1
        padded = b"".join([bytes(self.context), *contents, bytes(self.length)])
        anchors = self._anchor_positions(padded[self.context :])

        is_boundary = np.append(True, anchors[1:] != anchors[:-1])
        is_boundary[starts] = is_boundary[ends] = True
        bounds = np.flatnonzero(is_boundary)
        segment_ids = np.searchsorted(starts, bounds, "right") - 1
        valid = np.flatnonzero(bounds < ends[segment_ids])
        segment_ids = segment_ids[valid]
        anchors = anchors[bounds[valid]]

        runs = np.zeros(len(valid), self.dtype)
        origins = anchors - self.context
        runs["rank"], runs["variant"] = (
            np.array(ranks)[segment_ids],
            np.array(variants)[segment_ids],
        )
        runs["position"] = origins + (np.array(positions) - starts)[segment_ids]
        runs["first"], runs["last"] = (
            bounds[valid] - origins,
            bounds[valid + 1] - 1 - origins,
        )
        rows = sliding_window_view(np.frombuffer(padded, np.uint8), self.width)[anchors]
        runs["row"] = rows * self._used(runs)
        return _collapse_adjacent_duplicates(runs, segment_ids)

    def singles(self, runs: np.ndarray) -> np.ndarray:
        """Explode runs into one run per window."""
        run_indices, offsets = expand_counts(runs["last"] - runs["first"] + 1)
        exploded = runs.take(run_indices)
        exploded["first"] = exploded["last"] = exploded["first"] + offsets
        return exploded

    def anchors(self, runs: np.ndarray) -> np.ndarray:
        """Return each run's anchor, the sort key prefix shared by all its windows."""
        return _to_byte_strings(runs["row"][:, self.context : self.length])

    def sort_keys(self, runs: np.ndarray) -> np.ndarray:
        """Return the full sort key (anchor, window, text rank) of each single-window run."""
        windows = sliding_window_view(runs["row"], self.length, axis=1)
        ranks = (runs["rank"].astype(np.uint64) ^ 2**63).astype(">u8")
        key_parts = [
            runs["row"][:, self.context : self.length],
            windows[np.arange(len(runs)), runs["first"]],
            ranks.view(np.uint8).reshape(-1, WORD_BYTES),
        ]
        return _to_byte_strings(np.hstack(key_parts))

    def shares(self, runs: np.ndarray, n_buckets: int) -> np.ndarray:
        """Assign each run to one of ``n_buckets`` buckets by hashing its anchor."""
        words = self.anchors(runs).view("<u8")
        return (splitmix64(splitmix64(words[::2]) + words[1::2]) % n_buckets).astype(
            np.int64
        )

    def copies_of_earlier(self, runs: np.ndarray) -> np.ndarray:
        """Return the indices of runs that exactly duplicate a run from an earlier text."""
        byte_pairs = np.ascontiguousarray(runs["row"]).view("<u2")
        multipliers = splitmix64(np.arange(1, byte_pairs.shape[1] + 1, dtype=np.uint64))
        hashes = np.einsum("ij,j->i", byte_pairs, multipliers)
        earliest = _argmin_rank_by_class(hashes, runs["rank"])
        candidates = np.flatnonzero(runs["rank"] > runs["rank"][earliest])
        return _find_equal_runs(runs, candidates, earliest[candidates])

    def repeated(self, runs: np.ndarray) -> np.ndarray:
        """Trim runs to their first and last window that also occurs in an earlier text.

        Sorts both the suffixes starting at the anchors and the text read backwards from them. Two
        windows are equal if their common prefix is long enough in both directions. Runs with no
        duplicate window are dropped.
        """
        forward = SortedStrings.of(runs["row"][:, self.context :])
        matching = np.flatnonzero(forward.longest_match() >= ANCHOR_BYTES)
        matching = matching[np.argsort(forward.ranks[matching])]
        forward = SortedStrings(
            np.arange(len(matching)), forward.shared[forward.ranks[matching]]
        )
        runs = runs.take(matching)
        backward = SortedStrings.of(runs["row"][:, self.length - 1 :: -1])

        min_offsets = np.maximum(runs["first"], self.length - backward.longest_match())
        max_offsets = np.minimum(runs["last"], forward.longest_match() - ANCHOR_BYTES)
        ranks = runs["rank"].copy()
        first = np.full(len(runs), self.width)
        last = np.full(len(runs), -1)
        for offset in range(self.context + 1):
            active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            fwd_ids = forward.prefix_classes(active, ANCHOR_BYTES + offset)
            bwd_ids = backward.prefix_classes(active, self.length - offset)
            earliest = active[
                _argmin_rank_by_class(fwd_ids << 32 | bwd_ids, ranks[active])
            ]
            duplicates = active[ranks[active] > ranks[earliest]]
            first[duplicates], last[duplicates] = (
                np.minimum(first[duplicates], offset),
                offset,
            )
        runs["first"], runs["last"] = first, last
        return runs[last >= 0]

    def pack(self, runs: np.ndarray) -> bytes:
        """Serialize runs to a compressed block: run count, byte-transposed headers, used bytes."""
        headers = runs.view(np.uint8).reshape(-1, self.dtype.itemsize)[
            :, : HEADER_DTYPE.itemsize
        ]
        metadata = len(runs).to_bytes(4) + headers.T.tobytes()
        payload = runs["row"][self._used(runs)].tobytes()
        compressor = zstandard.ZstdCompressor().compressobj(
            size=len(metadata) + len(payload)
        )
        # Flush between the metadata and the payload so each gets its own entropy coding.
        compressed = compressor.compress(metadata) + compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
        return compressed + compressor.compress(payload) + compressor.flush()

    def unpack(self, blocks: list[bytes]) -> np.ndarray:
        """Deserialize compressed blocks into a single array of runs."""
        headers = [np.zeros((HEADER_DTYPE.itemsize, 0), np.uint8)]
        payloads = []
        for block in map(zstandard.decompress, blocks):
            header_end = 4 + int.from_bytes(block[:4]) * HEADER_DTYPE.itemsize
            headers.append(
                np.frombuffer(block[4:header_end], np.uint8).reshape(
                    HEADER_DTYPE.itemsize, -1
                )
            )
            payloads.append(block[header_end:])
        headers = np.hstack(headers).T
        runs = np.zeros(len(headers), self.dtype)
        runs.view(np.uint8).reshape(-1, self.dtype.itemsize)[
            :, : HEADER_DTYPE.itemsize
        ] = headers
        runs["row"][self._used(runs)] = np.frombuffer(b"".join(payloads), np.uint8)
        return runs

    def _used(self, runs: np.ndarray) -> np.ndarray:
        """Return a mask of the row bytes covered by each run's windows; all false if settled."""
        columns = np.arange(self.width, dtype=np.int16)
        stop = (runs["last"] + self.length) * ~runs["settled"]
        return (columns >= runs["first"][:, None]) & (columns < stop[:, None])

    def _anchor_positions(self, content: bytes) -> np.ndarray:
        """Return the start position of each window's anchor, choosing the leftmost on ties."""
        words = np.ndarray(
            len(content) - WORD_BYTES + 1, "<u8", content, strides=1
        ).copy()
        hashes = (
            words[:-WORD_BYTES] * 0x9E3779B97F4A7C15
            + words[WORD_BYTES:] * 0xC2B2AE3D27D4EB4F
        )
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, self.context + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (minima & 0xFFFFFFFF).view(np.int64)


def _to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _find_equal_runs(
    runs: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the ``left`` indices whose run has the same windows as the paired ``right`` run."""
    first = runs["first"]
    last = runs["last"]
    row = runs["row"]
    same_bounds = (first[left] == first[right]) & (last[left] == last[right])
    return left[same_bounds][
        (row[left[same_bounds]] == row[right[same_bounds]]).all(axis=1)
    ]


def _collapse_adjacent_duplicates(
    runs: np.ndarray, segment_ids: np.ndarray
) -> np.ndarray:
    """Merge consecutive duplicate runs within a segment into their first occurrence.

    They are less than a window apart, so any windows removed from them form a single span.
    """
    candidates = np.flatnonzero(segment_ids[1:] == segment_ids[:-1]) + 1
    starts = np.delete(
        np.arange(len(runs)), _find_equal_runs(runs, candidates, candidates - 1)
    )
    ends = np.append(starts[1:], len(runs)) - 1
    runs["echo"][starts] = runs["position"][ends] - runs["position"][starts]
    return runs.take(starts)


def _argmin_rank_by_class(classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each item, return the index of an item with the minimum rank in its class."""
    order = np.argsort(classes)
    starts = find_run_starts(classes[order])
    sorted_ranks = ranks[order]
    sizes = np.diff(starts, append=len(order))
    is_min = sorted_ranks == np.repeat(np.minimum.reduceat(sorted_ranks, starts), sizes)
    min_indices = np.empty_like(order)
    min_indices[order] = np.repeat(np.maximum.reduceat(order * is_min, starts), sizes)
    return min_indices
