"""Sample the suffixes that a sparse suffix array needs in order to find every long match.

A *window* is a substring of the minimum match length, and a suffix's *head* is its leading bytes. A window's
*anchor* is its minimizer: the suffix within it whose head has the smallest hash (winnowing; Schleimer et al., 2003).
Identical windows have anchors with identical heads, and adjacent windows usually share an anchor, so only about one
suffix in sixteen is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickmill.llm.arrays import SLICE_BYTES, get_string_buffers, find_runs, mix64

MAX_WINDOWS_PER_ANCHOR = 31

_CACHE_BYTES = 1 << 15


class Anchors(NamedTuple):
    """Anchors in `data`, each with the consecutive windows that selected it. `offsets` marks where each text starts."""

    data: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    first_windows: np.ndarray
    n_windows: np.ndarray


class AnchorSampler(NamedTuple):
    """Selects anchors for a given window size in bytes."""

    window: int

    @property
    def choices(self) -> int:
        """The number of candidate heads per window, which is also the maximum number of windows per anchor."""
        return min(3 * self.window // 5 + 1, MAX_WINDOWS_PER_ANCHOR)

    @property
    def head(self) -> int:
        """The head length in bytes."""
        return self.window - self.choices + 1

    def anchors(self, texts: pa.Array) -> Iterator[Anchors]:
        """Yield the anchors of all windows contained in a single text, one bounded byte range at a time."""
        data, offsets = get_string_buffers(texts)
        end = len(data) - self.window + 1
        for start in range(0, end, SLICE_BYTES):
            chunk_starts = range(start, min(start + SLICE_BYTES, end), _CACHE_BYTES)
            chunk_anchors = [
                self._choose(data, offsets, pos, min(pos + _CACHE_BYTES, end))
                for pos in chunk_starts
            ]
            anchors = Anchors(data, offsets, *map(np.concatenate, zip(*chunk_anchors)))
            if len(anchors.rows):
                yield anchors

    def _choose(
        self, data: np.ndarray, offsets: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, ...]:
        n_heads = end - start + self.choices - 1
        four_grams = (
            sliding_byte_windows(data[start:], 4)[: n_heads + self.head - 4]
            .view(np.uint32)
            .copy()
        )
        hashes = np.zeros(n_heads, np.uint32)
        for shift in [*range(0, self.head - 4, 4), self.head - 4]:
            hashes += four_grams[shift : shift + n_heads]
            hashes *= np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15

        # Pack the position into the low bits so the sliding minimum breaks hash ties by leftmost position.
        minima = (hashes.astype(np.int64) << 24) | np.arange(n_heads)
        span = 1
        while shift := min(span, self.choices - span):
            minima = np.minimum(minima[:-shift], minima[shift:])
            span = span + shift
        run_starts, run_lengths = find_runs(minima)
        positions = start + (minima[run_starts] & (1 << 24) - 1)

        rows = np.searchsorted(offsets, positions, "right") - 1
        run_ends = np.minimum(
            start + run_starts + run_lengths, offsets[rows + 1] - self.window + 1
        )
        run_starts = np.maximum(start + run_starts, offsets[rows])
        return tuple(
            column[run_ends > run_starts]
            for column in (rows, positions, run_starts, run_ends - run_starts)
        )


def sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the `width`-byte window at each position, as strings that sort bytewise."""
    return np.ndarray(max(len(data) - width + 1, 0), f"S{width}", data, strides=(1,))


def partition_hash(strings: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each string for shard assignment. Strings must be at least four bytes long."""
    byte_matrix = strings.view(np.uint8).reshape(-1, strings.itemsize)
    hashes = np.zeros(len(strings), np.uint64)
    for offset in [*range(0, strings.itemsize - 4, 4), strings.itemsize - 4]:
        hashes = mix64(
            hashes + byte_matrix[:, offset : offset + 4].view(np.uint32)[:, 0]
        )
    return (hashes >> 32).astype(np.uint32)
