"""Shingling, MinHash signatures, and collision counting within a block of documents."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums, mix64
from clickmill.llm.words import split_words, window_hashes

NUM_PERMUTATIONS = 64

_CACHED_VALUES = 1 << 16


class SimilarityConfig(NamedTuple):
    """Settings for matching texts whose `width`-word shingle sets have a Jaccard similarity of at least `percent`%.

    The false negative probability is below `miss_chance` at that threshold, and much lower for more similar pairs.
    """

    width: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """The number of signature collisions required for a match, keeping false negatives within `miss_chance`."""
        p, cdf = self.percent / 100, 0.0
        for count in range(NUM_PERMUTATIONS):
            cdf += (
                math.comb(NUM_PERMUTATIONS, count)
                * p**count
                * (1 - p) ** (NUM_PERMUTATIONS - count)
            )
            if cdf > self.miss_chance:
                return count
        return NUM_PERMUTATIONS


class Shingles(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray


def compute_shingles(texts: pa.Array, width: int) -> Shingles:
    """Compute word shingles after lowercasing A-Z. A text shorter than `width` words forms a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes, is_shingle = window_hashes(words, width)
    is_shingle[words.offsets[:-1][words.counts > 0]] = True
    hashes = hashes[is_shingle]
    text_indices = words.owners[is_shingle]
    for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_indices)) + 1):
        text_hashes.sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return Shingles(
        hashes[is_distinct],
        sizes_to_offsets(np.bincount(text_indices[is_distinct], minlength=len(texts))),
    )


def compute_signatures(shingles: Shingles) -> np.ndarray:
    """Return one signature row per text. Each term is a minimum hash with its permutation index in the low bits."""
    multipliers = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) << 32) | 1
    minima = np.zeros((len(shingles.offsets) - 1, NUM_PERMUTATIONS), np.uint64)
    nonempty = np.flatnonzero(np.diff(shingles.offsets))
    step = _CACHED_VALUES // (len(shingles.hashes) + 1) + 1
    for start in range(0, NUM_PERMUTATIONS, step):
        permuted = multipliers[start : start + step, None] * shingles.hashes
        minima[nonempty, start : start + step] = np.minimum.reduceat(
            permuted, shingles.offsets[nonempty], axis=1
        ).T
    return (minima * NUM_PERMUTATIONS).view(np.int64) + np.arange(NUM_PERMUTATIONS)


class InvertedIndexBlock:
    """An inverted index over a bounded block of documents, mapping each term to a sorted posting list of rows."""

    def __init__(
        self, texts: pa.Array, similarity: SimilarityConfig, min_collisions: int
    ):
        self._percent = similarity.percent
        self._min_collisions = min_collisions
        self._size = len(texts)
        self._shingles = compute_shingles(texts, similarity.width)
        _, terms, self._lengths = np.unique(
            compute_signatures(self._shingles), return_inverse=True, return_counts=True
        )
        self._starts = sizes_to_offsets(self._lengths)
        self._postings = np.sort(
            terms * self._size + np.arange(self._size)[:, None], axis=None
        )
        self._terms = np.take_along_axis(
            terms, np.argsort(self._lengths[terms], axis=1), axis=1
        )

    def join(self, labels: np.ndarray, split: int = 0) -> np.ndarray:
        """Cluster rows connected by similarity or equal labels, and return each row's smallest cluster label.

        If `split` is set, only rows before it are compared with rows at or after it. Rows that are already
        connected are never compared, so a cluster of near-duplicates costs about one comparison per row.
        """
        labels = labels.copy()
        for row in range(split or self._size - 1):
            for candidates, collisions in self._merge_prefix(
                row, labels, max(split, row + 1)
            ):
                matches = self._skip_merge(row, candidates, collisions)
                if len(matches) and len(
                    verified := matches[self._confirm(row, matches)]
                ):
                    merged_labels = np.append(labels[verified], labels[row])
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels

    def _merge_prefix(
        self, row: int, labels: np.ndarray, start_row: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply prefix filtering: merge the row's shortest posting lists, since any match must be in at least one.

        Yields candidate rows from `start_row` onward with their partial collision counts, highest count first and
        in growing batches. Candidates that have since been assigned this row's label are skipped.
        """
        prefix = self._terms[row, : NUM_PERMUTATIONS - self._min_collisions + 1]
        posting_rows = (
            self._postings[concat_ranges(self._starts[prefix], self._lengths[prefix])]
            % self._size
        )
        collisions = np.bincount(posting_rows, minlength=self._size)
        pending = start_row + np.flatnonzero(collisions[start_row:])
        pending = pending[np.argsort(-collisions[pending], kind="stable")]
        batch_size = 8
        while len(pending := pending[labels[pending] != labels[row]]):
            yield pending[:batch_size], collisions[pending[:batch_size]]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size

    def _skip_merge(
        self, row: int, candidates: np.ndarray, collisions: np.ndarray
    ) -> np.ndarray:
        """Return candidates that meet the collision threshold. Long posting lists are binary-searched, not scanned."""
        probes = (
            self._terms[row, NUM_PERMUTATIONS - self._min_collisions + 1 :, None]
            * self._size
            + candidates
        )
        is_present = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        return candidates[collisions + is_present.sum(axis=0) >= self._min_collisions]

    def _confirm(self, row: int, matches: np.ndarray) -> np.ndarray:
        """Check whether each match meets the Jaccard similarity threshold on the full shingle sets."""
        hashes, offsets = self._shingles
        ref = hashes[offsets[row] : offsets[row + 1]]
        sizes = offsets[matches + 1] - offsets[matches]
        probes = hashes[concat_ranges(offsets[matches], sizes)]
        overlap = segment_sums(
            ref.take(np.searchsorted(ref, probes), mode="clip") == probes,
            sizes_to_offsets(sizes),
        )
        return 100 * overlap >= self._percent * (len(ref) + sizes - overlap)
