"""Detect candidate duplicates among 64-bit hashes using a seen-once and a seen-twice Bloom filter.

The filters are sized by the number of hashes and sharded, so no machine holds an entire filter. A hash is added to
the seen-twice filter if the seen-once filter already contains it.

All bits for a hash fall in one 64-bit word, and the word count is a power of two. A filter can therefore be stored as
a table of words and probed with a join. It can also be *folded*: ORing its halves gives a smaller filter for the same
hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.arrays import iter_sorted_groups

_HASHES_PER_WORD = 4
_WORDS_PER_SHARD = 1 << 10
# The 6-bit fields at these offsets in a hash select the bits to set in a word. The remaining high bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


class DuplicateBloomFilter(NamedTuple):
    """A seen-twice filter of `size` words, materialized as a (`word`, `bits`) table of its non-zero words."""

    size: int
    words: DataFrame

    def suspects(self, hashes: DataFrame) -> DataFrame:
        """Return the rows whose `hash` matches the filter: all duplicates, with a false positive rate below 1%."""
        probes = hashes.withColumns(_probe(self.size))
        return (
            probes.join(self.words, "word")
            .where("bits & mask = mask")
            .select(*hashes.columns)
        )

    def needed_size(self) -> int:
        """Return the smallest folded size, in words, that stays within the seen-once filter's target fill ratio."""
        n_set_bits = self.words.agg(F.sum(F.bit_count("bits"))).first()[0] or 0
        return min(self.size, _filter_size(n_set_bits // len(_BIT_SHIFTS)))

    def fold(self, n_words: int) -> np.ndarray:
        """Fold the filter into an array of `n_words` words for `might_contain`. `n_words` must divide `self.size`."""
        word_index = (F.col("word") % n_words).alias("word")
        nonzero_words = (
            self.words.groupBy(word_index).agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        folded = np.zeros(n_words, np.int64)
        folded[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return folded.view(np.uint64)


def build_duplicate_filter(hashes: DataFrame) -> DuplicateBloomFilter:
    """Build both filters from the `hash` column and return the seen-twice filter. The input is scanned twice."""
    n_words = _filter_size(hashes.count())
    probes = hashes.select(*frames.alias_columns(_probe(n_words)))
    probe_counts = probes.mapInArrow(
        _preaggregate_hashes, "word long, mask long, times long"
    )
    sharded = probe_counts.withColumn(
        "shard", F.expr(f"word DIV {_WORDS_PER_SHARD}")
    ).repartition("shard")
    words = sharded.sortWithinPartitions("shard").mapInArrow(
        _build_shard_filters, "word long, bits long"
    )
    return DuplicateBloomFilter(n_words, frames.save(words))


def might_contain(folded: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each unsigned hash for possible membership in a folded filter."""
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
    )
    return folded[(hashes >> _WORD_SHIFT) % len(folded)] & masks == masks


def _filter_size(n_hashes: int) -> int:
    return 1 << (n_hashes // _HASHES_PER_WORD).bit_length()


def _probe(n_words: int) -> dict[str, Column]:
    """Return the word index and bit mask expressions for `hash` in a filter of `n_words` words."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    return {
        "word": F.shiftrightunsigned("hash", _WORD_SHIFT) % n_words,
        "mask": F.expr(mask),
    }


def _preaggregate_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each hash once per batch, with its count, so that a hot key does not overload its shard."""
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(["word", "mask"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "times"}).to_batches()


def _build_shard_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build both filters for each shard and yield the non-zero words of the seen-twice filter."""
    for shard, shard_batches in iter_sorted_groups(batches, "shard"):
        seen_once, seen_twice = np.zeros((2, _WORDS_PER_SHARD), np.int64)
        for batch in shard_batches:
            words = batch["word"].to_numpy() % _WORDS_PER_SHARD
            masks = batch["mask"].to_numpy()
            is_duplicate = (batch["times"].to_numpy() > 1) | (
                seen_once[words] & masks == masks
            )
            # A batch is probed before it is inserted, so duplicates within the batch are found by sorting.
            order = np.lexsort((masks, words))
            is_duplicate[order[1:]] |= (np.diff(words[order]) == 0) & (
                np.diff(masks[order]) == 0
            )
            np.bitwise_or.at(seen_twice, words[is_duplicate], masks[is_duplicate])
            np.bitwise_or.at(seen_once, words, masks)
        nonzero_words = np.flatnonzero(seen_twice)
        yield pa.record_batch(
            {
                "word": nonzero_words + shard * _WORDS_PER_SHARD,
                "bits": seen_twice[nonzero_words],
            }
        )
