"""A log-structured index of sparse suffix arrays that incrementally finds suffixes with a common prefix.

Each new batch of documents gets a suffix array of its anchors, sorted by head (the fixed-length prefix). That array
is merge-scanned against every existing level and then becomes a new level. Levels with equal batch counts are merged,
so n batches produce at most log n levels, and a suffix is rewritten at most log n times (Bentley and Saxe, 1980).

A level is a table of pages, hash-partitioned into shards by head so that equal heads go to the same task. Entries
store their heads inline, so scans never read the text. Each level keeps one entry per head with an occurrence count;
the other occurrences have already been reported. A passage found in every document therefore causes no skew.
Only the new batch's suffixes are shuffled: levels are stored by shard, and each task reads its own shards directly.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickmill.llm import frames
from clickmill.llm.anchors import AnchorSampler, partition_hash, sliding_byte_windows
from clickmill.llm.arrays import find_runs
from clickmill.llm.pages import (
    PAGES,
    RoutedRecords,
    StoredPages,
    from_pages,
    map_shards,
    build_pages,
    save_by_shard,
    to_pages,
)

SUFFIXES_PER_SHARD = 1 << 20

_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "page": pa.binary(),
        "doc_id": pa.int64(),
        "place": pa.int32(),
        "hot": pa.int64(),
    }
)
_SCAN_RESULT_DDL = f"{PAGES}, doc_id long, place int, hot long"


class Level(NamedTuple):
    """A stored suffix array covering one or more batches."""

    batches: int
    pages: StoredPages


class SuffixIndex:
    """An index sized for about `expected_bytes` of text. Heads with at least `hot_count` occurrences are hot keys."""

    def __init__(
        self,
        spark: SparkSession,
        sampling: AnchorSampler,
        expected_bytes: int,
        hot_count: int,
    ):
        expected_suffixes = 2 * expected_bytes / (sampling.choices + 1)
        self.shards = max(
            math.ceil(expected_suffixes / SUFFIXES_PER_SHARD),
            spark.sparkContext.defaultParallelism,
        )
        self.levels: list[Level] = []
        self._spark = spark
        self._sampling = sampling
        self._hot_count = hot_count
        self._entry = np.dtype(
            [
                ("head", f"S{sampling.head}"),
                ("doc_id", "i8"),
                ("place", "i4"),
                ("count", "i4"),
            ]
        )
        self._findings: list[DataFrame] = []

    def add(self, batch: DataFrame, is_last: bool = False) -> None:
        """Index a batch of non-null `doc_id` and binary `text`, and record its matches against all data so far.

        The last batch's suffix array is not stored, because no later batch will be scanned against it.
        """
        self.compact()
        sort = functools.partial(_sort_suffixes, self._sampling, self._entry)
        new_pages = build_pages(batch, sort, self._entry, self.shards)
        levels = [level.pages for level in self.levels]
        scan = functools.partial(
            _merge_scan, self._entry, levels, self._hot_count, is_last
        )
        scan_results, suffix_array = save_by_shard(
            map_shards(new_pages, self.shards, scan, _SCAN_RESULT_DDL)
        )
        self._findings.append(
            scan_results.where("shard IS NULL").select("doc_id", "place", "hot")
        )
        if not is_last:
            self.levels.append(Level(1, suffix_array))

    def compact(self) -> None:
        """Merge levels with equal batch counts. Deferred until the next batch, since only later scans benefit."""
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            newer = self.levels.pop()
            older = self.levels.pop()
            merge = functools.partial(
                _merge_levels, self._entry, [older.pages, newer.pages]
            )
            shard_ids = self._spark.range(
                self.shards, numPartitions=min(self.shards, frames.MAX_TASKS)
            )
            _, merged = save_by_shard(shard_ids.mapInArrow(merge, PAGES))
            self.levels.append(Level(older.batches + newer.batches, merged))

    def matches(self) -> DataFrame:
        """Return the `doc_id` and `place` of every anchor with a repeated head. May contain duplicate rows."""
        return (
            functools.reduce(DataFrame.union, self._findings)
            .select("doc_id", "place")
            .dropna()
        )

    def hot_routes(self) -> np.ndarray:
        """Return the sorted partition hashes of hot heads. There are at most (indexed bytes / `hot_count`)."""
        hot_hashes = (
            functools.reduce(DataFrame.union, self._findings)
            .select("hot")
            .where("hot IS NOT NULL")
            .distinct()
        )
        return np.sort(hot_hashes.toArrow()["hot"].to_numpy()).astype(np.uint32)


def _sort_suffixes(
    sampling: AnchorSampler, entry: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[RoutedRecords]:
    """Yield sorted runs of anchors. Duplicates within a run have no head or count and can go to any shard."""
    for batch in batches:
        for anchors in sampling.anchors(batch["text"]):
            heads = sliding_byte_windows(anchors.data, sampling.head)[anchors.places]
            order = argsort_strings(heads)
            heads, row_idx = heads[order], anchors.rows[order]
            group_starts, counts = find_runs(heads)

            entries = np.zeros(len(heads), entry)
            entries["doc_id"] = batch["doc_id"].to_numpy()[row_idx]
            entries["place"] = anchors.places[order] - anchors.offsets[row_idx]
            entries["head"][group_starts], entries["count"][group_starts] = (
                heads[group_starts],
                counts,
            )
            partition_keys = entries["doc_id"] + (anchors.places[order] >> 12)
            partition_keys[group_starts] = partition_hash(heads[group_starts])
            yield RoutedRecords(entries, partition_keys)


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Argsort strings of at least four bytes. An integer presort on the first four avoids most string comparisons."""
    prefixes = (
        strings.view(np.uint8).reshape(-1, strings.itemsize)[:, :4].view(">u4")[:, 0]
    )
    order = np.argsort(prefixes.astype(np.uint32))
    return order[np.argsort(strings[order], kind="stable")]


def _merge_runs(
    sorted_runs: Iterable[np.ndarray], entry: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and deduplicate by head. Return the merged array and the dropped duplicates."""
    entries = np.concatenate([np.empty(0, entry), *sorted_runs])
    head_idx = np.flatnonzero(entries["count"])
    heads = entries["head"][head_idx]
    order = np.argsort(heads, kind="stable")
    group_starts, _ = find_runs(heads[order])
    distinct_idx = head_idx[order[group_starts]]
    merged = entries.take(distinct_idx)
    total_counts = np.add.reduceat(
        entries["count"][head_idx[order]], group_starts, dtype=np.int64
    )
    merged["count"] = np.minimum(total_counts, np.iinfo(np.int32).max)
    return merged, entries.take(np.delete(np.arange(len(entries)), distinct_idx))


def _merge_levels(
    entry: np.dtype, levels: list[StoredPages], shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        for shard in batch["id"].to_pylist():
            pages = (page_batch for level in levels for page_batch in level.read(shard))
            merged, _ = _merge_runs(from_pages(pages, entry), entry)
            yield to_pages(merged, np.full(len(merged), shard))


def _merge_scan(
    entry: np.dtype,
    levels: list[StoredPages],
    hot_count: int,
    is_last: bool,
    shard: int,
    pages: list[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one shard of the new suffix array and merge-scan it against each level to find matching heads."""

    def build_match_batch(matches: np.ndarray) -> pa.RecordBatch:
        return _findings(
            pa.record_batch({"doc_id": matches["doc_id"], "place": matches["place"]})
        )

    new_entries, duplicates = _merge_runs(from_pages(pages, entry), entry)
    yield build_match_batch(duplicates)
    if not len(new_entries):
        return
    heads = new_entries["head"].copy()
    total_counts = new_entries["count"].astype(np.int64)
    for level in levels:
        for existing in from_pages(level.read(shard), entry):
            start = np.searchsorted(heads, existing["head"][0])
            end = np.searchsorted(heads, existing["head"][-1], "right")
            combined_heads = np.concatenate([existing["head"], heads[start:end]])
            # A stable sort of two sorted runs is a linear merge, and keeps each existing head before its new match.
            order = np.argsort(combined_heads, kind="stable")
            sorted_heads = combined_heads[order]
            match_idx = np.flatnonzero(sorted_heads[1:] == sorted_heads[:-1])
            matched_entries = existing.take(order[match_idx])
            total_counts[
                start + order[match_idx + 1] - len(existing)
            ] += matched_entries["count"]
            yield build_match_batch(matched_entries[matched_entries["count"] == 1])
    yield build_match_batch(new_entries.take(np.flatnonzero(total_counts > 1)))
    yield _findings(
        pa.record_batch(
            {"hot": partition_hash(heads[total_counts >= hot_count]).astype(np.int64)}
        )
    )
    if not is_last:
        yield _findings(to_pages(new_entries, np.full(len(new_entries), shard)))


def _findings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Conform a batch of pages, matches or hot hashes to the scan result schema, filling missing columns with null."""
    columns = [
        (
            batch[field.name]
            if field.name in batch.column_names
            else pa.nulls(len(batch), field.type)
        )
        for field in _SCAN_RESULT_SCHEMA
    ]
    return pa.record_batch(columns, schema=_SCAN_RESULT_SCHEMA)
