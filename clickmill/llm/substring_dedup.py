"""Exact substring deduplication: remove passages that already appear in an earlier document.

Documents are added in batches to a `SuffixIndex`, which reports the anchors whose heads (fixed-length prefixes)
repeat. Duplicate windows can only occur at these anchors. An exact verification pass then reads each candidate's
*context*, the bytes of all windows that selected the anchor, and compares contexts with the same head window by
window. To avoid skew, each window of a head too frequent for one task becomes a separate context and is partitioned
by its own hash.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.anchors import (
    MAX_WINDOWS_PER_ANCHOR,
    Anchors,
    AnchorSampler,
    partition_hash,
    sliding_byte_windows,
)
from clickmill.llm.arrays import (
    binary_array,
    chunk_by_bytes,
    get_string_buffers,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    find_runs,
    slice_by_bytes,
)
from clickmill.llm.pages import RoutedRecords, from_pages, map_shards, build_pages
from clickmill.llm.suffix_index import SuffixIndex, argsort_strings
from clickmill.runtime import scratch_scope

_MAX_HOT_HEADS = 1 << 24
_CHUNK_BYTES = 4 << 20
_WINDOWS_PER_CHUNK = 1 << 18
_REMOVAL_SCHEMA = "kept_bytes binary, removed array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, *, batches: int = 4, hot_count: int = 1 << 14
) -> DataFrame:
    """Add `removed`, the maximal byte ranges (start, end) removed from each text, and `kept_bytes`, the remainder.

    A byte is removed if it is part of a substring of `min_bytes` UTF-8 bytes that also appears in a document with a
    smaller id. Substrings are matched against the original input and never span documents. A removal can split a
    character; use `decode_kept_text` to decode the remainder. Neither `batches` nor `hot_count`, the occurrence
    count at which a head's windows are distributed across tasks, affects the result.

    Null text is treated as empty. Matches within a text or between rows with the same id are ignored. Rows with a
    null id are excluded from matching and left intact. Empty input produces empty output.
    """
    if min_bytes < 10 or batches < 1:
        raise ValueError(
            "A match has at least 10 bytes, and there is at least one batch."
        )
    sampling = AnchorSampler(min_bytes)
    join_key = frames.row_key()
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keyed_docs = docs.select(*frames.alias_columns(join_key), text.alias("text")).where(
        "doc_id IS NOT NULL"
    )
    duplicates = _find_repeated_windows(keyed_docs, sampling, batches, hot_count)

    hits_col = frames.unused_name(docs, "repeats")
    remove_udf = F.arrow_udf(
        lambda texts, hits: _remove_ranges(min_bytes, texts, hits), _REMOVAL_SCHEMA
    ).asNondeterministic()
    docs_with_hits = frames.add_lookup_columns(
        docs, duplicates, join_key, lambda match: {hits_col: match["hits"]}
    )
    output_cols = ("removed", "kept_bytes")
    return frames.extend(
        docs_with_hits,
        remove_udf(text, hits_col),
        lambda result: {name: result[name] for name in output_cols},
    ).drop(hits_col)


def decode_kept_text() -> Column:
    """Decode `kept_bytes` as UTF-8, replacing partial characters with U+FFFD."""
    return F.make_valid_utf8(F.col("kept_bytes").cast("string"))


def _find_repeated_windows(
    docs: DataFrame, sampling: AnchorSampler, batches: int, hot_count: int
) -> DataFrame:
    """Return `hits` per row key. Each hit packs a context's start offset above a bitmask of its duplicate windows."""
    quantiles = F.percentile_approx(
        "doc_id", [(i + 1) / batches for i in range(batches)], 1000
    )
    total_bytes, bounds = docs.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), quantiles
    ).first()
    bounds = sorted(set((bounds or [0])[:-1]))

    index = SuffixIndex(
        docs.sparkSession,
        sampling,
        total_bytes,
        max(hot_count, total_bytes // _MAX_HOT_HEADS + 1),
    )
    with scratch_scope() as keep:
        for low, high in zip([None, *bounds], [*bounds, None]):
            batch = docs if low is None else docs.where(F.col("doc_id") > low)
            batch = batch if high is None else batch.where(F.col("doc_id") <= high)
            index.add(batch.select("doc_id", "text"), is_last=high is None)
        matches = keep(
            frames.save,
            index.matches()
            .groupBy("doc_id")
            .agg(F.collect_set("place").alias("places")),
        )
        hot_hashes = docs.sparkSession.sparkContext.broadcast(index.hot_routes())

    read_contexts = functools.partial(_read_contexts, sampling, hot_hashes)
    n_shards = index.shards
    contexts = build_pages(
        docs.join(matches, "doc_id"), read_contexts, _context_dtype(sampling), n_shards
    )
    hits = map_shards(
        contexts,
        n_shards,
        functools.partial(_find_shard_duplicates, sampling),
        "doc_id long, version long, hit long",
    )
    return frames.save(
        hits.groupBy("doc_id", "version").agg(F.collect_set("hit").alias("hits"))
    )


def _key_dtype(sampling: AnchorSampler) -> np.dtype:
    """Return the context dedup key dtype. Its bytes sort by partition hash, grouping contexts with the same head."""
    return np.dtype(
        [
            ("route", ">u4"),
            ("windows", "u1"),
            ("bytes", "u1", sampling.window + sampling.choices - 1),
        ]
    )


def _context_dtype(sampling: AnchorSampler) -> np.dtype:
    """Return the dtype of a context occurrence. An empty key marks a context already found in an earlier document."""
    key_format = f"S{_key_dtype(sampling).itemsize}"
    return np.dtype(
        [
            ("key", key_format),
            ("doc_id", "i8"),
            ("version", "i8"),
            ("start", "i4"),
            ("windows", "u1"),
        ]
    )


def _read_contexts(
    sampling: AnchorSampler, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[RoutedRecords]:
    for batch in batches:
        match_keys = np.sort(
            pc.list_parent_indices(batch["places"]).to_numpy() << 32
            | batch["places"].flatten().to_numpy()
        )
        for anchors in sampling.anchors(batch["text"]):
            anchor_keys = (
                anchors.rows << 32 | anchors.places - anchors.offsets[anchors.rows]
            )
            anchor_idx = np.flatnonzero(
                match_keys.take(np.searchsorted(match_keys, anchor_keys), mode="clip")
                == anchor_keys
            )
            if len(anchor_idx):
                yield _build_contexts(sampling, batch, anchors, anchor_idx, hot.value)


def _build_contexts(
    sampling: AnchorSampler,
    batch: pa.RecordBatch,
    anchors: Anchors,
    anchor_idx: np.ndarray,
    hot: np.ndarray,
) -> RoutedRecords:
    """Build contexts and partition keys for the selected anchors, flagging local duplicates before the shuffle."""
    partition_keys = partition_hash(
        sliding_byte_windows(anchors.data, sampling.head)[anchors.places[anchor_idx]]
    )
    is_hot = np.searchsorted(hot, partition_keys) < np.searchsorted(
        hot, partition_keys, "right"
    )
    n_contexts = np.where(is_hot, anchors.n_windows[anchor_idx], 1)
    starts = concat_ranges(anchors.first_windows[anchor_idx], n_contexts)
    anchor_idx, partition_keys, is_hot = (
        np.repeat(column, n_contexts) for column in (anchor_idx, partition_keys, is_hot)
    )
    partition_keys[is_hot] = partition_hash(
        sliding_byte_windows(anchors.data, sampling.window)[starts[is_hot]]
    )
    n_windows = np.where(is_hot, 1, anchors.n_windows[anchor_idx])
    row_idx = anchors.rows[anchor_idx]

    keys = np.zeros(len(starts), _key_dtype(sampling))
    width = keys["bytes"].shape[1]
    padded_data = np.pad(anchors.data[starts[0] : starts[-1] + width], (0, width))
    keys["route"], keys["windows"] = partition_keys, n_windows
    keys["bytes"] = (
        sliding_byte_windows(padded_data, width)[starts - starts[0]]
        .view(np.uint8)
        .reshape(-1, width)
    )
    keys["bytes"] *= np.arange(width) < (n_windows + sampling.window - 1)[:, None]

    contexts = np.zeros(len(starts), _context_dtype(sampling))
    contexts["key"], contexts["windows"] = keys.view(contexts.dtype["key"]), n_windows
    contexts["doc_id"], contexts["version"] = (
        batch["doc_id"].to_numpy()[row_idx],
        batch["version"].to_numpy()[row_idx],
    )
    contexts["start"] = starts - anchors.offsets[row_idx]
    distinct_keys, min_doc_ids = _min_doc_id_per_key(
        contexts["key"].copy(), contexts["doc_id"]
    )
    is_duplicate = (
        contexts["doc_id"]
        > min_doc_ids[np.searchsorted(distinct_keys, contexts["key"])]
    )
    contexts["key"][is_duplicate] = b""
    return RoutedRecords(
        contexts,
        np.where(is_duplicate, contexts["doc_id"] + (starts >> 12), partition_keys),
    )


def _min_doc_id_per_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the minimum document id for each."""
    order = argsort_strings(keys)
    run_starts, _ = find_runs(keys[order])
    return keys[order[run_starts]], np.minimum.reduceat(doc_ids[order], run_starts)


def _find_shard_duplicates(
    sampling: AnchorSampler, _: int, pages: list[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hits for one shard. Pages are read twice so that only distinct contexts are held in memory."""

    def iter_context_chunks() -> Iterator[np.ndarray]:
        return map(
            np.concatenate,
            chunk_by_bytes(from_pages(pages, _context_dtype(sampling)), _CHUNK_BYTES),
        )

    partial_results = [
        _min_doc_id_per_key(contexts["key"].copy(), contexts["doc_id"])
        for contexts in iter_context_chunks()
    ]
    keys, min_doc_ids = _min_doc_id_per_key(*map(np.concatenate, zip(*partial_results)))
    masks = _flag_duplicate_windows(
        sampling, keys.view(_key_dtype(sampling)), min_doc_ids
    )
    for contexts in iter_context_chunks():
        key_idx = np.searchsorted(keys, contexts["key"])
        mask = np.where(
            contexts["key"] == b"",
            -1,
            np.where(contexts["doc_id"] > min_doc_ids[key_idx], -1, masks[key_idx]),
        )
        mask &= (1 << contexts["windows"].astype(np.int64)) - 1
        hits = contexts["start"].astype(np.int64) << MAX_WINDOWS_PER_ANCHOR | mask
        hit_batch = pa.record_batch(
            {"doc_id": contexts["doc_id"], "version": contexts["version"], "hit": hits}
        )
        yield hit_batch.filter(mask > 0)


def _flag_duplicate_windows(
    sampling: AnchorSampler, keys: np.ndarray, min_doc_ids: np.ndarray
) -> np.ndarray:
    """Return a bitmask per distinct context of the windows it shares with a context that has a lower minimum id."""
    masks = np.zeros(len(keys), np.int64)
    run_starts, run_lengths = find_runs(keys["route"])
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    for start, count in zip(
        *find_runs(
            sizes_to_offsets(run_lengths)[:-1] * sampling.choices // _WINDOWS_PER_CHUNK
        )
    ):
        candidates = concat_ranges(
            run_starts[start : start + count], run_lengths[start : start + count]
        )
        context_bytes = keys["bytes"][candidates]
        n_windows = keys["windows"][candidates].astype(np.int64)
        context_idx = np.repeat(np.arange(len(candidates)), n_windows)
        shifts = concat_ranges(np.zeros_like(n_windows), n_windows)
        windows = sliding_byte_windows(context_bytes.ravel(), sampling.window)[
            context_idx * context_bytes.shape[1] + shifts
        ]
        strings = binary_array(windows, np.arange(len(windows) + 1) * sampling.window)
        codes = strings.dictionary_encode().indices.to_numpy()
        doc_ids = min_doc_ids[candidates][context_idx]
        min_id_by_code = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_id_by_code, codes, doc_ids)
        masks[candidates] = segment_sums(
            (min_id_by_code[codes] < doc_ids) << shifts, sizes_to_offsets(n_windows)
        )
    return masks


def _remove_ranges(window_size: int, texts: pa.Array, hits: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_ranges_in_slice(window_size, texts[chunk], hits[chunk])
            for chunk in slice_by_bytes(texts)
        ]
    )


def _remove_ranges_in_slice(
    window_size: int, texts: pa.Array, hits: pa.Array
) -> pa.Array:
    data, offsets = get_string_buffers(texts)
    flat_hits = hits.flatten().to_numpy()
    context_starts = offsets[pc.list_parent_indices(hits).to_numpy()] + (
        flat_hits >> MAX_WINDOWS_PER_ANCHOR
    )
    is_duplicate = np.zeros(len(data), bool)
    for shift in range(MAX_WINDOWS_PER_ANCHOR):
        is_duplicate[context_starts[flat_hits & 1 << shift != 0] + shift] = True

    # Merge overlapping or adjacent runs of duplicate windows within the same text into one range.
    run_starts, run_lengths = find_runs(is_duplicate)
    starts = run_starts[is_duplicate[run_starts]]
    ends = (run_starts + run_lengths + window_size - 1)[is_duplicate[run_starts]]
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    row_idx = row_idx[is_boundary[:-1]]

    edges = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]])
    kept_bytes = data[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))]
    range_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    removed_ranges = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    columns = [
        binary_array(
            kept_bytes, offsets - sizes_to_offsets(ends - starts)[range_offsets]
        ),
        pa.ListArray.from_arrays(range_offsets, removed_ranges),
    ]
    return pa.StructArray.from_arrays(columns, ["kept_bytes", "removed"])
