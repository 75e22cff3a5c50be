"""Packing documents into training sequences by Karmarkar-Karp multiway differencing.

A single shuffle hash-partitions the documents into pools of a few megabytes, which also mixes sources and copies.
Within a pool, each full context window of a document becomes its own sequence. The remainders are partitioned into
windows of near-equal load, and the number of windows is increased until none exceeds the capacity.
"""

import functools
import heapq
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.arrays import (
    binary_array,
    chunk_by_bytes,
    iter_sorted_groups,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from clickmill.llm.tokens import Encoder, load_encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_BYTES_PER_ROW = 64
_POOL_SHIFT = 32


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    *,
    separator_id: int = 0,
    max_padding: float = 0.005,
    tokenizer_file: str | None = None,
    pool_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize documents, append `separator_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per document piece: `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`
    tokens, its `sequence_id` and `offset` in that sequence, and the `ids` as little-endian unsigned 32-bit integers.
    Sequence ids are unique but not consecutive, and are independent of input order and partitioning.

    Documents are split after each full window. Further splits happen only when adding windows would push padding
    above the `max_padding` fraction of a pool's tokens. Pass infinity to disable these extra splits.

    A null or empty text yields only the separator. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored, and empty input yields no pieces.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("The capacity must be positive and the padding not negative.")
    doc_texts = docs.select(
        *frames.alias_columns(frames.row_key()), frames.text().alias("text")
    )
    total_bytes = (
        doc_texts.agg(
            F.sum(F.octet_length("text").cast("long") + _BYTES_PER_ROW)
        ).first()[0]
        or 1
    )
    num_pools = math.ceil(total_bytes / pool_bytes)
    pack = functools.partial(
        _pack_pool, load_encoder(tokenizer_file), capacity, separator_id, max_padding
    )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, pool_batches in iter_sorted_groups(batches, "pool"):
            first_id = pool << _POOL_SHIFT
            # A heavily duplicated row skews its pool, so oversized pools are packed in chunks.
            for chunk in chunk_by_bytes(pool_batches, 2 * pool_bytes):
                yield (pieces := pack(pa.concat_batches(chunk), first_id))
                first_id = int(pieces["sequence_id"].to_numpy().max()) + 1

    num_tasks = min(
        num_pools,
        max(
            math.ceil(num_pools / 4), docs.sparkSession.sparkContext.defaultParallelism
        ),
        frames.MAX_TASKS,
    )
    partitioned = doc_texts.withColumn(
        "pool", F.pmod("version", F.lit(num_pools)).cast("int")
    ).repartitionById(num_tasks, "pool")
    return partitioned.sortWithinPartitions("pool", "version").mapInArrow(
        pack_pools, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with the unpadded `n_tokens` and `ids` padded to capacity."""
    sorted_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(padding_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def _pack_pool(
    encoder: Encoder,
    capacity: int,
    separator_id: int,
    max_padding: float,
    docs: pa.RecordBatch,
    first_id: int,
) -> pa.RecordBatch:
    """Pack one pool and return its pieces. Internally, piece starts are offsets into the pool's flat token array."""
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
    offsets = offsets + np.arange(len(offsets))
    full_counts, remainders = np.divmod(np.diff(offsets), capacity)
    full_starts = np.repeat(offsets[:-1], full_counts) + capacity * concat_ranges(
        np.zeros_like(full_counts), full_counts
    )
    starts, windows = fill_windows(
        (offsets[1:] - remainders)[remainders > 0],
        remainders[remainders > 0],
        capacity,
        max_padding * len(ids),
    )

    starts = np.concatenate([full_starts, starts])
    windows = np.concatenate([np.arange(len(full_starts)), windows + len(full_starts)])[
        np.argsort(starts)
    ]
    boundaries = np.append(np.sort(starts), len(ids))
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    lengths = np.diff(boundaries)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": boundaries[:-1] - offsets[doc_indices],
            "length": lengths,
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_id + windows,
            "offset": _offsets_in_windows(windows, lengths),
            "ids": binary_array(ids, 4 * boundaries),
        }
    )


def _offsets_in_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(windows, kind="stable")
    prefix_sums = sizes_to_offsets(lengths[order])[:-1]
    run_starts, run_lengths = find_runs(windows[order])
    offsets = np.empty_like(prefix_sums)
    offsets[order] = prefix_sums - np.repeat(prefix_sums[run_starts], run_lengths)
    return offsets


def fill_windows(
    starts: np.ndarray, sizes: np.ndarray, capacity: int, spare: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces into windows of at most `capacity` tokens. Return each piece's start and window after any splits.

    While any window overflows, windows are added based on the excess. Once that would require more than `spare`
    padding tokens, only one is added at a time and the overflowing tails are split off as separate pieces.
    """
    starts, sizes = starts.tolist(), sizes.tolist()
    num_windows = math.ceil(sum(sizes) / capacity)
    window_budget = (sum(sizes) + spare) / capacity
    while True:
        windows = partition_by_differencing(sizes, num_windows)
        overfull = [(load, members) for load, members in windows if load > capacity]
        if not overfull:
            break
        target_windows = num_windows + math.ceil(
            sum(load - capacity for load, _ in overfull) / capacity
        )
        if num_windows + 1 > window_budget:
            for _, members in overfull:
                _split_overflow_piece(members, starts, sizes, capacity)
        num_windows = max(num_windows + 1, int(min(target_windows, window_budget)))

    assignments = np.empty(len(sizes), np.int64)
    for window, (_, members) in enumerate(windows):
        assignments[members] = window
    return np.array(starts, np.int64), assignments


def _split_overflow_piece(
    members: list[int], starts: list[int], sizes: list[int], capacity: int
) -> None:
    """Split the piece that crosses an overfull window's capacity, updating `starts` and `sizes` in place."""
    for piece, end in zip(
        members, itertools.accumulate([sizes[member] for member in members])
    ):
        if 0 < (excess := end - capacity) < sizes[piece]:
            sizes[piece] -= excess
            starts.append(starts[piece] + sizes[piece])
            sizes.append(excess)


def partition_by_differencing(
    sizes: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `num_windows` windows of near-equal load. Return each window's load and items.

    Each item starts as its own partial partition. The two with the largest imbalance are merged repeatedly, pairing
    the most loaded window of one with the least loaded of the other. A partial partition is a heap of only its
    non-empty windows, so the cost of a merge is bounded by its smaller side.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        (_, tiebreaker, max_load, target_heap), (_, _, other_max_load, source_heap) = (
            heapq.heappop(partials),
            heapq.heappop(partials),
        )
        if len(target_heap) < len(source_heap):
            target_heap, source_heap = source_heap, target_heap
        # Each side's most loaded windows pair with the other's empty ones, so only the overlap needs merging.
        overlap = range(len(target_heap) + len(source_heap) - num_windows)
        ascending, descending = [heapq.heappop(target_heap) for _ in overlap], [
            heapq.heappop(source_heap) for _ in overlap
        ][::-1]
        max_load = max(max_load, other_max_load)
        for window in source_heap + [
            (a[0] + b[0], a[1] + b[1]) for a, b in zip(ascending, descending)
        ]:
            heapq.heappush(target_heap, window)
            max_load = max(max_load, window[0])
        min_load = target_heap[0][0] if len(target_heap) == num_windows else 0
        heapq.heappush(
            partials, (min_load - max_load, tiebreaker, max_load, target_heap)
        )
    return partials[0][3] if partials else []
