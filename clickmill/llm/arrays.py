"""Arrow and NumPy helpers for the code that runs inside tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + size), one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal neighbours."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(values))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets, which is 0 where they are equal."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end and not copied, and the offsets of the strings in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `data` between each two byte offsets, not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_bytes(strings: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array into slices that each hold at most `size` bytes before their last string."""
    starts, counts = find_runs(
        sizes_to_offsets(pc.binary_length(strings).to_numpy())[:-1] // size
    )
    return map(slice, starts.tolist(), (starts + counts).tolist())


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], returns: str, size: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """A column function that hands non-null texts to `function` in slices, which bounds its working memory."""

    def in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[part]) for part in slice_by_bytes(texts, size)]
        )

    # The mark keeps the optimiser from repeating the call in each filter that reads its result.
    return F.arrow_udf(in_slices, returns).asNondeterministic()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream each value of the integer column by which a partition is sorted, with the batches of its rows."""

    def parts() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, size in zip(*find_runs(keys)):
                yield int(keys[start]), batch.slice(start, size)

    for value, group in itertools.groupby(parts(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def chunk_by_bytes[T](parts: Iterable[T], size: int) -> Iterator[list[T]]:
    """Gather arrays or batches into lists that each hold less than `size` bytes before their last part."""
    held, total = [], 0
    for part in parts:
        held.append(part)
        total += part.nbytes
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held
