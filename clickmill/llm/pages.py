"""Shuffle billions of small fixed-size records as *pages*: rows that each batch many records for one shard.

With one row per record, the overhead would be several times the record's own size and processing cost. A task can
only fill pages for a few thousand shards. Beyond that, a two-stage shuffle routes records through intermediate
*buckets*, each covering about sqrt(num_shards) shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.arrays import chunk_by_bytes, iter_sorted_groups, find_runs
from clickmill.runtime import materialize, unless_set
from clickmill.sources import files

PAGES = "shard int, page binary"

ShardFunction = Callable[[int, list[pa.RecordBatch]], Iterator[pa.RecordBatch]]

MAX_DIRECT_SHARDS = 1 << 12

_RECORDS_PER_PAGE = 1 << 14
_BYTES_WANTED_PER_PAGE = 32 << 10
_MOST_BYTES_GATHERED = 32 << 20
# Pages use a columnar layout. Fields up to this width are also byte-stream split, which groups similar bytes of
# numbers and sorted strings together. Longer text compresses better unsplit.
_WIDEST_SPLIT_FIELD = 32


class RoutedRecords(NamedTuple):
    """Records paired with the routing keys that determine their shards."""

    records: np.ndarray
    routes: np.ndarray

    @property
    def nbytes(self) -> int:
        """The size of the records in bytes."""
        return self.records.nbytes


RecordReader = Callable[[Iterator[pa.RecordBatch]], Iterator[RoutedRecords]]


def build_pages(
    df: DataFrame, read: RecordReader, record_dtype: np.dtype, num_shards: int
) -> DataFrame:
    """Extract records from `df` with `read` and serialize them into pages for `map_shards`."""
    if num_shards <= MAX_DIRECT_SHARDS:
        return df.mapInArrow(
            lambda batches: partition_into_pages(read(batches), num_shards), PAGES
        )

    num_buckets = math.isqrt(num_shards)
    fields = list(record_dtype.names)
    tagged_dtype = np.dtype([*record_dtype.descr, ("shard", "i4")])

    def route_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRecords]:
        for records, routes in read(batches):
            tagged_records = np.empty(len(records), tagged_dtype)
            tagged_records[fields], tagged_records["shard"] = (
                records,
                routes % num_shards,
            )
            yield RoutedRecords(tagged_records, tagged_records["shard"])

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRecords]:
        for tagged_records in from_pages(batches, tagged_dtype):
            yield RoutedRecords(
                tagged_records[fields].astype(record_dtype), tagged_records["shard"]
            )

    # Each bucket spans several tasks. Salting by source partition id keeps routing deterministic across task retries.
    tasks_per_bucket = max(min(num_shards, frames.MAX_TASKS) // num_buckets, 1)
    bucket_pages = df.mapInArrow(
        lambda batches: partition_into_pages(route_to_buckets(batches), num_buckets),
        PAGES,
    )
    bucket_pages = bucket_pages.withColumn(
        "task",
        F.col("shard") * tasks_per_bucket + F.spark_partition_id() % tasks_per_bucket,
    )
    partitioned = bucket_pages.repartitionById(num_buckets * tasks_per_bucket, "task")
    return partitioned.mapInArrow(
        lambda batches: partition_into_pages(route_to_shards(batches), num_shards),
        PAGES,
    )


def partition_into_pages(
    routed_batches: Iterable[RoutedRecords], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition a record stream into pages by shard. The buffer grows with the shard count to keep pages full."""
    for chunk in chunk_by_bytes(
        routed_batches, min(num_shards * _BYTES_WANTED_PER_PAGE, _MOST_BYTES_GATHERED)
    ):
        records, routes = (
            map(np.concatenate, zip(*chunk)) if len(chunk) > 1 else chunk[0]
        )
        yield to_pages(records, routes % num_shards)


def to_pages(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into compressed pages by shard, preserving their order within each shard."""
    order = np.argsort(shard_ids, kind="stable")
    records, shard_ids = records.take(order), shard_ids[order]
    starts = np.union1d(
        find_runs(shard_ids)[0], np.arange(0, len(records), _RECORDS_PER_PAGE)
    )
    compress = zstandard.ZstdCompressor(3).compress
    pages = [
        compress(b"".join(field.tobytes() for field in _field_byte_views(chunk)))
        for chunk in np.split(records, starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids[starts], pa.int32()),
            "page": pa.array(pages, pa.binary()),
        }
    )


def from_pages(
    batches: Iterable[pa.RecordBatch], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Deserialize pages, yielding one record array per page."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for page in batch["page"].to_pylist():
            data = np.frombuffer(decompress(page), np.uint8)
            records = np.empty(len(data) // record_dtype.itemsize, record_dtype)
            for field in _field_byte_views(records):
                field[:], data = (
                    data[: field.size].reshape(field.shape),
                    data[field.size :],
                )
            yield records


def _field_byte_views(records: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a byte view of each field, in page storage order."""
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    for field_dtype, offset in records.dtype.fields.values():
        field = record_bytes[:, offset : offset + field_dtype.itemsize]
        yield field.T if field_dtype.itemsize <= _WIDEST_SPLIT_FIELD else field


def map_shards(
    pages: DataFrame, num_shards: int, function: ShardFunction, schema: str
) -> DataFrame:
    """Run `function(shard, pages)` on each shard. A task holds one shard in memory at a time."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_sorted_groups(batches, "shard"):
            yield from function(shard, list(shard_batches))

    partitioned = pages.repartitionById(min(num_shards, frames.MAX_TASKS), "shard")
    if num_shards > frames.MAX_TASKS:
        partitioned = partitioned.sortWithinPartitions("shard")
    return partitioned.mapInArrow(process_partition, schema)


class StoredPages(NamedTuple):
    """A Parquet table of pages partitioned by shard, so that tasks can read their shard without a shuffle.

    `folder` is None for an empty table.
    """

    system: arrow_fs.FileSystem | None = None
    folder: str | None = None

    def read(self, shard: int) -> Iterator[pa.RecordBatch]:
        """Yield the pages of one shard, if it has any."""
        if self.folder is None:
            return
        if self.system.get_file_info(self.folder).type != arrow_fs.FileType.Directory:
            raise FileNotFoundError(f"This task cannot see the pages in {self.folder}")
        partition = arrow_fs.FileSelector(
            f"{self.folder}/shard={shard}", allow_not_found=True
        )
        for file_info in self.system.get_file_info(partition):
            if file_info.extension == "parquet":
                with self.system.open_input_file(file_info.path) as file:
                    yield from pq.ParquetFile(file).iter_batches(
                        columns=["page"], use_threads=False
                    )


def save_by_shard(df: DataFrame) -> tuple[DataFrame, StoredPages]:
    """Materialize `df` like `frames.save`, partitioned by shard. Some or all of its rows may be pages.

    Returns the saved DataFrame and a `StoredPages` handle that tasks can use to read the pages.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # A task falls back to sorting once this many files are open. One shard plus the non-page rows need only two.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
    }
    with unless_set(df.sparkSession, settings):
        saved = materialize(df, partition_by=["shard"])
    file_paths = saved.inputFiles()
    if not file_paths:
        return saved, StoredPages()
    folder = unquote(file_paths[0].rpartition("/shard=")[0])
    return saved, StoredPages(*files.resolve_arrow_path(df.sparkSession, folder))
