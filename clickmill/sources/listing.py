"""Distributed file listing. Unlike Spark's file scans, it includes empty files and names with special characters."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from clickmill.sources import files

_LISTING_SCHEMA = "path string, size long, modified timestamp"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)

# Target input size per task, and the estimated cost in bytes of opening a file.
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_OPENING = 16 << 10


def list_files(
    spark: SparkSession, folder: str, subfolder_pattern: str | None = None
) -> DataFrame:
    """Return the relative `path`, `size` and `modified` time of each file in a directory.

    Immediate subdirectories whose names fully match `subfolder_pattern` are also listed, in parallel.
    """
    if not files.is_folder(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    fs, root = files.resolve_arrow_path(spark, folder)

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each directory entry, identified by a null size, with its contents."""
        for batch in batches:
            yield batch.filter(batch["size"].is_valid()).cast(_LISTING_ARROW_SCHEMA)
            for path in batch["path"].filter(batch["size"].is_null()).to_pylist():
                children = [
                    {
                        "path": f"{path}/{info.base_name}".lstrip("/"),
                        "size": info.size,
                        "modified": info.mtime,
                    }
                    for info in fs.get_file_info(
                        arrow_fs.FileSelector(f"{root}/{path}".rstrip("/"))
                    )
                    if info.is_file
                    or (
                        subfolder_pattern
                        and not path
                        and re.fullmatch(subfolder_pattern, info.base_name)
                    )
                ]
                yield pa.RecordBatch.from_pylist(children, _LISTING_ARROW_SCHEMA)

    root_df = spark.range(0, 1, 1, 1).selectExpr(
        "'' AS path", "bigint(NULL) AS size", "timestamp(NULL) AS modified"
    )
    entries_df = root_df.mapInArrow(expand_folders, _LISTING_SCHEMA)
    if subfolder_pattern:
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        ).mapInArrow(expand_folders, _LISTING_SCHEMA)
    return entries_df


def choose_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Return the number of tasks for reading the files. Inputs of a few megabytes do not justify full parallelism."""
    cost_bytes = n_bytes + n_files * _BYTES_PER_OPENING
    return max(
        cost_bytes // _BYTES_PER_TASK,
        min(cost_bytes >> 20, spark.sparkContext.defaultParallelism),
        1,
    )
