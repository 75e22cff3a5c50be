"""File utilities for any Hadoop-compatible file system."""

import contextlib
import re
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# By default, the streaming file source ignores files more than a week older than the newest file it has seen.
NO_FILE_IS_TOO_OLD = {"maxFileAge": "36500d"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, note: str) -> None:
    """Write a small text file for `read_note`, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path, False)) as stream:
        stream.write(note.encode())


def read_note(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class OwnedFolder:
    """A randomly named directory owned exclusively by this run. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


def resolve_arrow_path(
    spark: SparkSession, path: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a path to an Arrow file system and path for use in Python tasks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to the scanned `folder`. Filtering on it prunes whole files."""
    _, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, folder))
    prefix = hadoop_path.toUri().toString().rstrip("/") + "/"
    encoded = F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})")
    return F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)
