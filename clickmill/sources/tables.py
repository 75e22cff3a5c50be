"""Directory-based tables with atomic commits.

Data is written to a new subdirectory and committed by creating an empty marker file that references it.
A failure at any point leaves the table in either its old or its new state, and concurrent readers are
unaffected. An optional commit label makes retries idempotent. Committed data is never deleted;
`superseded` lists the directories eligible for cleanup. Concurrent writers are not supported.
"""

import functools
import logging
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from clickmill.operators.reshape import literal_frame
from clickmill.sources import files

_log = logging.getLogger(__name__)

APPEND = "append"
REPLACE = "replace"
AMEND = "amend"
ADOPT = "adopt"

# Full marker directories are immutable and listed only once, so commits do not slow down as the log grows.
MARKERS_PER_FOLDER = 32
_MARKERS_FOLDER = "_commits"


class Commit(NamedTuple):
    """A committed directory that appends to the table, overwrites it, or replaces the previous commit (amend)."""

    mode: str
    folder: str
    label: str

    @property
    def replaces(self) -> bool:
        """Whether this commit overwrites the entire table."""
        return self.mode in (REPLACE, ADOPT)


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed."""

    folder: files.OwnedFolder
    rows: DataFrame


class CommitLog:
    """Tracks the active subdirectories of `path`. Used for both tables and saved models."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._settled: list[Commit] = []
        self._read_note = functools.cache(functools.partial(files.read_note, spark))

    def _locate(self, mode: str, name: str) -> str:
        folder = f"{self.path}/{name}"
        return self._read_note(f"{folder}/location") if mode == ADOPT else folder

    def _list_open_markers(self) -> tuple[str, list[Commit]]:
        """Return the directory for the next commit marker and all existing commits."""
        while True:
            cached_commits = self._settled
            folder = f"{self.path}/{_MARKERS_FOLDER}" + (
                f"-{len(cached_commits):08d}" if cached_commits else ""
            )
            markers = [
                name.split(".", 3) for name in files.list_names(self.spark, folder)
            ]
            commits = cached_commits + [
                Commit(mode, self._locate(mode, name), unquote(label))
                for _, mode, name, label in markers
            ]
            if len(markers) < MARKERS_PER_FOLDER:
                return folder, commits
            self._settled = commits

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return self._list_open_markers()[1]

    def find(self, label: str | None) -> Commit | None:
        """Return the commit with the given label, or None."""
        return (
            next((commit for commit in self.commits() if commit.label == label), None)
            if label
            else None
        )

    def live(self, before: str | None = None) -> list[Commit]:
        """Return the active commits, optionally as of just before the commit labelled `before`."""
        commits: list[Commit] = []
        for commit in self.commits():
            if commit.label == before:
                break
            if commit.replaces:
                commits.clear()
            elif commit.mode == AMEND:
                commits.pop()
            commits.append(commit)
        return commits

    def folders(self) -> list[str]:
        """Return the data directories of the active commits."""
        return [commit.folder for commit in self.live()]

    def superseded(self) -> list[str]:
        """List directories of replaced commits and uncommitted writes, safe to delete when no job is running."""
        names = (
            name
            for name in files.list_names(self.spark, self.path)
            if not name.startswith(_MARKERS_FOLDER)
        )
        return sorted({f"{self.path}/{name}" for name in names} - set(self.folders()))

    def new_folder(self, suffix: str = "") -> files.OwnedFolder:
        """Return an unused directory for the next commit. Its name starts with the commit number and `suffix`."""
        return files.OwnedFolder(
            self.spark, self.path, f"{len(self.commits()):08d}{suffix}"
        )

    def publish(
        self, folder: files.OwnedFolder, label: str | None = None, mode: str = APPEND
    ) -> None:
        """Commit a fully written directory from `new_folder`, appending or replacing according to `mode`."""
        marker_dir, commits = self._list_open_markers()
        marker_name = f"{len(commits):08d}.{mode}.{folder.name}.{quote(label or folder.name, safe='')}"
        files.touch(self.spark, f"{marker_dir}/{marker_name}")
        _log.info("Committed %s to %s (%s).", label or folder.name, self.path, mode)

    def adopt(self, location: str) -> None:
        """Replace the contents with a reference to external files, which are read-only and never `superseded`."""
        pointer_dir = files.OwnedFolder(
            self.spark, self.path, f"{_MARKERS_FOLDER}-adopted"
        )
        files.write_text(
            self.spark,
            f"{pointer_dir.path}/location",
            files.qualify_path(self.spark, location),
        )
        self.publish(pointer_dir, mode=ADOPT)


class Table(CommitLog):
    """A Parquet table. If `schema` is given, reads before the first commit return an empty DataFrame."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path)
        self.schema = schema

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def scan(
        self, commits: Sequence[Commit], schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows written by the given commits."""
        schema = schema or self.schema
        if commits:
            reader = self._reader().schema(schema) if schema else self._reader()
            return reader.load([commit.folder for commit in commits])
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return literal_frame(self.spark, schema)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self.scan(self.live())

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write rows without committing them, so they can be validated before readers see them."""
        folder = self.new_folder()
        self._writer(df).save(folder.path)
        return StagedWrite(folder, self._reader().schema(df.schema).load(folder.path))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows unless `label` is already committed. Return that commit's rows as written."""
        return self._commit(df, label, APPEND)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table unless `label` is already committed. Return that commit's rows as written."""
        return self._commit(df, label, REPLACE)

    def _commit(self, df: DataFrame, label: str | None, mode: str) -> DataFrame:
        if existing_commit := self.find(label):
            return self.scan([existing_commit], df.schema)
        staged = self.stage(df)
        self.publish(staged.folder, label, mode)
        return staged.rows
