"""Warehouse directory layout: raw tables, the store and quarantine tables."""

from collections.abc import Container
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from clickmill.functions.parsing import quoted_col
from clickmill.operators.joins import broadcast_if_small
from clickmill.operators.reshape import union_all
from clickmill.runtime import materialize
from clickmill.sources import files
from clickmill.sources.json_drops import DIGEST, FILE_IDENTITY
from clickmill.sources.store import HISTORY_LABEL, Store
from clickmill.sources.tables import Commit, Table


class RawTable(Table):
    """Raw data from a full CSV load, plus subsequent incremental appends from drop files."""

    def read(self) -> DataFrame:
        """Read all rows. CSV types are inferred, so columns that conflict with the appended data are cast to string."""
        commits = self.live()
        if len(commits) < 2 or not commits[0].replaces:
            return self.scan(commits)
        base_df = self.scan(commits[:1])
        appended_df = self.scan(commits[1:])
        string_casts = {}
        for name in set(base_df.columns) & set(appended_df.columns):
            types = {base_df.schema[name].dataType, appended_df.schema[name].dataType}
            if len(types) > 1 and not all(
                isinstance(data_type, IntegralType) for data_type in types
            ):
                string_casts[name] = quoted_col(name).cast("string")
        return union_all(df.withColumns(string_casts) for df in (base_df, appended_df))

    def appended(self, columns: str) -> DataFrame:
        """Read the rows appended from drop files, using the DDL schema given in `columns`."""
        return self.scan(self._appends(), StructType.fromDDL(columns))

    def append_files(
        self, df: DataFrame, label: str | None = None, skip_labels: Container[str] = ()
    ) -> None:
        """Append rows from drop files, skipping files whose digest is already in the table.

        Commits in `skip_labels` are known to contain different files and are not scanned, so the cost of an
        append does not grow with the job's own commit history.
        """
        commits_to_scan = [
            commit for commit in self._appends() if commit.label not in skip_labels
        ]
        if commits_to_scan:
            existing_digests = materialize(
                self.scan(
                    commits_to_scan, StructType.fromDDL(f"{DIGEST} bigint")
                ).distinct()
            )
            df = df.join(
                broadcast_if_small(existing_digests), DIGEST, "left_anti"
            ).select(df.columns)
        self.append(df, label)

    def _appends(self) -> list[Commit]:
        return [commit for commit in self.live() if not commit.replaces]


class Warehouse:
    """All tables written by the load jobs, under a single root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.store = Store(spark, f"{path}/store")
        self.broken_drops = RawTable(spark, f"{path}/quarantine/broken_drops")
        self._raw: dict[str, RawTable] = {}
        self._ledgers: dict[int, Table] = {}

    def merged_files(self) -> Table:
        """Return the ledger of drop files merged by batch or streaming jobs. Each history load starts a new one."""
        load_count = sum(
            commit.label == HISTORY_LABEL for commit in self.store.sessions.commits()
        )
        return self._ledgers.setdefault(
            load_count,
            Table(self.spark, f"{self.path}/merged_files/{load_count}", FILE_IDENTITY),
        )

    def raw(self, file_stem: str) -> RawTable:
        """Return the raw table for files whose names start with `file_stem`."""
        table = RawTable(
            self.spark, f"{self.path}/raw/{quote(raw_table_name(file_stem))}"
        )
        return self._raw.setdefault(file_stem, table)

    def raw_tables(self) -> dict[str, RawTable]:
        """Return all raw tables with at least one commit, keyed by name."""
        names = map(unquote, files.list_names(self.spark, f"{self.path}/raw"))
        tables = {
            name: self.raw(name.removeprefix(raw_table_name(""))) for name in names
        }
        return {name: table for name, table in tables.items() if table.commits()}

    def quarantine(self, name: str) -> Table:
        """Return the named quarantine table for rejected input."""
        return Table(self.spark, f"{self.path}/quarantine/{name}")

    def set_aside(self) -> dict[str, Table]:
        """Return the quarantine and orphan session tables with at least one commit, keyed by name."""
        names = files.list_names(self.spark, f"{self.path}/quarantine")
        tables = {name: self.quarantine(name) for name in names} | {
            "orphan_sessions": self.store.orphans
        }
        return {name: table for name, table in tables.items() if table.commits()}

    def snapshot(self, name: str) -> Table:
        """Return the table that holds the latest output of a pipeline step."""
        return Table(self.spark, f"{self.path}/snapshots/{name}")


def raw_table_name(file_stem: str) -> str:
    """Return the raw table name for files with the given stem."""
    return f"table_{file_stem}"
