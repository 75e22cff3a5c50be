"""Storage for the cleaned hits and sessions tables. Each has one row per session, and sessions reference hits."""

import datetime
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickmill.feeds import DELIVERY_DATE, HITS, SESSIONS, Feed, Tables
from clickmill.operators import merge
from clickmill.operators.integrity import (
    KeyViolationError,
    validate_keys,
    drop_orphan_sessions,
)
from clickmill.runtime import materialize_tables, run_concurrently
from clickmill.sources import buckets
from clickmill.sources.tables import AMEND, APPEND, REPLACE, Commit, StagedWrite, Table

HISTORY_LABEL = "history"

# Each merge adds a directory that readers must scan, so compact after this many merges.
MERGES_BETWEEN_COMPACTIONS = 24


class KeyedTable(Table):
    """A cleaned merge-on-read table: a base snapshot plus the rows inserted or promoted by later merges.

    A merge's write volume therefore scales with the batch size, not the table size. A large base is
    bucketed by session ID, so a merge shuffles only the batch and the recent changes.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        super().__init__(spark, path, feed.clean)
        self.feed = feed
        self.change_schema = StructType(
            [*feed.clean, StructField(merge.OUTCOME, StringType())]
        )

    def read(self) -> DataFrame:
        """Read the base snapshot with all subsequent merges applied."""
        return self._apply(self.live())

    def before_last_merge(self) -> DataFrame:
        """Read the table as it was before the latest merge."""
        return self._apply(self.live()[:-1])

    def _apply(self, commits: Sequence[Commit]) -> DataFrame:
        has_base = commits and commits[0].replaces
        base_df = (
            buckets.read(self.spark, commits[0].folder, self.schema)
            if has_base
            else self.scan([])
        )
        merge_commits = [commit for commit in commits if not commit.replaces]
        return (
            merge.apply_changes(base_df, self.scan(merge_commits, self.change_schema))
            if merge_commits
            else base_df
        )

    def changes(self, label: str) -> DataFrame:
        """Return the rows inserted or promoted by the merge with this label, including their outcome."""
        return self.scan(
            [commit for commit in self.commits() if commit.label == label],
            self.change_schema,
        )

    def written_rows(self) -> DataFrame:
        """Return base rows (with a null outcome) and all subsequent changes, including rows later promoted."""
        return self.scan(self.live(), self.change_schema)

    def stage_base(self, df: DataFrame, bucket_count: int | None) -> StagedWrite:
        """Write a new base snapshot with the table's schema, without making it visible to readers."""
        folder = self.new_folder(buckets.bucket_suffix(bucket_count))
        buckets.write(df.to(self.schema), folder.path, bucket_count)
        return StagedWrite(folder, buckets.read(self.spark, folder.path, self.schema))


class Store:
    """Both keyed tables under one directory. Hits are always published before the sessions that reference them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.hits = KeyedTable(spark, f"{path}/hits", HITS)
        self.sessions = KeyedTable(spark, f"{path}/sessions", SESSIONS)
        self.orphans = Table(spark, f"{path}/orphan_sessions", SESSIONS.clean)

    def read(self) -> Tables:
        """Read the current state of both tables."""
        # List session commits first, so that a concurrent merge cannot expose a session without its hit.
        sessions_df = self.sessions.read()
        return Tables(self.hits.read(), sessions_df)

    def is_loaded(self) -> bool:
        """Return whether any load or merge has completed."""
        return bool(self.sessions.commits())

    def has_finished(self, label: str | None) -> bool:
        """Return whether the load or merge with this label committed its final write."""
        return self.sessions.find(label) is not None

    def stage(self, cleaned: Tables) -> tuple[StagedWrite, StagedWrite]:
        """Stage new base snapshots for both tables, excluding sessions without a matching hit.

        Keys are validated against the staged files, so cleaning runs only once. If validation fails,
        the staged files are deleted and `KeyViolationError` is raised.
        """
        bucket_count = buckets.choose_bucket_count(*cleaned)
        hits = self.hits.stage_base(cleaned.hits, bucket_count)
        sessions = self.sessions.stage_base(
            drop_orphan_sessions(cleaned.sessions, hits.rows), bucket_count
        )
        try:
            validate_keys(Tables(hits.rows, sessions.rows))
        except KeyViolationError:
            hits.folder.remove()
            sessions.folder.remove()
            raise
        return hits, sessions

    def publish(
        self, hits: StagedWrite, sessions: StagedWrite, label: str | None = None
    ) -> None:
        """Replace both tables with staged contents."""
        self.hits.publish(hits.folder, label, REPLACE)
        self.sessions.publish(sessions.folder, label, REPLACE)

    def start_from(self, existing: Tables) -> None:
        """Initialize the store with unmodified copies of existing tables, unless it is already loaded."""
        if not self.is_loaded():
            self._rebase(existing)

    def adopt(self, hits: str, sessions: str) -> None:
        """Initialize the store like `start_from`, but reference two Parquet tables in place instead of copying them.

        The source tables must not change until the first compaction rewrites them into the store's own bucketed files.
        """
        if not self.is_loaded():
            # Open both tables first to avoid committing an invalid path.
            self.spark.read.schema(HITS.clean).parquet(hits)
            self.spark.read.schema(SESSIONS.clean).parquet(sessions)
            self.hits.adopt(hits)
            self.sessions.adopt(sessions)

    def compact(self) -> None:
        """Compact all merges into new base snapshots, bucketed identically so the tables join without a shuffle."""
        self._rebase(self.read())

    def _rebase(self, tables: Tables) -> None:
        bucket_count = buckets.choose_bucket_count(*tables)
        staged = run_concurrently(
            self.spark,
            lambda: self.hits.stage_base(tables.hits, bucket_count),
            lambda: self.sessions.stage_base(tables.sessions, bucket_count),
        )
        self.publish(*staged)

    def merge(self, batch: Tables, label: str | None = None) -> None:
        """Merge a cleaned, materialized batch. Sessions without a matching hit are logged in `orphans` instead.

        The merge is idempotent for both tables, so an interrupted run can be retried. Retrying with
        the same `label` also avoids logging duplicate orphans.
        """
        affected_state = merge.get_affected_state(self.read(), batch)
        classified = materialize_tables(merge.classify_batch(batch, affected_state))
        validate_keys(
            classified.where(F.col(merge.OUTCOME) != merge.ORPHAN), affected_state.hits
        )
        self._commit(classified, label)

    def merge_backlog(
        self,
        backlog: Tables,
        labels: Mapping[datetime.date, str],
        after_each: Callable[[datetime.date], None] | None = None,
        amend: bool = False,
    ) -> None:
        """Merge cleaned, materialized deliveries oldest first, scanning the store once for all of them.

        Each delivery is committed under its date's label. A rerun performs only the uncommitted writes.
        With `amend`, the oldest delivery replaces the latest merge, which covered only part of that delivery.
        """
        # Skip completed deliveries: reclassifying them would match their orphans to hits that arrived later.
        pending_dates = [
            day for day, label in labels.items() if not self.has_finished(label)
        ]
        backlog = backlog.where(F.col(DELIVERY_DATE).isin(pending_dates))
        amended_date = min(labels) if amend and min(labels) in pending_dates else None
        stored = (
            Tables(self.hits.before_last_merge(), self.sessions.before_last_merge())
            if amended_date
            else self.read()
        )
        affected_state = merge.get_affected_state(stored, backlog)
        classified = materialize_tables(
            merge.classify_backlog(backlog, affected_state),
            partition_by=[DELIVERY_DATE],
        )
        # A session may appear in every delivery, but it can be inserted only once.
        validate_keys(
            classified.where(F.col(merge.OUTCOME) == merge.INSERTED),
            affected_state.hits,
        )
        for day in sorted(labels):
            self._commit(
                classified.where(F.col(DELIVERY_DATE) == day),
                labels[day],
                AMEND if day == amended_date else APPEND,
            )
            if after_each:
                after_each(day)

    def _commit(
        self, classified: Tables, label: str | None, mode: str = APPEND
    ) -> None:
        if (
            mode == APPEND
            and not self.hits.find(label)
            and len(self.hits.live()) > MERGES_BETWEEN_COMPACTIONS
        ):
            self.compact()

        orphans_df = classified.sessions.where(F.col(merge.OUTCOME) == merge.ORPHAN)
        writes = {
            self.hits: merge.changes_of(classified.hits).to(self.hits.change_schema),
            self.orphans: orphans_df.to(SESSIONS.clean),
            self.sessions: merge.changes_of(classified.sessions).to(
                self.sessions.change_schema
            ),
        }
        pending_tables = [table for table in writes if not table.find(label)]
        staged = run_concurrently(
            self.spark,
            *(partial(table.stage, writes[table]) for table in pending_tables),
        )
        for table, (folder, _) in zip(pending_tables, staged, strict=True):
            table.publish(folder, label, mode)
