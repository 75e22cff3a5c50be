"""Exactly-once micro-batch sinks and the `LiveTable` wrapper that runs their streaming queries.

Spark can replay the last batch after a restart. Every write is a commit labelled with its batch ID, so
replays are idempotent. A job's checkpoint and tables share one directory and must be kept together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from clickmill.feeds import SESSION_KEY
from clickmill.operators.dedup import keep_first
from clickmill.operators.joins import broadcast_if_small
from clickmill.operators.totals import apply_count_deltas
from clickmill.runtime import materialize, scratch_scope, unless_set
from clickmill.sources.tables import Table

BatchTransform = Callable[[DataFrame], DataFrame]

# Every batch adds a directory that readers must scan, so compact them after this many batches.
BATCHES_BETWEEN_COMPACTIONS = 24

# Keys never expire, so keep state in RocksDB instead of on the executor heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def batch_label(batch_id: int) -> str:
    """Return the commit label for a micro-batch."""
    return f"batch-{batch_id}"


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame with its micro-batch writer and a reader for the output table."""

    stream: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint, with `every` as the trigger interval or `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with unless_set(self.stream.sparkSession, _STATE_ON_DISK):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write_batch(batch_df, batch_id)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start().awaitTermination()
        return self.read()


def _drain(batch_df: DataFrame) -> None:
    """Evaluate an already written batch with a no-op write, as Spark only commits state for evaluated batches."""
    batch_df.write.format("noop").mode("append").save()


class UpsertTable(Table):
    """A merge-on-read table. Each batch writes only changed rows, and reads return the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(
            spark, path, StructType([*schema, StructField("batch_id", LongType())])
        )
        self._keys, self._columns = keys, schema.names

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self._keys, [-F.col("batch_id")])

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        commits = self.live()
        df = self.scan(commits)
        return (self._latest(df) if len(commits) > 1 else df).select(self._columns)

    def update(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's changed rows and return them as written."""
        if self.find(batch_label(batch_id)):
            _drain(updates_df)
        elif len(self.live()) > BATCHES_BETWEEN_COMPACTIONS:
            self.replace(self._latest(self.scan(self.live())))
        versioned_df = updates_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        return self.append(versioned_df, batch_label(batch_id)).select(self._columns)

    def replaced_by(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows for the keys in `updates_df` as they were before the given batch."""
        previous_df = self.scan(self.live(before=batch_label(batch_id)))
        updated_keys = broadcast_if_small(updates_df.select(*self._keys))
        return self._latest(
            previous_df.join(updated_keys, list(self._keys), "left_semi")
        ).select(self._columns)


def append_rows(
    stream: DataFrame,
    folder: str,
    transform: BatchTransform | None = None,
    schema: str | None = None,
) -> LiveTable:
    """Append each micro-batch to a table.

    If given, `transform` first maps each batch to `schema`. Its input is materialized and can be read repeatedly.
    """
    table = Table(
        stream.sparkSession,
        f"{folder}/rows",
        StructType.fromDDL(schema) if schema else stream.schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.find(batch_label(batch_id)):
            _drain(batch_df)
        else:
            table.append(
                transform(materialize(batch_df)) if transform else batch_df,
                batch_label(batch_id),
            )

    return LiveTable(stream, folder, write_batch, table.read)


def upsert_rows(
    changes: DataFrame,
    folder: str,
    keys: Sequence[str],
    transform: BatchTransform | None = None,
    schema: str | None = None,
) -> LiveTable:
    """Upsert a stream of changed rows into a table with one row per key.

    If given, `transform` first maps each batch to `schema`. Its input is materialized and can be read repeatedly.
    """
    output_schema = StructType.fromDDL(schema) if schema else changes.schema
    table = UpsertTable(changes.sparkSession, f"{folder}/rows", output_schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(
            transform(materialize(batch_df)) if transform else batch_df, batch_id
        )

    return LiveTable(changes, folder, write_batch, table.read)


def maintain_report(
    changes: DataFrame,
    folder: str,
    count: BatchTransform,
    keys: Sequence[str],
    report: BatchTransform,
) -> LiveTable:
    """Incrementally maintain an aggregate report from a stream of session updates.

    `count` maps session rows to `keys` and additive bigint counts, and `report` maps their totals to
    the output rows. A session can move between groups, so each batch retracts the previous counts of
    its sessions and adds the new ones. Unchanged sessions are not recounted.
    """
    spark = changes.sparkSession
    sessions_table = UpsertTable(
        spark, f"{folder}/sessions", changes.schema, [SESSION_KEY]
    )
    totals_table = Table(spark, f"{folder}/totals", count(changes).schema)
    report_table = Table(
        spark, f"{folder}/report", report(totals_table.scan([])).schema
    )
    count_cols = [name for name in totals_table.schema.names if name not in keys]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        current_df = sessions_table.update(batch_df, batch_id)
        previous_df = sessions_table.replaced_by(current_df, batch_id)
        updated_totals = apply_count_deltas(
            totals_table.scan(totals_table.live(before=label)),
            count(previous_df),
            count(current_df),
            keys,
            count_cols,
        )
        report_table.replace(report(totals_table.replace(updated_totals, label)), label)

    return LiveTable(changes, folder, write_batch, report_table.read)
