"""Streaming ingestion of JSON drop files into the raw tables and, optionally, the store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.feeds import DELIVERY_DATE, FEEDS, SESSION_KEY, DEFAULT_RULES, Rules
from clickmill.functions.parsing import parse_day
from clickmill.jobs.increment import merge_deliveries, parse_drops, record_drops
from clickmill.operators.reshape import union_feeds
from clickmill.runtime import tune_for_small_files, materialize
from clickmill.sources import json_drops
from clickmill.sources.dataset import BYTES_PER_MICRO_BATCH
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming.sinks import LiveTable, batch_label


@dataclass(frozen=True)
class InboxStream(LiveTable):
    """A live table that ingests drop files from an inbox directory."""

    warehouse: Warehouse
    inbox: str

    def start(self, every: str | None = None) -> StreamingQuery:
        # Spark's file source skips zero-byte files, so find and quarantine them on every start.
        empty_files = materialize(
            json_drops.list_drops(self.warehouse.spark, self.inbox).where("size = 0")
        )
        if not empty_files.isEmpty():
            self.warehouse.broken_drops.append_files(
                json_drops.as_broken(empty_files.withColumn("body", F.lit("")))
            )
        return super().start(every)

    def catch_up(self) -> DataFrame:
        with tune_for_small_files(self.warehouse.spark):
            return super().catch_up()


def append_drops(
    warehouse: Warehouse, inbox: str, **source_options: str | int
) -> LiveTable:
    """Append valid records from incoming drop files to the raw tables, ingesting each file exactly once.

    Reading the live table returns `delivery_lateness`. `source_options` such as `maxFilesPerTrigger` set batch size.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        *previous_labels, label = (
            f"append-{batch_label(i)}" for i in range(batch_id + 1)
        )
        record_drops(
            warehouse,
            parse_drops(materialize(batch_df), inbox),
            label=label,
            unrelated=set(previous_labels),
        )

    return InboxStream(
        stream=json_drops.stream_drops(warehouse.spark, inbox, **source_options),
        folder=f"{warehouse.path}/streams/append",
        write_batch=write_batch,
        read=lambda: delivery_lateness(warehouse),
        warehouse=warehouse,
        inbox=inbox,
    )


def upsert_drops(
    warehouse: Warehouse,
    inbox: str,
    rules: Rules = DEFAULT_RULES,
    max_bytes: int = BYTES_PER_MICRO_BATCH,
) -> LiveTable:
    """Ingest incoming drop files and upsert them into the store in delivery order, oldest first.

    A micro-batch contains only the names of new files. A size limit on the source could split a delivery, so files
    are instead read in chunks of whole deliveries, up to `max_bytes`, and each chunk is committed before the next.
    The live table is the stored hits left-joined to their sessions; sessions without a hit go to `store.orphans`.
    """
    return InboxStream(
        stream=json_drops.stream_drops(warehouse.spark, inbox),
        folder=f"{warehouse.path}/streams/upsert",
        write_batch=lambda batch_df, _: merge_deliveries(
            warehouse, batch_df, inbox, max_bytes, rules
        ),
        read=lambda: warehouse.store.read().joined("left"),
        warehouse=warehouse,
        inbox=inbox,
    )


def delivery_lateness(warehouse: Warehouse) -> DataFrame:
    """Count appended raw records and sessions by feed, delivery date and event date (null if unparseable)."""
    records = union_feeds(
        warehouse.raw(feed.file_stem)
        .appended(f"{DELIVERY_DATE} date, {SESSION_KEY} string, {feed.date} string")
        .select(
            DELIVERY_DATE, SESSION_KEY, parse_day(F.col(feed.date)).alias("event_date")
        )
        for feed in FEEDS
    )
    return records.groupBy("feed", DELIVERY_DATE, "event_date").agg(
        F.datediff(DELIVERY_DATE, "event_date").alias("days_late"),
        F.count("*").alias("records"),
        F.count_distinct(SESSION_KEY).alias("sessions"),
    )
