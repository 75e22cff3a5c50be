"""Plans that merge the parsed increments into the stored tables, or preview the changes."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.feeds import HITS, SESSION_KEY, SESSIONS, Feed
from clickmill.jobs.catch_up import catch_up
from clickmill.jobs.refresh import publish_daily_totals, refresh_daily_totals
from clickmill.operators import cleaning, merge
from clickmill.operators.reshape import union_feeds
from clickmill.reports.cleaning_audits import find_rebuild_drift
from clickmill.runtime import (
    for_both,
    materialize,
    run_concurrently,
    resolve_work_folder,
)
from clickmill.sources.dataset import Dataset
from clickmill.sources.warehouse import Warehouse


def flag_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Snapshot the key and flag of every stored row for comparison with the next increment."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))

    def save_flags(df: DataFrame, feed: Feed) -> DataFrame:
        return warehouse.snapshot(f"flags_{feed.name}").replace(
            df.select(SESSION_KEY, feed.flag)
        )

    return union_feeds(
        flags.toDF(SESSION_KEY, "flag")
        for flags in for_both(dataset.store(), save_flags)
    )


def carry_conversion_flag(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Propagate stored conversion flags to the cleaned new hits, and snapshot the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    incoming = materialize(cleaning.clean_hits(dataset.new(HITS)))
    return warehouse.snapshot("prepared_hits").replace(
        merge.propagate_stored_flag(incoming, dataset.stored(HITS), HITS)
    )


def carry_organic_flag(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Propagate stored organic flags to the cleaned new sessions, and snapshot the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    incoming = materialize(cleaning.clean_sessions(dataset.new(SESSIONS)))
    return warehouse.snapshot("prepared_sessions").replace(
        merge.propagate_stored_flag(incoming, dataset.stored(SESSIONS), SESSIONS)
    )


def upsert_hits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new hits, replacing a stored row only when its conversion flag changes from 0 to 1."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    incoming = materialize(cleaning.clean_hits(dataset.new(HITS)))
    return warehouse.store.hits.replace(
        merge.promote_upsert(dataset.stored(HITS), incoming, HITS)
    )


def upsert_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new sessions that have a hit, replacing a stored row only when its organic flag changes from 0 to 1."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    batch = cleaning.clean_batch(
        dataset.increments(), columns=[*merge.STATE_COLUMNS, *SESSIONS.clean.names]
    )
    return warehouse.store.sessions.replace(
        merge.promote_upsert_sessions(dataset.store(), batch)
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, classifying each cleaned new row as inserted, promoted, ignored or orphan."""
    dataset = Dataset(spark, data_dir)
    return merge.preview_changes(
        cleaning.clean_batch(dataset.increments(), columns=merge.STATE_COLUMNS),
        dataset.store(),
    )


def catch_up_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge deliveries sequentially, skipping those already processed, and return the ledger of row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    warehouse.store.adopt(*dataset.store_locations())
    return catch_up(warehouse, dataset.increments())


def daily_traffic_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the store's daily totals, refresh them from the increments, and return the days that changed."""
    dataset = Dataset(spark, data_dir)
    totals_snapshot = Warehouse(spark, resolve_work_folder(spark, work_dir)).snapshot(
        "daily_totals"
    )
    batch, _ = run_concurrently(
        spark,
        lambda: cleaning.clean_batch(dataset.increments(), columns=merge.STATE_COLUMNS),
        lambda: publish_daily_totals(totals_snapshot, dataset.store()),
    )
    return refresh_daily_totals(totals_snapshot, dataset.store(), batch)


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that differ between an incremental build and a full rebuild, to show when a rebuild is needed."""
    dataset = Dataset(spark, data_dir)
    return find_rebuild_drift(dataset.history(), dataset.increments())
