"""Streaming plans that process all available input and return the output table.

When rerun with the same `work_dir`, each plan resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from clickmill.feeds import HITS, SESSIONS
from clickmill.runtime import resolve_work_folder
from clickmill.sources.dataset import BYTES_PER_MICRO_BATCH, Dataset
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming import dashboards, drops, scoring, sessions


def stream_drop_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of JSON file drops into the store, one delivery at a time."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    warehouse.store.adopt(*dataset.store_locations())
    landing_dir = dataset.restore_drops(warehouse.path)
    return drops.upsert_drops(warehouse, landing_dir).catch_up()


def stream_raw_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append incoming JSON file drops to the raw tables exactly once, and report their records' arrival lag."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    landing_dir = dataset.restore_drops(warehouse.path)
    return drops.append_drops(
        warehouse, landing_dir, maxBytesPerTrigger=BYTES_PER_MICRO_BATCH
    ).catch_up()


def stream_distinct_hits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming hits, no matter how late the duplicates arrive."""
    return sessions.distinct_hits(
        Dataset(spark, data_dir).stream(HITS), resolve_work_folder(spark, work_dir)
    ).catch_up()


def stream_session_flags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain one row per session with its hit count, conversion flag and representative hit."""
    return sessions.session_flags(
        Dataset(spark, data_dir).stream(HITS), resolve_work_folder(spark, work_dir)
    ).catch_up()


def stream_new_conversions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit each session once on its first conversion, unless it is already stored as converted."""
    dataset = Dataset(spark, data_dir)
    return sessions.new_conversions(
        dataset.stream(HITS), dataset.store(), resolve_work_folder(spark, work_dir)
    ).catch_up()


def stream_waiting_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Buffer unmatched sessions and release them when a matching hit arrives."""
    dataset = Dataset(spark, data_dir)
    return sessions.waiting_sessions(
        dataset.streams(), dataset.stored(HITS), resolve_work_folder(spark, work_dir)
    ).catch_up()


def stream_daily_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain daily volume, conversion rate and organic share, updating days as session flags go from 0 to 1."""
    return dashboards.daily_traffic(
        Dataset(spark, data_dir).streams(), resolve_work_folder(spark, work_dir)
    ).catch_up()


def stream_top_campaigns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of each day's top six campaigns by session count."""
    return dashboards.top_campaigns(
        Dataset(spark, data_dir).stream(SESSIONS), resolve_work_folder(spark, work_dir)
    ).catch_up()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor each column's null rate per delivery against its historical baseline."""
    dataset = Dataset(spark, data_dir)
    return dashboards.missing_value_monitor(
        dataset.streams(), dataset.history(), resolve_work_folder(spark, work_dir)
    ).catch_up()


def stream_conversion_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score incoming sessions with a conversion model trained on the stored visits."""
    dataset = Dataset(spark, data_dir)
    return scoring.conversion_scores(
        dataset.stream(SESSIONS), dataset.visits(), resolve_work_folder(spark, work_dir)
    ).catch_up()
