"""Live hit and session tables built from streams of raw incremental data.

A visit can resume at any time, so these queries use no watermark and never drop late data. All state
is managed by built-in aggregations: its size per key is fixed, and map-side aggregation reduces hot keys
before the shuffle. Results are independent of micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.feeds import DELIVERY_DATE, HITS, SESSION_KEY, ROW_NO, Tables
from clickmill.functions.flags import conversion_flag
from clickmill.functions.parsing import missing_to_null
from clickmill.operators.joins import broadcast_if_small
from clickmill.operators.reshape import union_all
from clickmill.streaming.sinks import LiveTable, append_rows, upsert_rows

_ANNOUNCEMENT_SCHEMA = f"{SESSION_KEY} string, kind string, stored_date date, client_id string, utm_campaign string"
_WAITING_SCHEMA = f"{SESSION_KEY} string, session_delivery date, hit_delivery date, status string, days_waited int"


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate, so a heavily repeated row would cause data skew.
    Aggregating removes duplicates before the shuffle. In a stream, `current_timestamp` is the batch
    timestamp, even on replay, so a row is new if its first-seen and last-seen timestamps are equal.
    """
    timestamped_df = stream.withColumn("_seen", F.current_timestamp())
    deduplicated_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_is_new")
    )
    return deduplicated_df.where("_is_new").drop("_is_new")


def distinct_hits(hits: DataFrame, output_dir: str) -> LiveTable:
    """Deduplicate hits on all raw columns and append them to a table."""
    normalized_df = hits.select(
        *(missing_to_null(field).alias(field.name) for field in HITS.raw)
    )
    return append_rows(deduplicate_stream(normalized_df), output_dir)


def session_flags(hits: DataFrame, output_dir: str) -> LiveTable:
    """Track each session's hit count, conversion flag and first converting hit (or first hit if none converted)."""
    flagged_df = hits.where(F.isnotnull(SESSION_KEY)).withColumn(
        "target", conversion_flag()
    )
    hit_struct = F.struct("target", ROW_NO, "hit_page_path", "event_action")
    sessions = flagged_df.groupBy(SESSION_KEY).agg(
        F.count("*").alias("hits"),
        F.min_by(hit_struct, F.struct(-F.col("target"), ROW_NO)).alias("hit"),
        F.max(DELIVERY_DATE).alias("last_delivery"),
    )
    return upsert_rows(
        sessions.select(SESSION_KEY, "hits", "hit.*", "last_delivery"),
        output_dir,
        [SESSION_KEY],
    )


def new_conversions(hits: DataFrame, store: Tables, output_dir: str) -> LiveTable:
    """Emit an event when a session first converts, unless it is already marked as converted in the store."""
    converted_ids = hits.where(
        F.isnotnull(SESSION_KEY) & (conversion_flag() == 1)
    ).select(SESSION_KEY)
    return append_rows(
        deduplicate_stream(converted_ids),
        output_dir,
        partial(_build_announcements, store),
        _ANNOUNCEMENT_SCHEMA,
    )


def _build_announcements(store: Tables, converted: DataFrame) -> DataFrame:
    session_ids = broadcast_if_small(converted)
    hits, sessions = (
        table.join(session_ids, SESSION_KEY, "left_semi") for table in store
    )
    return (
        converted.join(hits, SESSION_KEY, "left")
        .where(~F.col("target").eqNullSafe(1))
        .join(sessions, SESSION_KEY, "left")
        .select(
            SESSION_KEY,
            F.when(F.isnull("target"), "new").otherwise("promoted").alias("kind"),
            F.col("hit_date").alias("stored_date"),
            "client_id",
            "utm_campaign",
        )
    )


def waiting_sessions(
    streams: Tables, stored_hits: DataFrame, output_dir: str
) -> LiveTable:
    """Track each session's hit arrival status: `stored`, `on_time`, `released` (late hit) or `waiting` (no hit yet).

    The two streams are unioned and aggregated to two dates per session, because a stream-stream join
    would keep every row from both sides in state indefinitely.
    """
    arrivals = union_all(
        [
            streams.sessions.select(
                SESSION_KEY, F.col(DELIVERY_DATE).alias("session_delivery")
            ),
            streams.hits.select(
                SESSION_KEY, F.col(DELIVERY_DATE).alias("hit_delivery")
            ),
        ]
    )
    first_arrivals = (
        arrivals.where(F.isnotnull(SESSION_KEY))
        .groupBy(SESSION_KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("session_delivery", "hit_delivery"))
        )
        .where(F.isnotnull("session_delivery"))
    )
    return upsert_rows(
        first_arrivals,
        output_dir,
        [SESSION_KEY],
        partial(_with_status, stored_hits),
        _WAITING_SCHEMA,
    )


def _with_status(stored_hits: DataFrame, changed: DataFrame) -> DataFrame:
    stored_ids = stored_hits.select(SESSION_KEY).join(
        broadcast_if_small(changed.select(SESSION_KEY)), SESSION_KEY, "left_semi"
    )
    delay_days = F.datediff("hit_delivery", "session_delivery")
    is_stored = F.col("is_stored")
    status = (
        F.when(is_stored, "stored")
        .when(delay_days.isNull(), "waiting")
        .when(delay_days <= 0, "on_time")
        .otherwise("released")
    )
    return changed.join(
        stored_ids.withColumn("is_stored", F.lit(True)), SESSION_KEY, "left"
    ).select(
        *changed.columns,
        status.alias("status"),
        F.when(is_stored | (delay_days <= 0), 0)
        .otherwise(delay_days)
        .alias("days_waited"),
    )
