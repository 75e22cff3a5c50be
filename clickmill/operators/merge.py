"""Promote-only upserts: insert new sessions, and replace a stored row only when its flag goes from 0 to 1.

Both sides have one row per session, so these joins cannot be skewed. The stored side is the large
one. Only its key, flag and date are read, and it is not shuffled as long as the batch is small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.feeds import DELIVERY_DATE, HITS, SESSION_KEY, SESSIONS, Feed, Tables
from clickmill.operators.joins import broadcast_if_small
from clickmill.operators.reshape import union_feeds
from clickmill.runtime import materialize, materialize_tables

OUTCOME = "outcome"
INSERTED = "inserted"
PROMOTED = "promoted"
IGNORED = "ignored"
ORPHAN = "orphan"

# The only non-key columns needed to determine a merge outcome and its effect on daily totals.
STATE_COLUMNS = (HITS.date, HITS.flag, SESSIONS.date, SESSIONS.flag)


def get_affected_state(stored: Tables, batch: Tables) -> Tables:
    """Materialize the stored key, date and flag of the sessions in a materialized batch."""
    batch_ids = broadcast_if_small(
        batch.hits.select(SESSION_KEY).union(batch.sessions.select(SESSION_KEY))
    )
    states = (
        df.select(SESSION_KEY, feed.date, feed.flag) for feed, df in stored.by_feed()
    )
    return materialize_tables(
        Tables(*(df.join(batch_ids, SESSION_KEY, "left_semi") for df in states))
    )


def _join_stored(incoming: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    old_state = stored.select(SESSION_KEY, feed.flag, feed.date).toDF(
        SESSION_KEY, "old_flag", "old_date"
    )
    return incoming.join(old_state, SESSION_KEY, "left")


def _merge_outcome(feed: Feed, current_flag: Column) -> Column:
    return (
        F.when(current_flag.isNull(), INSERTED)
        .when(F.col(feed.flag) > current_flag, PROMOTED)
        .otherwise(IGNORED)
    )


def classify_changes(incoming: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """Add the stored `old_flag` and `old_date`, and the merge `outcome`, to each incoming row."""
    return _join_stored(incoming, stored, feed).withColumn(
        OUTCOME, _merge_outcome(feed, F.col("old_flag"))
    )


def classify_batch(batch: Tables, stored: Tables) -> Tables:
    """Classify both feeds. A session with neither a stored nor an incoming hit is an orphan."""
    hit_keys = (
        stored.hits.select(SESSION_KEY).union(batch.hits.select(SESSION_KEY)).distinct()
    )
    sessions = (
        classify_changes(batch.sessions, stored.sessions, SESSIONS)
        .join(hit_keys.withColumn("_has_hit", F.lit(True)), SESSION_KEY, "left")
        .withColumn(
            OUTCOME, F.when(F.col("_has_hit"), F.col(OUTCOME)).otherwise(ORPHAN)
        )
        .drop("_has_hit")
    )
    return Tables(classify_changes(batch.hits, stored.hits, HITS), sessions)


def classify_backlog(backlog: Tables, stored: Tables) -> Tables:
    """Classify several deliveries at once, as if they were merged sequentially.

    Flags never decrease, so each row is compared with the maximum flag of the stored row and the rows
    accepted from earlier deliveries. Each window partition has at most one row per delivery.
    """
    hit_arrivals = backlog.hits.select(SESSION_KEY, DELIVERY_DATE).union(
        stored.hits.selectExpr(SESSION_KEY, "DATE '0001-01-01'")
    )
    first_hits = hit_arrivals.groupBy(SESSION_KEY).agg(
        F.min(DELIVERY_DATE).alias("_first_hit")
    )
    preceding = (
        Window.partitionBy(SESSION_KEY)
        .orderBy(DELIVERY_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def classify_feed(
        incoming: DataFrame, stored_df: DataFrame, feed: Feed, is_accepted: Column
    ) -> DataFrame:
        current_flag = F.greatest(
            "old_flag", F.max(F.when(is_accepted, F.col(feed.flag))).over(preceding)
        )
        outcome = F.when(is_accepted, _merge_outcome(feed, current_flag)).otherwise(
            ORPHAN
        )
        return _join_stored(incoming, stored_df, feed).withColumn(OUTCOME, outcome)

    has_hit = F.col("_first_hit") <= F.col(DELIVERY_DATE)
    return Tables(
        classify_feed(backlog.hits, stored.hits, HITS, F.lit(True)),
        classify_feed(
            backlog.sessions.join(first_hits, SESSION_KEY, "left"),
            stored.sessions,
            SESSIONS,
            has_hit,
        ).drop("_first_hit"),
    )


def changes_of(classified: DataFrame) -> DataFrame:
    """Return the inserted and promoted rows, with their outcome."""
    return classified.where(F.col(OUTCOME).isin(INSERTED, PROMOTED)).drop(
        "old_flag", "old_date"
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes from any number of merges to `base`. Their order does not matter.

    A flag is never unset, so a session is promoted at most once and the promoted row takes precedence.
    """
    inserted, promoted = (
        changes.where(F.col(OUTCOME) == kind).select(base.columns)
        for kind in (INSERTED, PROMOTED)
    )
    return (
        base.union(inserted)
        .join(promoted.select(SESSION_KEY), SESSION_KEY, "left_anti")
        .unionByName(promoted)
    )


def promote_upsert(stored: DataFrame, incoming: DataFrame, feed: Feed) -> DataFrame:
    """Upsert a cleaned, materialized batch and return the full table."""
    matched = stored.join(
        broadcast_if_small(incoming.select(SESSION_KEY)), SESSION_KEY, "left_semi"
    )
    return apply_changes(
        stored, materialize(changes_of(classify_changes(incoming, matched, feed)))
    )


def promote_upsert_sessions(stored: Tables, batch: Tables) -> DataFrame:
    """Upsert a cleaned, materialized batch, excluding orphans, and return the full sessions table."""
    classified = classify_batch(batch, get_affected_state(stored, batch))
    return apply_changes(stored.sessions, materialize(changes_of(classified.sessions)))


def propagate_stored_flag(
    incoming: DataFrame, stored: DataFrame, feed: Feed
) -> DataFrame:
    """Set the flag on each row of a cleaned, materialized batch whose stored row is already flagged."""
    flagged = stored.where(F.col(feed.flag) == 1).join(
        broadcast_if_small(incoming.select(SESSION_KEY)), SESSION_KEY, "left_semi"
    )
    updated = _join_stored(incoming, flagged, feed).withColumn(
        feed.flag, F.greatest(feed.flag, "old_flag")
    )
    return updated.drop("old_flag", "old_date")


def preview_changes(batch: Tables, stored: Tables) -> DataFrame:
    """Return the merge outcome for each row of a cleaned batch without applying any changes."""
    classified = classify_batch(batch, get_affected_state(stored, batch))
    return union_feeds(
        df.withColumnsRenamed({feed.flag: "new_flag", feed.date: "new_date"}).select(
            SESSION_KEY, OUTCOME, "old_flag", "new_flag", "old_date", "new_date"
        )
        for feed, df in classified.by_feed()
    )
