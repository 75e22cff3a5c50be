"""Process a backlog of deliveries in order, reconciling row counts in an audit ledger."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from clickmill.feeds import DELIVERY_DATE, FEEDS, SESSIONS, Tables
from clickmill.operators.cleaning import clean_batch
from clickmill.operators.merge import INSERTED, OUTCOME, PROMOTED
from clickmill.operators.reshape import literal_frame, union_all, union_feeds
from clickmill.runtime import run_concurrently
from clickmill.sources.store import Store
from clickmill.sources.tables import Table
from clickmill.sources.warehouse import Warehouse

_COUNT_COLUMNS = (
    "raw_rows",
    "cleaned_rows",
    "orphans",
    "inserted",
    "promoted",
    "ignored",
    "table_rows",
    "flagged_rows",
)
LEDGER_SCHEMA = StructType(
    [
        StructField(DELIVERY_DATE, DateType()),
        StructField("feed", StringType()),
        *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
    ]
)


def catch_up(warehouse: Warehouse, deliveries: Tables) -> DataFrame:
    """Merge deliveries not yet in the ledger into the store, oldest first, and return the ledger.

    The backlog is cleaned in one pass, using per-delivery medians and OS lookups, and compared with the
    store in a second pass. Only the commits are sequential. Counts are read from committed data, so
    they are unaffected by an interruption between any two writes.
    """
    spark, store = warehouse.spark, warehouse.store
    ledger = Table(spark, f"{warehouse.path}/deliveries", LEDGER_SCHEMA)
    processed_dates = [
        datetime.date.fromisoformat(commit.label) for commit in ledger.commits()
    ]
    backlog = deliveries.where(~F.col(DELIVERY_DATE).isin(processed_dates))
    cleaned, raw_counts = run_concurrently(
        spark,
        lambda: clean_batch(backlog, per=[DELIVERY_DATE]),
        lambda: _sizes(backlog),
    )
    cleaned_counts = _sizes(cleaned)
    labels = {day: day.isoformat() for day, _ in raw_counts}

    def append_to_ledger(day: datetime.date) -> None:
        keys = [(day, feed.name) for feed in FEEDS]
        row_counts = [
            (*key, raw_counts.get(key, 0), cleaned_counts.get(key, 0)) for key in keys
        ]
        metrics_df = _compute_merge_metrics(store, ledger, labels[day])
        audit_df = (
            literal_frame(spark, LEDGER_SCHEMA[:4], row_counts)
            .join(metrics_df, "feed", "left")
            .fillna(0)
        )
        ignored_count = F.expr("cleaned_rows - orphans - inserted - promoted")
        ledger.append(
            audit_df.withColumn("ignored", ignored_count).to(LEDGER_SCHEMA), labels[day]
        )

    if labels:
        store.merge_backlog(cleaned, labels, after_each=append_to_ledger)
    return ledger.read()


def _sizes(tables: Tables) -> dict[tuple[datetime.date, str], int]:
    """Count rows by (delivery date, feed name), collecting at most two entries per date."""
    counts_df = (
        union_feeds(df.select(DELIVERY_DATE) for df in tables)
        .groupBy(DELIVERY_DATE, "feed")
        .count()
    )
    return {(day, feed): row_count for day, feed, row_count in counts_df.collect()}


def _compute_merge_metrics(store: Store, ledger: Table, label: str) -> DataFrame:
    """Compute per-feed change counts for the latest merge and the resulting table totals.

    If the previous merge is the last ledger entry, totals are updated incrementally. Otherwise they are recounted.
    """
    tables = (store.hits, store.sessions)
    outcome_exprs = [
        f"int({OUTCOME} = '{name}') AS {name}" for name in (INSERTED, PROMOTED)
    ]
    ledger_tail = ledger.commits()[-1:]
    is_consecutive = ledger_tail and [
        commit.label for commit in store.sessions.commits()[-2:]
    ] == [ledger_tail[0].label, label]
    previous_totals_df = ledger.scan(ledger_tail if is_consecutive else []).select(
        "feed", "table_rows", "flagged_rows"
    )
    # A promoted row replaces one with flag 0, so it increases the flagged count but not the row count.
    row_count_expr = f"int({OUTCOME} IS DISTINCT FROM '{PROMOTED}') AS table_rows"
    sources = (
        (
            table.changes(label) if is_consecutive else table.written_rows(),
            table.feed.flag,
        )
        for table in tables
    )
    count_dfs = (
        df.selectExpr(row_count_expr, f"{flag_col} AS flagged_rows")
        for df, flag_col in sources
    )
    change_dfs = (table.changes(label).selectExpr(*outcome_exprs) for table in tables)
    orphans_df = store.orphans.scan([store.orphans.find(label)]).selectExpr(
        f"'{SESSIONS.name}' AS feed", "1 AS orphans"
    )
    metrics_df = union_all(
        [
            previous_totals_df,
            union_feeds(count_dfs),
            union_feeds(change_dfs),
            orphans_df,
        ]
    )
    return metrics_df.groupBy("feed").agg(
        *(F.sum(name).alias(name) for name in metrics_df.drop("feed").columns)
    )
