"""Incrementally refresh published daily totals without re-aggregating the whole store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.feeds import Tables
from clickmill.operators import merge
from clickmill.operators.totals import apply_count_deltas
from clickmill.reports import traffic
from clickmill.sources.tables import Table


def publish_daily_totals(totals_table: Table, store: Tables) -> DataFrame:
    """Overwrite the published table with the store's daily session, conversion and organic session counts."""
    return totals_table.replace(traffic.daily_totals(store.joined()))


def refresh_daily_totals(
    totals_table: Table, store: Tables, batch: Tables
) -> DataFrame:
    """Update the totals published for `store` to reflect merging a cleaned `batch` into it.

    Only sessions in the batch can change, so their pre-merge counts are subtracted and their post-merge
    counts are added. A promoted hit can move to another day, and a day left without sessions is removed.
    Returns the days that changed, with each count before and after.
    """
    affected = merge.get_affected_state(store, batch)
    changes = map(merge.changes_of, merge.classify_batch(batch, affected))
    merged = Tables(*map(merge.apply_changes, affected, changes))

    before = totals_table.read()
    removed, added = (
        traffic.to_visit_counts(state.joined(), "hit_date")
        for state in (affected, merged)
    )
    after = totals_table.replace(
        apply_count_deltas(before, removed, added, ["hit_date"], traffic.COUNT_COLUMNS)
    )

    comparison = before.alias("before").join(after.alias("after"), "hit_date", "full")
    count_columns = [
        F.coalesce(f"{state}.{name}", F.lit(0)).alias(f"{name}_{state}")
        for name in traffic.COUNT_COLUMNS
        for state in ("before", "after")
    ]
    return comparison.select("hit_date", *count_columns).where(
        " OR ".join(f"{name}_before != {name}_after" for name in traffic.COUNT_COLUMNS)
    )
