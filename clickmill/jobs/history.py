"""Historical load: build a new store from the raw feeds."""

from collections.abc import Collection
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickmill.feeds import HITS, SESSIONS, DEFAULT_RULES, Feed, Rules, Tables
from clickmill.jobs.landing import land_csv_folder, read_csv_feed
from clickmill.operators.cleaning import clean, fit_fillers, has_invalid_date
from clickmill.runtime import for_both, materialize, run_concurrently
from clickmill.sources.snapshots import read_raw_snapshot
from clickmill.sources.store import HISTORY_LABEL
from clickmill.sources.warehouse import Warehouse


class UnreadableDateError(ValueError):
    """Raised when a raw row's date is not a valid calendar date in an accepted format."""


class SharedHistory(NamedTuple):
    """Results reused across rule sets: imputation values and rows whose date is invalid under any rule set."""

    fillers: Tables
    odd_dates: Tables


def require_readable_dates(
    raw: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> None:
    """Raise `UnreadableDateError` with a sample value if any raw row has an invalid date."""
    invalid_row = raw.where(has_invalid_date(feed, rules)).select(feed.date).first()
    if invalid_row:
        raise UnreadableDateError(
            f"Unreadable {feed.date} among the {feed.name}: {invalid_row[0]!r}"
        )


def clean_to_snapshot(
    warehouse: Warehouse,
    raw: DataFrame,
    feed: Feed,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean one feed, write it to the `cleaned_<feed>` snapshot and return the result.

    Rows with invalid dates are quarantined or, if `strict`, fail the job before any writes.
    """
    if strict:
        require_readable_dates(raw, feed, rules)
    return warehouse.snapshot(f"cleaned_{feed.name}").replace(
        _clean(warehouse, rules, raw, feed)
    )


def read_history(
    warehouse: Warehouse,
    csv_folder: str,
    hits_snapshot: str | None = None,
    sessions_snapshot: str | None = None,
    allow_empty: bool = False,
) -> Tables:
    """Read each raw feed from its Parquet snapshot if given, otherwise from its CSV files.

    Unless `allow_empty`, raise `FileNotFoundError` if there are no CSV records, so a wrong path cannot empty the store.
    """

    def read_feed(feed: Feed, snapshot_path: str | None) -> DataFrame:
        if snapshot_path:
            return read_raw_snapshot(warehouse.spark, snapshot_path, feed)
        df = materialize(read_csv_feed(warehouse, csv_folder, feed))
        if not allow_empty and df.isEmpty():
            raise FileNotFoundError(
                f"No {feed.file_stem}.*csv file in {csv_folder} has a record."
            )
        return df

    reads = [
        partial(read_feed, HITS, hits_snapshot),
        partial(read_feed, SESSIONS, sessions_snapshot),
    ]
    return Tables(*run_concurrently(warehouse.spark, *reads))


def prepare_shared_history(raw: Tables, rule_sets: Collection[Rules]) -> SharedHistory:
    """Precompute imputation values and invalid-date rows so `load_history` does not repeat the scans per rule set."""

    def find_invalid_dates(df: DataFrame, feed: Feed) -> DataFrame:
        return materialize(
            df.where(
                reduce(or_, (has_invalid_date(feed, rules) for rules in rule_sets))
            )
        )

    tasks = partial(fit_fillers, raw), partial(for_both, raw, find_invalid_dates)
    return SharedHistory(*run_concurrently(raw.hits.sparkSession, *tasks))


def load_history(
    warehouse: Warehouse,
    raw: Tables,
    csv_folder: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
    shared: SharedHistory | None = None,
) -> None:
    """Ingest the CSV files, clean both raw feeds and overwrite the store with the result.

    Sessions without a matching hit are excluded. Rows with invalid dates are quarantined or, if `strict`,
    fail the job before any writes. The store is published last, so a loaded store implies the job completed.
    """
    spark, store = warehouse.spark, warehouse.store
    if strict:
        run_concurrently(
            spark,
            *(
                partial(require_readable_dates, df, feed, rules)
                for feed, df in raw.by_feed()
            ),
        )
    tasks = [
        lambda: store.stage(
            for_both(raw, partial(_clean, warehouse, rules, shared=shared))
        )
    ]
    if csv_folder:
        tasks.append(lambda: land_csv_folder(warehouse, csv_folder))
    staged, *_ = run_concurrently(spark, *tasks)
    store.publish(*staged, HISTORY_LABEL)


def _clean(
    warehouse: Warehouse,
    rules: Rules,
    raw: DataFrame,
    feed: Feed,
    shared: SharedHistory | None = None,
) -> DataFrame:
    quarantine = warehouse.quarantine(f"unreadable_dates_{feed.name}")
    imputation_values, candidates_df = (
        (shared.fillers, getattr(shared.odd_dates, feed.name))
        if shared
        else (None, raw)
    )
    cleaned_df, _ = run_concurrently(
        warehouse.spark,
        lambda: clean(raw, feed, rules=rules, fillers=imputation_values),
        lambda: quarantine.replace(candidates_df.where(has_invalid_date(feed, rules))),
    )
    return cleaned_df
