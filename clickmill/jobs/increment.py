"""Incremental load: ingest JSON drops into the raw tables and merge them into the store.

Batch and streaming jobs share a ledger of merged files and never reopen a file listed in it. Each merge is labelled
with a fingerprint of its files and recorded in the ledger last, so rerunning an interrupted job finds the same files
and skips completed writes.
"""

import datetime
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickmill.feeds import DELIVERY_DATE, FEEDS, DEFAULT_RULES, Feed, Rules, Tables
from clickmill.operators.cleaning import clean_batch, fit_fillers
from clickmill.operators.reshape import union_all
from clickmill.runtime import materialize, run_concurrently, scratch_scope
from clickmill.sources import json_drops
from clickmill.sources.database import Database
from clickmill.sources.warehouse import Warehouse

# Two deliveries may use the same file name.
_INPUT_ORDER = ("file_path", DELIVERY_DATE, "record_no")


class Increment(NamedTuple):
    """A list of drops, parsed and cleaned as one batch."""

    drops: DataFrame
    parsed: DataFrame
    fillers: Tables
    cleaned: Tables


def parse_drops(
    drops_df: DataFrame, inbox: str, strict: bool = False, stop_at_empty: bool = False
) -> DataFrame:
    """Read, parse and validate a materialized list of drops once, for reuse by downstream steps.

    If `strict`, a malformed file raises `BrokenDropError` before anything is written to the warehouse. With
    `stop_at_empty`, parsing of each file stops at its first date without records.
    """
    parsed = materialize(
        json_drops.unpack(json_drops.read_bodies(drops_df, inbox), stop_at_empty)
    )
    malformed_files = (
        json_drops.broken_files(parsed).select("file_path").take(5) if strict else []
    )
    if malformed_files:
        raise json_drops.BrokenDropError(
            f"Broken drop files, among them {[row.file_path for row in malformed_files]}"
        )
    return parsed


def record_drops(
    warehouse: Warehouse,
    parsed: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    label: str | None = None,
    unrelated: Container[str] = (),
) -> None:
    """Append accepted records to the raw tables and quarantine malformed files, writing each file only once."""
    appends = [
        (warehouse.raw(feed.file_stem), json_drops.accepted_records(parsed, feed))
        for feed in feeds
    ]
    appends.append((warehouse.broken_drops, json_drops.broken_files(parsed)))
    run_concurrently(
        warehouse.spark,
        *(partial(table.append_files, df, label, unrelated) for table, df in appends),
    )


def ingest_feed(
    warehouse: Warehouse,
    inbox: str,
    feed: Feed,
    strict: bool = False,
    stop_at_empty: bool = False,
) -> DataFrame:
    """Append one feed's drops to its raw table, and write and return them as the `new_<feed>` snapshot."""
    parsed = parse_drops(
        materialize(json_drops.list_drops(warehouse.spark, inbox, [feed])),
        inbox,
        strict,
        stop_at_empty,
    )
    records_df = json_drops.accepted_records(parsed, feed).select(
        *json_drops.RECORD_ORDER, *feed.raw.names
    )
    snapshot_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.snapshot(f"new_{feed.name}").replace(records_df),
        lambda: record_drops(warehouse, parsed, [feed]),
    )
    return snapshot_df


def load_increment(
    warehouse: Warehouse,
    inbox: str,
    strict: bool = False,
    stop_at_empty: bool = False,
    rules: Rules = DEFAULT_RULES,
    database: Database | None = None,
) -> None:
    """Ingest unmerged drops, clean them as one batch and merge them into the store and the optional `database`.

    Medians and OS lookups are fitted on this batch only. A rerun resumes an interrupted job and is otherwise a no-op.
    """
    drops_df = _find_unmerged_drops(
        warehouse, json_drops.list_drops(warehouse.spark, inbox)
    )
    if not drops_df.isEmpty():
        merge_increment(
            warehouse,
            prepare_increment(drops_df, inbox, strict, stop_at_empty, rules),
            database,
        )


def prepare_increment(
    drops_df: DataFrame,
    inbox: str,
    strict: bool = False,
    stop_at_empty: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> Increment:
    """Parse and clean a batch of drops without accessing a warehouse."""
    parsed = parse_drops(drops_df, inbox, strict, stop_at_empty)
    records = _get_accepted_records(parsed)
    imputation_values = fit_fillers(records, _INPUT_ORDER)
    return Increment(
        drops_df,
        parsed,
        imputation_values,
        clean_batch(records, _INPUT_ORDER, rules=rules, fillers=imputation_values),
    )


def reclean_increment(increment: Increment, rules: Rules) -> Increment:
    """Clean a prepared batch with different rules, reusing its parsed records and imputation values."""
    cleaned = clean_batch(
        _get_accepted_records(increment.parsed),
        _INPUT_ORDER,
        rules=rules,
        fillers=increment.fillers,
    )
    return increment._replace(cleaned=cleaned)


def merge_increment(
    warehouse: Warehouse, increment: Increment, database: Database | None = None
) -> None:
    """Ingest and merge a prepared batch, then record its files in the ledger."""

    def merge(label: str) -> None:
        warehouse.store.merge(increment.cleaned, label)
        if database:
            database.load(increment.cleaned, atomic=True)

    _ingest_and_merge(warehouse, increment.drops, increment.parsed, merge)


def merge_deliveries(
    warehouse: Warehouse,
    drops_df: DataFrame,
    inbox: str,
    max_bytes: int,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Ingest the unmerged files in `drops_df` and merge them one delivery at a time, oldest first.

    Whole deliveries are parsed and cleaned in batches of up to `max_bytes`, using per-delivery medians and OS
    lookups. An interruption loses at most one batch of work. If files arrive late for the latest merged delivery,
    it is recleaned in full and its merge is amended. Late files for earlier deliveries are merged separately.
    """
    drops_df = _find_unmerged_drops(warehouse, drops_df)
    label = F.concat(
        F.col(DELIVERY_DATE).cast("string"), F.lit("@"), _batch_fingerprint(warehouse)
    )
    for labels in _batch_deliveries(
        sorted(drops_df.groupBy(DELIVERY_DATE).agg(label, F.sum("size")).collect()),
        max_bytes,
    ):
        with scratch_scope():
            _merge_delivery_batch(
                warehouse,
                drops_df.where(F.col(DELIVERY_DATE).isin(list(labels))),
                inbox,
                labels,
                rules,
            )


def _batch_deliveries(
    deliveries: Sequence[Row], max_bytes: int
) -> Iterator[dict[datetime.date, str]]:
    labels, batch_bytes = {}, 0
    for day, label, delivery_bytes in deliveries:
        if labels and batch_bytes + delivery_bytes > max_bytes:
            yield labels
            labels, batch_bytes = {}, 0
        labels[day], batch_bytes = label, batch_bytes + delivery_bytes
    if labels:
        yield labels


def _merge_delivery_batch(
    warehouse: Warehouse,
    drops_df: DataFrame,
    inbox: str,
    labels: Mapping[datetime.date, str],
    rules: Rules,
) -> None:
    parsed = parse_drops(drops_df, inbox)
    earliest_date = min(labels)
    records = _get_accepted_records(parsed)
    amend = any(
        commit.label.startswith(f"{earliest_date}@")
        for commit in warehouse.store.sessions.live()[-1:]
    )
    if amend:
        records = Tables(
            *(
                union_all([df, _read_merged_records(warehouse, feed, earliest_date)])
                for feed, df in records.by_feed()
            )
        )

    def merge(_: str) -> None:
        warehouse.store.merge_backlog(
            clean_batch(records, _INPUT_ORDER, [DELIVERY_DATE], rules=rules),
            labels,
            amend=amend,
        )

    _ingest_and_merge(warehouse, drops_df, parsed, merge)


def _ingest_and_merge(
    warehouse: Warehouse,
    drops_df: DataFrame,
    parsed: DataFrame,
    merge_fn: Callable[[str], None],
) -> None:
    """Ingest the drops concurrently with `merge_fn(label)`, then record them in the ledger under the same label."""
    ledger, [label] = (
        warehouse.merged_files(),
        drops_df.agg(_batch_fingerprint(warehouse)).first(),
    )
    committed_labels = {commit.label for commit in ledger.commits()}
    run_concurrently(
        warehouse.spark,
        partial(merge_fn, label),
        partial(record_drops, warehouse, parsed, FEEDS, label, committed_labels),
    )
    ledger.append(drops_df.to(json_drops.FILE_IDENTITY), label)


def _get_accepted_records(parsed: DataFrame) -> Tables:
    return Tables(*(json_drops.accepted_records(parsed, feed) for feed in FEEDS))


def _read_merged_records(
    warehouse: Warehouse, feed: Feed, day: datetime.date
) -> DataFrame:
    """Read a delivery's merged records from the raw table, since its files may no longer be in the inbox."""
    raw_df = warehouse.raw(feed.file_stem).appended(
        f"file_path string, {DELIVERY_DATE} date, record_no int, {feed.raw.toDDL()}"
    )
    merged_files_df = warehouse.merged_files().read()
    return raw_df.where(F.col(DELIVERY_DATE) == day).join(
        merged_files_df, ["file_path", DELIVERY_DATE], "left_semi"
    )


def _find_unmerged_drops(warehouse: Warehouse, drops_df: DataFrame) -> DataFrame:
    return materialize(
        drops_df.join(
            warehouse.merged_files().read(), json_drops.FILE_IDENTITY.names, "left_anti"
        )
    )


def _batch_fingerprint(warehouse: Warehouse) -> Column:
    """Return an aggregate expression that fingerprints a set of drops, scoped to the current historical load."""
    file_hash = F.xxhash64(
        F.lit(warehouse.merged_files().path.rpartition("/")[2]),
        *json_drops.FILE_IDENTITY.names,
    )
    return F.hex(F.xxhash64(F.sum(file_hash.cast("decimal(38)"))))
