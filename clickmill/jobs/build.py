"""End-to-end warehouse build: a historical load followed by an incremental load of the JSON drops."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from clickmill.feeds import DEFAULT_RULES, Rules
from clickmill.jobs.history import load_history, read_history, prepare_shared_history
from clickmill.jobs.increment import (
    Increment,
    load_increment,
    merge_increment,
    prepare_increment,
    reclean_increment,
)
from clickmill.runtime import materialize, run_concurrently
from clickmill.sources.json_drops import list_drops
from clickmill.sources.store import HISTORY_LABEL
from clickmill.sources.warehouse import Warehouse


def build_warehouse(
    spark: SparkSession,
    *,
    csv_folder: str | None,
    inbox: str,
    location: str,
    hits_snapshot: str | None = None,
    sessions_snapshot: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
    variants: Mapping[str, Rules] | None = None,
) -> Warehouse:
    """Load historical data into the warehouse at `location`, then merge the inbox's drops as one batch.

    A feed without a snapshot is read from the CSV files, which are optional if both snapshots are given. A rerun
    skips a completed historical load and already merged drops, so it also resumes an interrupted job. If `strict`,
    an invalid historical date or a malformed drop fails the job.

    `variants` maps additional locations to cleaning rules, and a full warehouse is built at each. Rule-independent
    work runs only once: listing and parsing the drops, and fitting the medians and OS lookups.
    """
    warehouse = Warehouse(spark, location)
    targets = {warehouse: rules} | {
        Warehouse(spark, path): rule_set for path, rule_set in (variants or {}).items()
    }
    pending: dict[Warehouse, Rules] = {}
    for target, rule_set in targets.items():
        if target.store.has_finished(HISTORY_LABEL):
            load_increment(target, inbox, strict, rules=rule_set)
        else:
            pending[target] = rule_set
    if not pending:
        return warehouse

    def load_histories() -> None:
        histories = [
            read_history(target, csv_folder, hits_snapshot, sessions_snapshot)
            for target in pending
        ]
        shared = (
            prepare_shared_history(histories[0], pending.values())
            if len(pending) > 1
            else None
        )
        loads = (
            partial(
                load_history,
                target,
                history,
                csv_folder,
                strict,
                pending[target],
                shared,
            )
            for target, history in zip(pending, histories, strict=True)
        )
        run_concurrently(spark, *loads)

    def prepare_increments() -> list[Increment]:
        first_rule_set, *other_rule_sets = pending.values()
        increment = prepare_increment(
            materialize(list_drops(spark, inbox)), inbox, strict, rules=first_rule_set
        )
        return [
            increment,
            *(reclean_increment(increment, rule_set) for rule_set in other_rule_sets),
        ]

    _, increments = run_concurrently(spark, load_histories, prepare_increments)
    run_concurrently(
        spark,
        *(
            partial(merge_increment, *pair)
            for pair in zip(pending, increments, strict=True)
        ),
    )
    return warehouse
