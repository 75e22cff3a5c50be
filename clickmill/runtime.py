"""Spark runtime utilities: session setup, shared scratch storage, size checks and concurrent actions."""

import contextlib
import contextvars
import functools
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickmill.feeds import Feed, Tables
from clickmill.sources import files

SMALL_TABLE_SETTING = "spark.clickmill.smallTableBytes"
_DEFAULT_SMALL_TABLE_BYTES = 16 * 1024 * 1024

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_UNKNOWN_SIZE = 2**63 - 1

_scratch_scope: contextvars.ContextVar[contextlib.ExitStack | None] = (
    contextvars.ContextVar("scratch", default=None)
)

# Number of active `unless_set` blocks per (session, setting), across all threads.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    name: str = "clickmill", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Jobs can also run in any caller-provided session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )
    # CSV columns are intentionally read by position, so suppress Spark's per-file header warning.
    log_configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    log_configurator.setLevel(
        "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker", "ERROR"
    )
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode (all tasks in one JVM), as in tests."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _create_local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="clickmill-")


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return _create_local_scratch_folder()


def new_scratch_folder(spark: SparkSession, purpose: str) -> files.OwnedFolder:
    """Allocate a unique folder path under the cluster's shared checkpoint folder."""
    return files.OwnedFolder(spark, f"{_shared_folder(spark)}/clickmill", purpose)


def resolve_work_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the `chosen` output folder, or create a temporary one that is removed at application exit."""
    if chosen:
        return chosen
    folder = new_scratch_folder(spark, "work")
    files.make_folder(spark, folder.path)
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the planner an accurate
    size. It is removed when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "step")
    df.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


@contextlib.contextmanager
def scratch_scope() -> Iterator[Callable[..., Any]]:
    """Remove scratch tables created in this scope on exit, so they do not accumulate in long-running jobs.

    Yields `keep(function, *args)`, which calls a function so that its scratch tables outlive the scope.
    """
    outer_context = contextvars.copy_context()
    with contextlib.ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield outer_context.run


def input_bytes(df: DataFrame) -> int | None:
    """Return the total size of `df`'s input files without running a job, or None if any source's size is unknown."""
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        plan_leaves.apply(index).stats().sizeInBytes()
        for index in range(plan_leaves.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def is_small(df: DataFrame) -> bool:
    """Return whether `df`'s input is known to be within the small-table threshold, so it fits on one executor.

    Joins and generators can produce more data than they read, so materialize them before checking.
    """
    size = input_bytes(df)
    threshold = int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(_DEFAULT_SMALL_TABLE_BYTES))
    )
    return size is not None and size <= threshold


@contextlib.contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings not already set on the session, and unset each when the last block using it exits."""

    def release(name: str) -> None:
        with _ref_counts_lock:
            _ref_counts[spark, name] -= 1
            if not _ref_counts[spark, name]:
                del _ref_counts[spark, name]
                spark.conf.unset(name)

    with contextlib.ExitStack() as cleanup:
        with _ref_counts_lock:
            for name, value in settings.items():
                if _ref_counts[spark, name] or spark.conf.get(name, None) is None:
                    spark.conf.set(name, value)
                    _ref_counts[spark, name] += 1
                    cleanup.callback(release, name)
        yield


def tune_for_small_files(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Return a context manager that tunes scans and streams for folders of small files.

    By default each file has an open cost of 4 MB, so a task reads at most 32 of them, and a stream
    lists each file in a separate task. Small deliveries would otherwise produce many tiny tasks.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return unless_set(spark, settings)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Returns their results in order. If any fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def for_both(tables: Tables, step: Callable[[DataFrame, Feed], DataFrame]) -> Tables:
    """Apply a step that runs Spark actions to both feeds concurrently."""
    actions = [functools.partial(step, df, feed) for feed, df in tables.by_feed()]
    return Tables(*run_concurrently(tables.hits.sparkSession, *actions))


def materialize_tables(tables: Tables, partition_by: Sequence[str] = ()) -> Tables:
    """Materialize both tables concurrently."""
    return for_both(tables, lambda df, _: materialize(df, partition_by))
