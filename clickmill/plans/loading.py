"""Plans that land, load and export data.

With `strict`, invalid input fails the plan instead of being quarantined. With `stop_at_empty`, reading
each JSON drop stops at its first date with no records.
"""

from pyspark.sql import DataFrame, SparkSession

from clickmill.feeds import HITS, SESSION_KEY, SESSIONS, DEFAULT_RULES, Rules
from clickmill.jobs import landing
from clickmill.jobs.analysis import export_store
from clickmill.jobs.build import build_warehouse
from clickmill.jobs.history import load_history, read_history
from clickmill.jobs.increment import ingest_feed, load_increment
from clickmill.reports import drop_audits
from clickmill.reports.cleaning_audits import diff_stores
from clickmill.runtime import run_concurrently, resolve_work_folder
from clickmill.sources.database import Database
from clickmill.sources.dataset import Dataset
from clickmill.sources.warehouse import Warehouse

JDBC_URL_SETTING = "spark.clickmill.jdbc.url"

# Count only form submissions as conversions, treat social traffic as organic, parse dd.MM.yyyy dates
# and preserve valid OS values.
REVISED_RULES = Rules(
    keywords=("submit_click", "submit_success"),
    media=("organic", "organic_social", "(none)"),
    date_formats=("dd.MM.yyyy",),
    only_missing_os=True,
)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a store from the history, merge all JSON drops into it, and return hits left-joined to sessions."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    csv_folder, inbox = run_concurrently(
        spark,
        lambda: dataset.restore_csv(folder),
        lambda: dataset.restore_drops(folder),
    )
    warehouse = build_warehouse(
        spark,
        csv_folder=csv_folder,
        hits_snapshot=dataset.location("hits_raw"),
        sessions_snapshot=dataset.location("sessions_raw"),
        inbox=inbox,
        location=folder,
        strict=strict,
    )
    return warehouse.store.read().joined("left")


def rule_change_rebuild(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = REVISED_RULES,
) -> DataFrame:
    """Build one store with the default rules and another with `rules`, and list the rows that differ."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    inputs = {
        "hits_snapshot": dataset.location("hits_raw"),
        "sessions_snapshot": dataset.location("sessions_raw"),
    }
    inputs |= {"csv_folder": None, "inbox": dataset.restore_drops(folder)}

    revised = Warehouse(spark, f"{folder}/new")
    baseline = build_warehouse(
        spark,
        **inputs,
        location=f"{folder}/old",
        rules=DEFAULT_RULES,
        variants={revised.path: rules},
    )
    return diff_stores(baseline.store.read(), revised.store.read())


def history_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land the CSV files, load the cleaned history into a store, and return hits left-joined to sessions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    load_history(
        warehouse, dataset.history(), dataset.restore_csv(warehouse.path), strict
    )
    return warehouse.store.read().joined("left")


def csv_history_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load a store directly from the CSV files in line order, for historical data that has no snapshots."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    raw_tables = read_history(
        warehouse,
        dataset.restore_csv(warehouse.path),
        allow_empty=not warehouse.store.is_loaded(),
    )
    load_history(warehouse, raw_tables)
    return warehouse.store.read().joined("left")


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
    stop_at_empty: bool = False,
) -> DataFrame:
    """Merge all JSON drops into the stored tables as one batch, and return hits left-joined to sessions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    warehouse.store.adopt(*dataset.store_locations())
    inbox = dataset.restore_drops(warehouse.path)
    load_increment(warehouse, inbox, strict, stop_at_empty)
    return warehouse.store.read().joined("left")


def raw_csv_landing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the CSV files in raw tables with inferred schemas, and return each column's type and counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    return landing.profile_landed_tables(
        spark, landing.land_csv_folder(warehouse, dataset.restore_csv(warehouse.path))
    )


def csv_hits_typed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the hit CSV files into a snapshot using the declared schema."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    return landing.snapshot_csv_feed(
        warehouse, dataset.restore_csv(warehouse.path, HITS.file_stem), HITS
    )


def csv_sessions_typed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the session CSV files into a snapshot using the declared schema."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    return landing.snapshot_csv_feed(
        warehouse, dataset.restore_csv(warehouse.path, SESSIONS.file_stem), SESSIONS
    )


def ingest_hit_drops(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
    stop_at_empty: bool = False,
) -> DataFrame:
    """Append complete hit records from the JSON drops to the raw table, and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    inbox = dataset.restore_drops(warehouse.path, HITS.file_stem)
    return ingest_feed(warehouse, inbox, HITS, strict, stop_at_empty)


def ingest_session_drops(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
    stop_at_empty: bool = False,
) -> DataFrame:
    """Append complete session records from the JSON drops to the raw table, and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    inbox = dataset.restore_drops(warehouse.path, SESSIONS.file_stem)
    return ingest_feed(warehouse, inbox, SESSIONS, strict, stop_at_empty)


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a load would ignore each JSON drop, reject it as malformed or skip some of its records."""
    return drop_audits.audit_files(Dataset(spark, data_dir).drop_files())


def drop_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per delivery by counting missing required keys and unexpected keys in the records."""
    return drop_audits.audit_key_drift(Dataset(spark, data_dir).drop_files())


def export_tables_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export both stored tables to CSV losslessly, and return the full outer join of the exports."""
    return export_store(
        Dataset(spark, data_dir).store(), resolve_work_folder(spark, work_dir)
    ).joined("full")


def database_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the stored tables into a relational database, and read back the keys and flags.

    If `database` is omitted, the URL in `spark.clickmill.jdbc.url` is used. If neither is set, a
    single-process session falls back to an embedded database in the work folder.
    """
    if database is None:
        url = spark.conf.get(JDBC_URL_SETTING, None)
        database = (
            Database(spark, url)
            if url
            else Database.embedded(
                spark, f"{resolve_work_folder(spark, work_dir)}/database"
            )
        )
    database.load(Dataset(spark, data_dir).store())
    return (
        database.tables()
        .joined("left")
        .select(SESSION_KEY, "hit_date", "target", "utm_campaign", "organic_traff")
    )
