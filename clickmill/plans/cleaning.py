"""Plans that clean the raw feeds, impute missing values and audit the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.feeds import HITS, SESSION_KEY, ROW_NO, SESSIONS, Rules, Tables
from clickmill.functions.flags import valid_os
from clickmill.functions.parsing import nan_to_null
from clickmill.jobs.history import clean_to_snapshot
from clickmill.operators import cleaning
from clickmill.operators.imputation import fill_by_weighted_sampling, fill_with_medians
from clickmill.operators.joins import lookup_join
from clickmill.operators.medians import approximate_medians
from clickmill.operators.reshape import union_feeds
from clickmill.reports import cleaning_audits
from clickmill.runtime import for_both, run_concurrently, resolve_work_folder
from clickmill.sources.dataset import Dataset
from clickmill.sources.warehouse import Warehouse


def clean_hits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean and snapshot the raw hits: one complete row per session, with imputed times and a conversion flag."""
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    return clean_to_snapshot(
        warehouse, Dataset(spark, data_dir).raw(HITS), HITS, strict
    )


def clean_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean and snapshot the raw sessions: one complete row per session, with the device OS and an organic flag."""
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    return clean_to_snapshot(
        warehouse, Dataset(spark, data_dir).raw(SESSIONS), SESSIONS, strict
    )


def clean_with_history_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the increments with saved historical medians and OS lookup, so imputation is batch-independent."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    medians, os_lookup = run_concurrently(
        spark,
        lambda: warehouse.snapshot("hit_time_medians").replace(
            cleaning.fit_medians(dataset.raw(HITS))
        ),
        lambda: warehouse.snapshot("os_lookup").replace(
            cleaning.fit_os_lookup(dataset.raw(SESSIONS))
        ),
    )
    hits = cleaning.clean_hits(dataset.new(HITS), medians=medians)
    sessions = cleaning.clean_sessions(dataset.new(SESSIONS), os_lookup=os_lookup)
    return Tables(hits, sessions).joined("full")


def impute_hit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hit times with the exact category median, keeping every hit and flagging imputed rows."""
    hits = (
        Dataset(spark, data_dir).raw(HITS).select(ROW_NO, cleaning.CATEGORY, "hit_time")
    )
    return fill_with_medians(
        hits, cleaning.fit_medians(hits), [cleaning.CATEGORY], "hit_time"
    )


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits with missing times, imputed with the approximate category median to save a scan."""
    hits = (
        Dataset(spark, data_dir).raw(HITS).select(ROW_NO, cleaning.CATEGORY, "hit_time")
    )
    hits_missing_time = hits.where(nan_to_null(F.col("hit_time")).isNull())
    medians = approximate_medians(hits, [cleaning.CATEGORY], "hit_time")
    return lookup_join(hits_missing_time, medians, [cleaning.CATEGORY]).select(
        ROW_NO,
        cleaning.CATEGORY,
        F.coalesce("known", F.lit(0)).alias("known_times"),
        F.col("median").alias("hit_time"),
    )


def fill_missing_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute only missing OS values by device category and brand, and record the source of each value."""
    sessions = Dataset(spark, data_dir).raw(SESSIONS)
    imputed = cleaning.prepare_sessions(
        sessions, cleaning.fit_os_lookup(sessions), rules=Rules(only_missing_os=True)
    )
    os_source = (
        F.when(valid_os().isNotNull(), "own")
        .when(F.isnotnull("device_os_y"), "peer")
        .otherwise("none")
    )
    return imputed.select(
        ROW_NO, SESSION_KEY, "device_os_y", os_source.alias("os_source")
    )


def keyword_weighted_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing search keywords by deterministic weighted sampling from the three most frequent values."""
    keywords = Dataset(spark, data_dir).raw(SESSIONS).select(ROW_NO, "utm_keyword")
    return fill_by_weighted_sampling(keywords, "utm_keyword", ROW_NO)


def device_os_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the OS assigned to each device category and brand, and how many valid values it overwrites."""
    return cleaning_audits.audit_os_assignments(Dataset(spark, data_dir).raw(SESSIONS))


def cleaning_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows rejected by the history load, and list each with its rejection reason."""
    warehouse = Warehouse(spark, resolve_work_folder(spark, work_dir))
    rejected = cleaning_audits.find_rejected_rows(Dataset(spark, data_dir).history())
    quarantined = for_both(
        rejected,
        lambda df, feed: warehouse.quarantine(f"rejected_{feed.name}").replace(df),
    )
    return union_feeds(
        df.select(ROW_NO, SESSION_KEY, "reason", "missing_columns")
        for df in quarantined
    )


def lost_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions whose raw conversions are missing from the reports, with the step that dropped them."""
    return cleaning_audits.find_lost_conversions(Dataset(spark, data_dir).history())


def conversion_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify event actions by conversion keyword match: exact, substring, case-only mismatch or none."""
    return cleaning_audits.audit_action_matches(Dataset(spark, data_dir).raw(HITS))
