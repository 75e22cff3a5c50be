"""Data profiling plans: null counts, distinct counts, candidate keys and value frequencies."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.feeds import FEEDS, HITS, SESSION_KEY, ROW_NO
from clickmill.operators import cleaning, integrity, profile, sketches
from clickmill.operators.reshape import union_all, union_feeds, union_labelled
from clickmill.runtime import for_both
from clickmill.sources.dataset import Dataset


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, null count and distinct count of every column in both feeds, raw and cleaned."""
    raw = Dataset(spark, data_dir).history()
    stages = {
        "raw": [df.drop(ROW_NO) for df in raw],
        "clean": for_both(raw, cleaning.clean),
    }
    profiles = {
        stage: union_feeds(map(profile.profile_columns, tables))
        for stage, tables in stages.items()
    }
    combined_df = union_labelled("stage", profiles)
    return combined_df.select("feed", *combined_df.drop("feed").columns)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality in one pass, to cheaply identify keys and categorical columns."""
    return union_feeds(
        sketches.estimate_distinct(df.drop(ROW_NO))
        for df in Dataset(spark, data_dir).history()
    )


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a candidate key for each raw and stored table, or else its highest-cardinality column."""
    dataset = Dataset(spark, data_dir)
    tables = {f"{feed.name}_raw": dataset.raw(feed).drop(ROW_NO) for feed in FEEDS}
    tables |= {f"stored_{feed.name}": dataset.stored(feed) for feed in FEEDS}
    return union_labelled(
        "table_name",
        {name: profile.find_candidate_key(df) for name, df in tables.items()},
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null, duplicate and orphaned session IDs that prevent loading the raw tables as is."""
    return integrity.find_key_violations(Dataset(spark, data_dir).history())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw event categories and the visits' dates, campaigns and organic flags by frequency."""
    dataset = Dataset(spark, data_dir)
    hit_counts = profile.count_values(dataset.raw(HITS), ["event_category"])
    visit_counts = profile.count_values(
        dataset.visits(), ["hit_date", "utm_campaign", "organic_traff"]
    )
    return profile.rank_values(union_all([hit_counts, visit_counts]))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions, pages, referrers and labels in at least 0.5% of raw hits, without counting every value."""
    columns = [SESSION_KEY, "hit_page_path", "hit_referer", "event_label"]
    return sketches.frequent_values(Dataset(spark, data_dir).raw(HITS), columns)
