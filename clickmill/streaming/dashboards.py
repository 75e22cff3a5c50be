"""Streaming reports over raw incremental data: traffic, top campaigns and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.feeds import DELIVERY_DATE, SESSION_KEY, ROW_NO, Tables
from clickmill.functions.flags import as_flag, conversion_flag, organic_flag
from clickmill.functions.measures import percent
from clickmill.functions.parsing import missing_to_null, parse_day
from clickmill.operators.dedup import keep_first
from clickmill.operators.reshape import union_all, union_feeds
from clickmill.reports import campaigns, traffic
from clickmill.runtime import materialize
from clickmill.streaming.sinks import LiveTable, maintain_report, upsert_rows


def daily_traffic(streams: Tables, output_dir: str) -> LiveTable:
    """Report daily volume, conversion rate and organic share for sessions present in both streams.

    A session takes the date of its first converting hit, falling back to its first hit, so its date can change.
    """
    hits = streams.hits.select(
        SESSION_KEY,
        ROW_NO,
        parse_day(F.col("hit_date")).alias("hit_date"),
        conversion_flag().alias("target"),
    )
    combined_df = union_all(
        [
            hits.dropna(),
            streams.sessions.select(
                SESSION_KEY, organic_flag().alias("organic_traff")
            ).dropna(),
        ]
    )
    sort_key = F.when(F.isnotnull("target"), F.struct(-F.col("target"), ROW_NO))
    visits = combined_df.groupBy(SESSION_KEY).agg(
        F.min_by("hit_date", sort_key).alias("hit_date"),
        F.max("target").alias("target"),
        F.max("organic_traff").alias("organic_traff"),
    )
    return maintain_report(
        visits.dropna(),
        output_dir,
        count=lambda df: traffic.to_visit_counts(df, "hit_date"),
        keys=["hit_date"],
        report=traffic.daily_shares,
    )


def top_campaigns(
    sessions: DataFrame, output_dir: str, top_n: int = campaigns.TOP_CAMPAIGNS
) -> LiveTable:
    """Rank the top campaigns per visit date. Each session is counted once, using its first row with a valid date."""
    parsed_df = sessions.select(
        SESSION_KEY,
        ROW_NO,
        parse_day(F.col("visit_date")).alias("date"),
        F.col("utm_campaign").alias("campaign"),
        organic_flag().cast("bigint").alias("organic"),
    )

    def build_report(totals: DataFrame) -> DataFrame:
        ranked_df = campaigns.rank_campaigns(totals, top_n).where(
            F.isnotnull("campaign_rank")
        )
        return ranked_df.select(
            F.col("date").alias("visit_date"),
            "campaign_rank",
            F.col("campaign").alias("utm_campaign"),
            "sessions",
            F.col("organic").alias("organic_sessions"),
            (F.col("sessions") / F.col("day_sessions")).alias("day_share"),
        )

    return maintain_report(
        keep_first(
            parsed_df.dropna(subset=[SESSION_KEY, "date"]),
            [SESSION_KEY],
            [ROW_NO],
            ["date", "campaign", "organic"],
        ),
        output_dir,
        count=lambda df: df.drop(SESSION_KEY).withColumn(
            "sessions", F.lit(1).cast("bigint")
        ),
        keys=["date", "campaign"],
        report=build_report,
    )


def missing_value_monitor(
    streams: Tables, history: Tables, output_dir: str
) -> LiveTable:
    """Report the missing value rate per feed, delivery and column, alongside its historical baseline."""
    baseline_df = _compute_missing_rates(history).select(
        "feed", "column_name", F.col("null_percent").alias("history_percent")
    )
    # Safe to broadcast: the baseline has only one row per column of the two feeds.
    rates_df = _compute_missing_rates(streams, DELIVERY_DATE).join(
        F.broadcast(materialize(baseline_df)), ["feed", "column_name"], "left"
    )
    keys = ["feed", DELIVERY_DATE, "column_name"]
    metric_cols = ["row_count", "null_count", "null_percent", "history_percent"]
    return upsert_rows(rates_df.select(*keys, *metric_cols), output_dir, keys)


def _compute_missing_rates(tables: Tables, *group_cols: str) -> DataFrame:
    """Compute null and NaN rates for both feeds in one aggregation, as the streaming query allows only one."""
    null_flags_df = union_feeds(
        df.select(
            *group_cols,
            *(
                as_flag(missing_to_null(field).isNull()).alias(field.name)
                for field in feed.raw
            )
        )
        for feed, df in tables.by_feed()
    )
    columns = null_flags_df.drop("feed", *group_cols).columns
    return (
        null_flags_df.groupBy("feed", *group_cols)
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(name).alias(name) for name in columns)
        )
        .unpivot(
            ["feed", *group_cols, "row_count"], columns, "column_name", "null_count"
        )
        .where(F.isnotnull("null_count"))
        .withColumn("null_percent", percent("null_count", "row_count"))
    )
