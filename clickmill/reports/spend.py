"""Cost per conversion: advertising spend combined with daily campaign results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.parsing import quoted_col, parse_bigint, parse_day
from clickmill.operators.reshape import union_all
from clickmill.reports.campaigns import rank_campaigns
from clickmill.runtime import materialize

SPEND_FILE_STEM = "ad_spend"

_MICROS_PER_UNIT = 1_000_000


def parse_spend(raw_spend: DataFrame) -> DataFrame:
    """Parse raw text records into `date`, `campaign` and `micros`, dropping rows where any is missing or invalid."""
    columns_by_header = {
        field.metadata.get("header"): quoted_col(field.name)
        for field in raw_spend.schema
    }
    day, campaign, cost = (
        columns_by_header.get(name, F.lit(None).cast("string"))
        for name in ("spend_date", "utm_campaign", "cost_micros")
    )
    return (
        raw_spend.select(parse_day(day), campaign, parse_bigint(cost))
        .toDF("date", "campaign", "micros")
        .dropna()
    )


def cost_per_conversion(visits: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute daily cost per conversion for named campaigns with sessions or spend, flagging the top ones by sessions."""
    campaign_visits = visits.selectExpr(
        "hit_date AS date", "utm_campaign AS campaign", "target"
    )
    totals = materialize(
        union_all([campaign_visits, spend])
        .where(F.col("campaign") != "")
        .groupBy("date", "campaign")
        .agg(
            F.count("target").alias("sessions"),
            F.count_if(F.col("target") == 1).alias("value_target"),
            (
                F.sum(F.col("micros").cast("decimal(28)")).cast("double")
                / _MICROS_PER_UNIT
            ).alias("cost"),
        )
    )
    top_campaigns = rank_campaigns(
        totals.where("sessions > 0").select("date", "campaign", "sessions")
    )
    return totals.join(
        top_campaigns.select("date", "campaign", "campaign_rank"),
        ["date", "campaign"],
        "left",
    ).select(
        "date",
        F.col("campaign").alias("add_compain"),
        "sessions",
        "value_target",
        F.isnotnull("campaign_rank").alias("in_top_six"),
        "cost",
        F.try_divide("cost", "value_target").alias("cost_per_conversion"),
    )
