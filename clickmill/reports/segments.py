"""Conversion analysis: segment breakdowns, categorical association strength and numeric correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.parsing import parse_numeric_id
from clickmill.operators.profile import correlation_matrix
from clickmill.operators.reshape import literal_frame, melt
from clickmill.runtime import materialize

# Visit columns treated as numeric in the correlation matrix.
NUMERIC_COLUMNS = (
    "hit_time",
    "hit_number",
    "target",
    "client_id",
    "organic_traff",
    "visit_number",
)

SEGMENT_DIMENSIONS = (
    "utm_source",
    "utm_medium",
    "device_category",
    "device_brand",
    "device_os_y",
    "device_browser",
    "geo_country",
    "geo_city",
)
ATTRIBUTES = (
    *SEGMENT_DIMENSIONS,
    "utm_campaign",
    "utm_adcontent",
    "device_screen_resolution",
)


def visit_correlations(visits: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the numeric columns. A non-numeric `client_id` is treated as missing."""
    return correlation_matrix(
        visits.withColumn("client_id", parse_numeric_id(F.col("client_id"))),
        NUMERIC_COLUMNS,
    )


def conversion_by_segment(
    visits: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Count sessions, conversions and visitors per dimension value, with lift over the overall conversion rate."""
    segment_counts = (
        melt(visits, dimensions, ["client_id", "target", "organic_traff"])
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("target").alias("conversions"),
            F.sum("organic_traff").alias("organic_sessions"),
            F.count_distinct("client_id").alias("clients"),
        )
    )
    rate = F.col("conversions") / F.col("sessions")
    return (
        _with_overall_rate(segment_counts)
        .select(
            *segment_counts.columns,
            rate.alias("conversion_rate"),
            F.try_divide(rate, "overall_rate").alias("lift")
        )
        .withColumnRenamed("column_name", "dimension")
    )


def association_with_conversion(
    visits: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each categorical attribute against conversion."""
    segment_counts = (
        melt(visits, attributes, ["target"])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("sessions"), F.sum("target").alias("conversions"))
    )
    # A value's converted and unconverted cells deviate equally from their expected counts, so one term covers both.
    sessions = F.col("sessions")
    rate = F.col("overall_rate")
    term = F.try_divide(
        sessions * (F.col("conversions") / sessions - rate) ** 2, rate * (1 - rate)
    )
    chi_square = F.when(F.count("*") > 1, F.sum(term))
    association_stats = (
        _with_overall_rate(segment_counts)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("levels"),
            chi_square.alias("chi_square"),
            F.sqrt(chi_square / F.sum(sessions)).alias("cramers_v"),
        )
    )
    attribute_names = literal_frame(
        visits.sparkSession, "column_name string", [(name,) for name in attributes]
    )
    return attribute_names.join(association_stats, "column_name", "left").fillna(
        {"levels": 0}
    )


def _with_overall_rate(segment_counts: DataFrame) -> DataFrame:
    """Add the overall conversion rate. Summing the counts works because each column covers every session once."""
    segment_counts = materialize(segment_counts)
    return segment_counts.withColumn(
        "overall_rate",
        segment_counts.agg(F.sum("conversions") / F.sum("sessions")).scalar(),
    )
