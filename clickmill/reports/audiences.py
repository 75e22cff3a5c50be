"""Audience estimates for campaigns and media, using sketches that can be merged without rescanning sessions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.operators.sketches import SKETCH_BITS, sketch_input
from clickmill.runtime import materialize

REACH_DAYS = 30

# Target number of sketches a task holds per join side when comparing two blocks of media.
_MEDIA_PER_BLOCK = 256


def build_daily_campaign_sketches(sessions: DataFrame) -> DataFrame:
    """Return the session count and an HLL sketch of visitors (at most 16 KB) per named campaign and day."""
    return (
        sessions.where(F.col("utm_campaign") != "")
        .groupBy("utm_campaign", "visit_date")
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg(sketch_input(F.col("client_id")), SKETCH_BITS).alias(
                "visitors"
            ),
        )
    )


def estimate_rolling_reach(
    daily_sketches: DataFrame, days: int = REACH_DAYS
) -> DataFrame:
    """Estimate distinct visitors per campaign over a rolling window of `days` calendar days ending on each date."""
    rolling_window = (
        Window.partitionBy("utm_campaign")
        .orderBy(F.unix_date("visit_date"))
        .rangeBetween(1 - days, 0)
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("visitors").over(rolling_window))
    return daily_sketches.select(
        "utm_campaign", "visit_date", "sessions", reach.alias(f"reach_{days}d")
    )


def estimate_medium_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the size of the visitor union and intersection for each pair of media.

    Sessions are aggregated to one theta sketch per medium, and only the sketches are self-joined. Media are
    hashed into enough blocks to give every core a pair of blocks and to keep each block small.
    """
    visitor_sketch = F.theta_sketch_agg(sketch_input(F.col("client_id")), SKETCH_BITS)
    medium_sketches = materialize(
        sessions.groupBy("utm_medium").agg(visitor_sketch.alias("visitors"))
    )
    parallelism = sessions.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(math.sqrt(parallelism), medium_sketches.count() / _MEDIA_PER_BLOCK)
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return medium_sketches.select(
            F.col("utm_medium").alias(f"medium_{side}"),
            F.col("visitors").alias(side),
            F.pmod(F.hash("utm_medium"), F.lit(num_blocks)).alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
                f"block_{other_side}"
            ),
        ).repartition(num_blocks**2, "block_a", "block_b")

    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .where(F.col("medium_a") < F.col("medium_b"))
        .select(
            "medium_a",
            "medium_b",
            union_size.alias("either_estimate"),
            F.least(intersection_size, union_size).alias("both_estimate"),
        )
    )
