"""Prediction of a hit's elapsed time since the start of its visit.

Elapsed time grows with every hit, so the hit number is a much stronger predictor than the category. Medians
are used throughout, as they minimise the absolute error and are robust to occasional very long visits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.parsing import finite_or_null
from clickmill.operators.joins import lookup_join
from clickmill.operators.medians import group_medians

# A hit number with fewer observed times than this uses the median time per hit instead of its own median.
MIN_KNOWN_TIMES = 30


def fit_time_medians(hits: DataFrame) -> DataFrame:
    """Compute the median time by hit number, by category and overall, and the median time per hit, in one search."""
    time = F.col("time")
    hit_number = F.col("hit_number").cast("bigint")
    groupings = {
        "number": (hit_number.cast("string"), time),
        "category": (F.col("event_category"), time),
        "pace": (F.lit(""), F.when(hit_number > 1, time / (hit_number - 1))),
        "overall": (F.lit(""), time),
    }
    grouping_structs = [
        F.struct(
            F.lit(grouping).alias("view"), key.alias("group"), value.alias("value")
        )
        for grouping, (key, value) in groupings.items()
    ]
    valid_hits = hits.withColumn("time", finite_or_null(F.col("hit_time"))).where(
        time.isNotNull()
    )
    return group_medians(
        valid_hits.select(F.inline(F.array(*grouping_structs))),
        ["view", "group"],
        "value",
    )


def predict_time(hits: DataFrame, medians: DataFrame) -> DataFrame:
    """Add `predicted_time` based on the hit number, falling back to the category median and then the overall median."""

    def get_medians(grouping: str) -> DataFrame:
        return medians.where(F.col("view") == grouping)

    by_number = get_medians("number").where(F.col("known") >= MIN_KNOWN_TIMES)
    by_number = by_number.selectExpr(
        "try_cast(`group` AS int) AS hit_number", "median AS _by_number"
    )
    by_category = get_medians("category").selectExpr(
        "`group` AS event_category", "median AS _by_category"
    )
    time_per_hit, overall = (
        get_medians(grouping).agg(F.max("median")).scalar()
        for grouping in ("pace", "overall")
    )

    extrapolated = F.when(
        F.col("hit_number") >= 1,
        finite_or_null(time_per_hit * (F.col("hit_number") - 1)),
    )
    predicted = F.coalesce(
        "_by_number", extrapolated, "_by_category", overall, F.lit(0.0)
    )
    with_medians = lookup_join(
        lookup_join(hits, by_number, ["hit_number"]), by_category, ["event_category"]
    )
    return with_medians.select(*hits.columns, predicted.alias("predicted_time"))
