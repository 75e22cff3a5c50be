"""Compute per-group medians without collecting a group's values in one task.

Spark's built-in `median` holds every distinct value of a group in memory, which fails when a group
makes up much of a large table. Here each pass builds a bounded-size histogram per group and keeps
the range of values that brackets the median. Two passes are usually enough. Small inputs use one
bucket per distinct value and need only one pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.parsing import nan_to_null
from clickmill.operators.joins import lookup_join
from clickmill.runtime import is_small, materialize

# The value range is unknown in the first pass, so it uses log-scale buckets, each about 0.1% wide.
_BUCKETS_PER_LOG_UNIT = 1024
_LOG_LOWER_BOUND = -750

# Each later pass resolves 16 more bits, so three of them exhaust a double's 53 bits of precision.
_BUCKETS_PER_BRACKET = 65536


class Rollup(NamedTuple):
    """An extra group, identified by `label`, that aggregates over all values of `key`."""

    key: str
    label: int | str

    def add_to(self, df: DataFrame) -> DataFrame:
        """Emit each row twice: once with its original key value and once with the rollup label."""
        return df.withColumn(
            self.key, F.explode(F.array(F.col(self.key), F.lit(self.label)))
        )


def group_medians(
    df: DataFrame, keys: Sequence[str], column: str, rollup: Rollup | None = None
) -> DataFrame:
    """Return the keys, `median` and `known` (the value count) of every group with a non-missing value.

    For an even count, the median is the mean of the two middle values. Null and NaN values and rows
    with a null key are ignored. The result is materialized. With a `rollup`, the same scans also
    compute the medians across all values of its key.
    """
    values = df.select(*keys, F.col(column).cast("double").alias("_value")).dropna()
    if is_small(values):
        brackets = _find_median_brackets(values, keys, F.col("_value"), rollup)
    else:
        brackets = _refine_brackets(values, keys, rollup)
    low, high = F.col("_low"), F.col("_high")
    median = F.when(low == high, low).otherwise(nan_to_null(low / 2 + high / 2))
    return brackets.select(*keys, median.alias("median"), "known")


def approximate_medians(
    df: DataFrame, keys: Sequence[str], column: str, rank_error: float = 1e-4
) -> DataFrame:
    """Approximate `group_medians` in a single pass, with a relative rank error of at most `rank_error`."""
    median = F.percentile_approx(column, 0.5, round(1 / rank_error))
    non_null_df = df.dropna(subset=[*keys, column])
    return materialize(
        non_null_df.groupBy(*keys).agg(
            median.alias("median"), F.count("*").alias("known")
        )
    )


def _refine_brackets(
    values: DataFrame, keys: Sequence[str], rollup: Rollup | None
) -> DataFrame:
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    magnitude = F.zeroifnull(F.log(F.abs(value)) - _LOG_LOWER_BOUND)
    log_bucket = F.signum(value) * F.rint(magnitude * _BUCKETS_PER_LOG_UNIT)
    # Each bound gets its own bucket, so every pass narrows the bracket.
    linear_bucket = (
        F.when(value == low, -1.0)
        .when(value == high, _BUCKETS_PER_BRACKET + 1.0)
        .otherwise(F.rint((value - low) / (high - low) * _BUCKETS_PER_BRACKET))
    )

    brackets = _find_median_brackets(values, keys, log_bucket, rollup)
    all_values = rollup.add_to(values) if rollup else values
    while not brackets.where("NOT _decided").isEmpty():
        # Clamping values to the bracket's bounds changes neither the count nor the median.
        bracketed = lookup_join(all_values, brackets, keys, "inner")
        clamped = bracketed.withColumn("_value", F.least(F.greatest(value, low), high))
        brackets = _find_median_brackets(clamped, keys, linear_bucket)
    return brackets


def _find_median_brackets(
    values: DataFrame, keys: Sequence[str], bucket: Column, rollup: Rollup | None = None
) -> DataFrame:
    """Find the range `_low`..`_high` that contains each group's middle values, given ordered buckets.

    A range is `_decided` once its bounds are the middle values. A `rollup` requires the same buckets for all groups.
    """
    histogram = values.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.expr("count(*) AS _rows"),
        F.expr("min(_value) AS _min"),
        F.expr("max(_value) AS _max"),
    )
    if rollup:
        aggregates = (
            F.sum("_rows").alias("_rows"),
            F.min("_min").alias("_min"),
            F.max("_max").alias("_max"),
        )
        histogram = rollup.add_to(histogram).groupBy(*keys, "_bucket").agg(*aggregates)
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("_rows")
    median_buckets = histogram.withColumns(
        {"_through": count.over(running_window), "known": count.over(group_window)}
    ).where("2 * _through >= known AND 2 * (_through - _rows) <= known")
    # If the midpoint falls between two buckets, the middle values are the lower one's max and the upper one's min.
    return materialize(
        median_buckets.groupBy(*keys, "known").agg(
            F.expr("if(count(*) = 2, min(_max), min(_min)) AS _low"),
            F.expr("if(count(*) = 2, max(_min), max(_max)) AS _high"),
            F.expr("count(*) = 2 OR min(_min) = max(_max) AS _decided"),
        )
    )
