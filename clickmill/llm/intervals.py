"""A sort-merge range join of strings with their prefixes.

In sorted order, the strings that start with a prefix form one interval, and any two such intervals are either nested
or disjoint. A single sweep over the points and prefixes therefore needs only a stack of open intervals.
"""

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SAMPLES_PER_RANGE = 20
_MAX_BOUND_LENGTH = 512


def join_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of `points` to every distinct `prefix` in `prefixes` that its `key` starts with.

    Keys are range-partitioned evenly, so keys that share a prefix can span as many tasks as needed. Each prefix is
    replicated to every range that its interval overlaps. Neither table is broadcast or held in memory. Neither may
    contain nulls, and `points` is scanned twice.
    """
    bounds = _range_bounds(points)

    @F.arrow_udf("array<int>")
    def assign_ranges(keys: pa.Array, point_flags: pa.Array) -> pa.Array:
        def get_overlapping_ranges(key: str, is_point: bool) -> list[int]:
            first = bisect.bisect(bounds, key)
            last = (
                first
                if is_point
                else bisect.bisect(bounds, key, key=lambda bound: bound[: len(key)])
            )
            return list(range(first, last + 1))

        return pa.array(
            map(get_overlapping_ranges, keys.to_pylist(), point_flags.to_pylist()),
            pa.list_(pa.int32()),
        )

    interval_starts = prefixes.select(
        F.col("prefix").alias("key"), F.lit(False).alias("is_point")
    )
    events = points.withColumn("is_point", F.lit(True)).unionByName(
        interval_starts, allowMissingColumns=True
    )
    range_events = events.withColumn(
        "range", F.explode(assign_ranges("key", "is_point"))
    )
    partitioned = range_events.repartitionById(len(bounds) + 1, "range")
    schema = StructType(list(points.schema.toNullable())).add("prefix", "string")
    return (
        partitioned.drop("range")
        .sortWithinPartitions("key", "is_point")
        .mapInArrow(_sweep_prefix_matches, schema)
    )


def _range_bounds(points: DataFrame) -> list[str]:
    """Return quantiles of a key sample as partition boundaries. They affect only load balancing, not the result."""
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        points.select("key")
        .orderBy(F.xxhash64("key"))
        .limit(n_partitions * _SAMPLES_PER_RANGE)
    )
    keys = sorted(
        row[0]
        for row in sample.select(F.substring("key", 1, _MAX_BOUND_LENGTH)).collect()
    )
    return sorted(set(keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _sweep_prefix_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prefix_stack: list[str] = []
    for batch in batches:
        row_indices, matched_prefixes = [], []
        for row_index, (key, is_point) in enumerate(
            zip(batch["key"].to_pylist(), batch["is_point"].to_pylist())
        ):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                prefix_stack.pop()
            if is_point:
                row_indices += [row_index] * len(prefix_stack)
                matched_prefixes += prefix_stack
            elif prefix_stack[-1:] != [key]:
                prefix_stack.append(key)
        matched = batch.drop_columns("is_point").take(pa.array(row_indices, pa.int64()))
        yield matched.append_column(
            "prefix", pa.array(matched_prefixes, batch["key"].type)
        )
