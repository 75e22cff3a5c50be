"""Running totals and lead values within groups that may be too large for one task.

A window partitioned by visitor or session sends each group to a single task, and one bot can account
for a third of the rows. To avoid this skew, rows are first range partitioned by (key, order). Windows
run within each partition, and a small table carries totals and lead values across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.runtime import materialize


def add_window_columns(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    *,
    sum_before: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lead values per non-null `key` in ascending `order`, which must have no ties.

    Both mappings map output columns to source columns. `sum_before` adds the sum over the group's
    preceding rows (0 for the first); `following` adds the value from its next row (null for the last).
    """
    sum_before, following = sum_before or {}, following or {}
    # Range bounds are sampled, so materialize the partition ids before they are read twice.
    partitioned = materialize(
        df.repartitionByRange(key, *order).withColumn("_slice", F.spark_partition_id())
    )
    carryover = _compute_partition_carryover(
        partitioned, key, order, sum_before, following
    )

    window = Window.partitionBy(key, "_slice").orderBy(*order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    sums = [
        (
            F.coalesce(F.sum(source).over(preceding), zero) + F.coalesce(name, zero)
        ).alias(name)
        for name, source in sum_before.items()
    ]
    # Wrap the value in a struct to distinguish a null in the next row from a missing next row.
    leads = [
        F.coalesce(F.lead(F.struct(source)).over(window), name)[source].alias(name)
        for name, source in following.items()
    ]
    return partitioned.join(F.broadcast(carryover), [key, "_slice"], "left").select(
        *df.columns, *sums, *leads
    )


def _compute_partition_carryover(
    partitioned: DataFrame,
    key: str,
    order: Sequence[str | Column],
    sum_before: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Compute running total offsets and lead values for groups that span partitions.

    Only the first and last group in a partition can cross a boundary, so the result and `boundary_keys`
    each have at most two rows per shuffle partition. That bounds the size of both broadcasts.
    """
    boundary_keys = partitioned.groupBy("_slice").agg(
        F.explode(F.array(F.min(key), F.max(key))).alias(key)
    )
    partial_aggregates = (
        partitioned.join(F.broadcast(boundary_keys), [key, "_slice"], "left_semi")
        .groupBy(key, "_slice")
        .agg(
            *(F.sum(source).alias(name) for name, source in sum_before.items()),
            *(
                F.min_by(F.struct(source), F.struct(*order)).alias(name)
                for name, source in following.items()
            ),
        )
    )
    window = Window.partitionBy(key).orderBy("_slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return partial_aggregates.select(
        key,
        "_slice",
        *(F.sum(name).over(preceding).alias(name) for name in sum_before),
        *(F.lead(name).over(window).alias(name) for name in following),
    )
