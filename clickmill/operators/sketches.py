"""Approximate profiling with bounded-size sketches, as a cheaper alternative to exact profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.flags import as_flag
from clickmill.functions.measures import total
from clickmill.functions.parsing import missing_to_null
from clickmill.operators.reshape import melt

# 2**14 registers or entries per sketch give a standard error of about 0.8%.
SKETCH_BITS = 14

# Table-wide sketches are first merged into this many buckets, so no single task has to merge them all.
_MERGE_BUCKETS = 256


def sketch_input(value: Column) -> Column:
    """Hash non-null values for sketching, since sketches skip empty strings and support few input types."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count.

    Null and NaN together count as one value. HyperLogLog sketches are shuffled instead of the raw values.
    """
    aliases = [f"c{index}" for index in range(len(df.columns))]
    hashes = df.select(
        *(sketch_input(missing_to_null(field)) for field in df.schema)
    ).toDF(*aliases)
    partial_aggs = hashes.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS))
    ).agg(
        F.count("*").alias("rows"),
        *(F.count(alias).alias(f"{alias}_known") for alias in aliases),
        *(F.hll_sketch_agg(alias, SKETCH_BITS).alias(alias) for alias in aliases),
    )
    columns = [
        F.struct(
            F.lit(name).alias("column_name"),
            total(f"{alias}_known").alias("known"),
            F.hll_sketch_estimate(F.hll_union_agg(alias)).alias("estimate"),
        )
        for name, alias in zip(df.columns, aliases, strict=True)
    ]
    merged = partial_aggs.agg(
        total("rows").alias("row_count"), F.array(*columns).alias("columns")
    )
    null_count = F.col("row_count") - F.col("known")
    return merged.select("row_count", F.inline("columns")).select(
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        (F.least("estimate", "known") + as_flag(null_count > 0)).alias(
            "distinct_estimate"
        ),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return the values that make up at least `min_support` of a string column's non-null rows, with counts.

    The first pass finds candidates using a fixed number of Misra-Gries counters per column, with no false
    negatives. The second pass counts those candidates, so the long tail of values is never shuffled.
    """
    # Halving the support doubles the number of counters, leaving room for the one used by null.
    frequent_items = df.freqItems(list(columns), min_support / 2).toDF(*columns)
    candidates = frequent_items.unpivot(
        [], list(columns), "column_name", "values"
    ).select("column_name", F.explode("values").alias("value"))
    # At most 2 / min_support candidates per column, which bounds the broadcast and the collect_list below.
    counts = (
        melt(df, columns)
        .dropna()
        .join(
            F.broadcast(candidates.withColumn("candidate", F.col("value"))),
            ["column_name", "value"],
            "left",
        )
        .groupBy("column_name", F.col("candidate").alias("value"))
        .agg(F.count("*").alias("count_estimate"))
    )
    return (
        counts.groupBy("column_name")
        .agg(
            F.sum("count_estimate").alias("non_null_rows"),
            F.collect_list(F.struct("value", "count_estimate")).alias("candidates"),
        )
        .select("column_name", "non_null_rows", F.inline("candidates"))
        .where(
            F.isnotnull("value")
            & (F.col("count_estimate") / F.col("non_null_rows") >= min_support)
        )
        .select("column_name", "value", "non_null_rows", "count_estimate")
    )
