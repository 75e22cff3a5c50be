"""Missing value imputation by group median, first non-null group value, or weighted sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.parsing import nan_to_null
from clickmill.operators.dedup import keep_first
from clickmill.operators.joins import lookup_join
from clickmill.runtime import materialize

# How the probability mass of all rarer values is split among the three most frequent, in rank order.
_TAIL_SPLIT = (0.875, 0.075, 0.05)


def fill_with_medians(
    df: DataFrame, medians: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Replace nulls and NaNs in `column` with the group's median, and flag those rows in `imputed`."""
    original = nan_to_null(F.col(column))
    return (
        lookup_join(df, medians.select(*keys, "median"), keys)
        .withColumns(
            {
                "imputed": original.isNull() & F.isnotnull("median"),
                column: F.coalesce(original, "median"),
            }
        )
        .select(*df.columns, "imputed")
    )


def build_first_value_lookup(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str,
    value: Column,
) -> DataFrame:
    """Build a materialized lookup of each group's first non-null `value`, stored in `output_column`."""
    non_null_df = df.withColumn(output_column, value).dropna(
        subset=[*keys, output_column]
    )
    return materialize(keep_first(non_null_df, keys, order, [output_column]))


def fill_by_weighted_sampling(
    df: DataFrame, column: str, row_id: str, seed: int = 0
) -> DataFrame:
    """Replace nulls with one of the three most frequent values, and flag those rows in `imputed`.

    Each value's weight is its share of the non-null rows plus a fixed fraction of the share of all
    rarer values. Sampling uses a hash of `row_id`, so it is deterministic across runs and retries.
    Nothing is imputed if there are fewer than three distinct values.
    """
    original = F.col(column)
    # The rollup's grand total sorts first, so one pass gives the total and the top three.
    counts = (
        df.where(original.isNotNull()).rollup(column).agg(F.count("*").alias("_rows"))
    )
    top_counts = counts.orderBy(F.desc("_rows"), F.asc_nulls_first(column)).take(
        1 + len(_TAIL_SPLIT)
    )
    if len(top_counts) <= len(_TAIL_SPLIT):
        return df.withColumn("imputed", F.lit(False))

    (_, total), *top = top_counts
    tail_count = total - sum(count for _, count in top)
    p1, p2, _ = (
        (count + tail_count * share) / total
        for (_, count), share in zip(top, _TAIL_SPLIT, strict=True)
    )
    uniform = F.xxhash64(row_id, F.lit(seed)) / 2.0**64 + 0.5
    sampled = (
        F.when(uniform < p1, top[0][0])
        .when(uniform < p1 + p2, top[1][0])
        .otherwise(top[2][0])
    )
    return df.withColumns(
        {"imputed": original.isNull(), column: F.coalesce(original, sampled)}
    )
