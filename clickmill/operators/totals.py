"""Incremental updates of additive totals from changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators.reshape import union_all


def apply_count_deltas(
    totals: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    group_keys: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Subtract `removed` from `totals`, add `added`, and drop groups whose counts are all zero.

    All three DataFrames must contain `group_keys` and `count_columns`.
    """
    negated = removed.withColumns({name: -F.col(name) for name in count_columns})
    return (
        union_all(
            df.select(*group_keys, *count_columns) for df in (totals, negated, added)
        )
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .where(" OR ".join(f"{name} != 0" for name in count_columns))
    )
