"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row per key in ascending `order`; return the keys and `columns` (default: all).

    Partial aggregation emits one candidate per key from each map task, so hot keys cause no skew.
    `order` must have no ties for the result to be deterministic.
    """
    value_columns = [
        name
        for name in (df.columns if columns is None else columns)
        if name not in keys
    ]
    if not value_columns:
        return df.select(*keys).distinct()
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")
