"""DataFrame reshaping: unions, unpivoting and literal DataFrames."""

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.feeds import FEEDS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_labelled(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def union_feeds(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a hits result and a sessions result, prepending a `feed` column."""
    return union_labelled(
        "feed", {feed.name: df for feed, df in zip(FEEDS, dfs, strict=True)}
    )


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and string `value`, retaining `id_columns`."""
    values = [F.col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(id_columns), values, "column_name", "value")


def literal_frame(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Sequence[object]] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows.

    Useful for constants such as the column names a report must list even for empty input. Passing the rows
    as Arrow data embeds them in the query plan, so the optimizer knows their size and no Python worker is needed.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type.toNullable()))
    )
