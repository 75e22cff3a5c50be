"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.runtime import is_small, materialize, unless_set

NewColumns = Callable[[Column], Mapping[str, Column]]

# Pool, shard and tile counts grow with the data. Above this limit, a task processes several sequentially.
MAX_TASKS = 1 << 16


def text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long")


def row_key() -> dict[str, Column]:
    """Return join keys that identify a document and distinguish different texts with the same id."""
    return {"doc_id": doc_id(), "version": F.xxhash64(doc_id(), "text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, for use in `select`."""
    return [column.alias(name) for name, column in columns.items()]


def save(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and clean up the shuffle files it no longer needs."""
    with unless_set(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since a scan would assign it to a single task."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else df
    )


def hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which avoids broadcasting a narrow corpus-scale table or sorting the joined texts."""
    return lookup.hint("shuffle_hash")


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    used_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in used_names:
        name += "_"
    return name


def extend(df: DataFrame, expr: Column, columns: NewColumns) -> DataFrame:
    """Add columns to `df` that are all derived from one expensive expression."""
    temp_col = unused_name(df, "found")
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(columns(F.col(temp_col))))
        .drop(temp_col)
    )


def add_lookup_columns(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, Column],
    columns: NewColumns,
    *,
    few_keys: bool = False,
) -> DataFrame:
    """Left join a materialized `lookup` and add columns derived from the matching row, which is null if unmatched.

    `on` maps each of the lookup's join keys to an expression over `df`. With `few_keys`, the lookup is broadcast if
    it is small enough. Otherwise Spark chooses the join strategy, and adaptive execution splits skewed partitions.
    """
    keys = {name: unused_name(df, name) for name in on}
    match_col = unused_name(df, "found")
    values = F.struct(*(name for name in lookup.columns if name not in on))
    packed = lookup.select(
        *(F.col(name).alias(key) for name, key in keys.items()), values.alias(match_col)
    )
    if few_keys and is_small(lookup):
        packed = F.broadcast(packed)
    joined = df.withColumns({key: on[name] for name, key in keys.items()}).join(
        packed, list(keys.values()), "left"
    )
    return joined.withColumns(dict(columns(F.col(match_col)))).drop(
        match_col, *keys.values()
    )


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row for each document whose binary (0 or 1) labels in `label_col` all agree."""
    typed_labels = labels.select(
        doc_id().alias("doc_id"), F.col(label_col).cast("int").alias("label")
    )
    by_doc = typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    return (
        by_doc.agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where("label = most")
        .drop("most")
    )
