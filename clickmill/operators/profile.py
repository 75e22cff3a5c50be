"""Table profiling: null and distinct counts, candidate keys, value frequencies and correlations."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from clickmill.functions.measures import pearson, percent
from clickmill.functions.parsing import finite_or_null, missing_to_null
from clickmill.operators.ordered import add_window_columns
from clickmill.operators.reshape import literal_frame, melt


def comparable_text(field: StructField) -> Column:
    """Cast the field to a canonical string for comparison, returning null for null and NaN."""
    value = missing_to_null(field)
    # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings.
    return (value + 0.0 if field.dataType == DoubleType() else value).cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and exact row, null and distinct counts.

    NaN is treated as null, and null counts as one distinct value. The table is scanned once. Counts are
    partially aggregated before the shuffle and partitioned by value, so each column is spread across tasks.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*map(comparable_text, df.schema))).alias("index", "value")
    )
    counts = (
        unpivoted.groupBy("index", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy((F.col("index") + 1).alias("position"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("rows"))).alias("null_count"),
            F.count("*").alias("distinct_count"),
        )
    )
    columns = [
        (position, name, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    # Safe to broadcast: `counts` has at most one row per column.
    return (
        literal_frame(
            df.sparkSession,
            "position int, column_name string, data_type string",
            columns,
        )
        .join(F.broadcast(counts), "position", "left")
        .fillna(0)
        .withColumn("null_percent", percent("null_count", "row_count"))
        .select(
            "column_name",
            "position",
            "data_type",
            "row_count",
            "null_count",
            "null_percent",
            "distinct_count",
        )
    )


def find_candidate_key(df: DataFrame) -> DataFrame:
    """Return one row naming the leftmost unique column, if any, and the highest-cardinality column."""
    row_count = F.col("row_count")
    distinct_count = F.col("distinct_count")
    return profile_columns(df).agg(
        F.max(row_count).alias("row_count"),
        F.min_by(
            "column_name", F.when(distinct_count == row_count, F.col("position"))
        ).alias("key_column"),
        F.min_by("column_name", F.struct(-distinct_count, "position")).alias(
            "closest_column"
        ),
        F.min(row_count - distinct_count).alias("surplus_rows"),
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each non-null `value`, cast to string, in each of the given columns."""
    return (
        melt(df, columns)
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def rank_values(value_counts: DataFrame) -> DataFrame:
    """Rank each column's values by descending frequency, starting at 1. Scales to high-cardinality columns."""
    ranked = add_window_columns(
        value_counts.withColumn("one", F.lit(1)),
        "column_name",
        [-F.col("row_count"), "value"],
        sum_before={"ahead": "one"},
    )
    return ranked.select(
        *value_counts.columns, (F.col("ahead") + 1).alias("value_rank")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are finite.

    Each unordered pair is aggregated once in a single pass; the rest of the matrix is filled in by symmetry.
    """
    numeric_df = df.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns)
    )
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    pair_structs = [
        F.struct(F.lit(index).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y"))
        for index, (a, b) in enumerate(pairs)
    ]
    correlations = (
        numeric_df.select(F.inline(F.array(*pair_structs)))
        .where(F.isnotnull("x") & F.isnotnull("y"))
        .groupBy("pair")
        .agg(pearson(F.col("x"), F.col("y")).alias("corr"))
    )
    cells = [
        (a, b, index)
        for index, pair in enumerate(pairs)
        for a, b in dict.fromkeys([pair, pair[::-1]])
    ]
    cells_df = literal_frame(
        df.sparkSession, "col_a string, col_b string, pair int", cells
    )
    exact_diagonal = F.when(
        (F.col("col_a") == F.col("col_b")) & F.isnotnull("corr"), 1.0
    ).otherwise(F.col("corr"))
    # Safe to broadcast: `correlations` has at most one row per column pair.
    matrix = cells_df.join(F.broadcast(correlations), "pair", "left")
    return matrix.select("col_a", "col_b", exact_diagonal.alias("corr"))
