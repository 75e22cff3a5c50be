"""Test that skew-aware operators match their naive equivalents and distribute hot keys across partitions."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmill.operators.joins import lookup_join, salted_join
from clickmill.operators.medians import group_medians
from clickmill.operators.ordered import add_window_columns
from clickmill.operators.profile import correlation_matrix, find_candidate_key
from clickmill.runtime import SMALL_TABLE_SETTING, materialize
from tests.compare import assert_same_rows, collect_sorted_tuples


def create_skewed_df(spark, num_rows=30_000):
    """Return a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 997 END AS key"
    )


@pytest.mark.parametrize("small_up_to", ["-1", "100000000"])
def test_group_medians_are_exact_for_any_distribution(spark, configure, small_up_to):
    configure({SMALL_TABLE_SETTING: small_up_to})
    rng = random.Random(5)
    groups = {
        "one": [4.5],
        "two far apart": [-1e12, 3.0],
        "equal": [7.0] * 50,
        "around zero": [rng.gauss(0, 1e-9) for _ in range(1000)],
        "timestamps": [1.6e12 + rng.randrange(10**4) for _ in range(3001)],
        "nested clusters": [1 + 1e-4, 1 - 1e-4]
        + [1 + step * 2.0**-52 for step in range(400)],
        "all magnitudes": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(500)
        ],
        "infinite ends": [-math.inf, 1.0, 2.0, math.inf],
        "mostly infinite": [1.0, math.inf, math.inf],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    df = materialize(
        spark.createDataFrame(
            [*rows, (None, 1.0), ("unknown", None)], "name string, value double"
        )
    )
    expected = [
        (name, statistics.median(values), len(values))
        for name, values in groups.items()
    ]
    assert collect_sorted_tuples(group_medians(df, ["name"], "value")) == sorted(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, how):
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS doubled")
    actual = (
        salted_join(skewed_df, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    expected = skewed_df.join(lookup_df, "key", how).toPandas()
    assert (
        actual.drop(columns="task")
        .set_index("id")
        .sort_index()
        .equals(expected.set_index("id").sort_index())
    )
    assert actual.task.value_counts(normalize=True).max() < 0.16


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr("id - id AS key")
    joined_df = salted_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
    rows_per_partition = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 6400
    assert max(rows_per_partition) < 6400 / 3


def test_lookup_join_broadcasts_only_small_tables(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", SMALL_TABLE_SETTING: "50000"}
    )
    for num_keys, is_shuffled in ((10, False), (100_000, True)):
        joined_df = lookup_join(
            create_skewed_df(spark),
            materialize(spark.range(num_keys).toDF("key")),
            ["key"],
        )
        assert (
            "SortMergeJoin" in joined_df._jdf.queryExecution().simpleString()
        ) == is_shuffled


@pytest.mark.usefixtures("as_if_large")
def test_chunked_window_columns_match_single_window_per_group(spark):
    df = (
        create_skewed_df(spark, 3000)
        .dropna()
        .selectExpr(
            "key", "hash(id) AS at", "id % 5 AS amount", "nullif(id % 4, 0) tag"
        )
    )
    result_df = add_window_columns(
        df, "key", ["at"], sum_before={"before": "amount"}, following={"next": "tag"}
    )
    window = Window.partitionBy("key").orderBy("at")
    preceding_sum = F.sum("amount").over(window) - F.col("amount")
    assert_same_rows(
        result_df,
        df.withColumns({"before": preceding_sum, "next": F.lead("tag").over(window)}),
    )


def test_candidate_key_allows_one_null_and_prefers_leftmost_column(spark):
    df = spark.createDataFrame(
        [(1, None, 1), (1, "a", 2), (2, "A", 3)], "repeats int, name string, number int"
    )
    assert collect_sorted_tuples(find_candidate_key(df)) == [(3, "name", "name", 0)]
    assert collect_sorted_tuples(find_candidate_key(df.union(df))) == [
        (6, None, "name", 3)
    ]


def test_correlations_use_complete_pairs_and_are_null_for_constant_columns(spark):
    rows = [
        (1.0, -2.0, 0.1),
        (2.0, -4.0, 0.1),
        (3.0, math.nan, 0.1),
        (math.inf, 9.0, 0.1),
        (4.0, -8.0, 0.1),
    ]
    matrix_df = correlation_matrix(
        spark.createDataFrame(rows, "x double, y double, flat double"),
        ["x", "y", "flat"],
    )
    correlations = {
        (a, b): value for a, b, value in matrix_df.collect() if value is not None
    }
    assert correlations == pytest.approx(
        {("x", "x"): 1, ("y", "y"): 1, ("x", "y"): -1, ("y", "x"): -1}
    )
