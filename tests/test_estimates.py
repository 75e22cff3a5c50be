"""Tests that approximate and randomized plans stay within their documented error bounds."""

import datetime
import itertools
import math

import pytest
from pyspark.sql import functions as F
from clickmill.operators import sketches
from clickmill.operators.imputation import fill_by_weighted_sampling
from clickmill.reports import audiences
from tests import datasets
from tests.compare import assert_same_rows, collect_sorted_tuples


def test_distinct_estimate_of_unique_key_never_exceeds_row_count(spark):
    keys_df = spark.range(300_000).select(
        *((F.col("id") * factor).alias(f"times_{factor}") for factor in range(1, 7))
    )
    for row in sketches.estimate_distinct(keys_df).collect():
        assert 0.97 * 300_000 <= row.distinct_estimate <= 300_000


def test_finds_frequent_value_at_threshold_among_many_nulls_and_unique_values(spark):
    value = F.when(F.col("id") < 100, "early").when(
        F.col("id") < 20_000, F.col("id").cast("string")
    )
    df = spark.range(0, 200_000, 1, 3).select(value.alias("v"))
    assert collect_sorted_tuples(sketches.frequent_values(df, ["v"])) == [
        ("v", "early", 20_000, 100)
    ]


def test_rolling_reach_spans_30_calendar_days_and_counts_empty_client_id(spark):
    days = [datasets.DAY + datetime.timedelta(offset) for offset in (0, 29, 30)]
    rows = [
        datasets.make_visit(client_id, client_id=client_id, visit_date=day)
        for client_id, day in zip(["", "b", "c"], days, strict=True)
    ]
    reach_df = audiences.estimate_rolling_reach(
        audiences.build_daily_campaign_sketches(
            datasets.make_df(spark, "stored_sessions", rows)
        )
    )
    assert collect_sorted_tuples(reach_df, "visit_date", "reach_30d") == list(
        zip(days, [1, 2, 2], strict=True)
    )


def test_estimates_overlap_of_audiences_exceeding_sketch_capacity(spark):
    ads_df = spark.range(0, 200_000).select(
        F.lit("ads").alias("utm_medium"), F.col("id").alias("client_id")
    )
    mail_df = spark.range(150_000, 300_000).select(F.lit("mail"), "id")
    [(_, _, union_size, intersection_size)] = collect_sorted_tuples(
        audiences.estimate_medium_overlap(ads_df.union(mail_df))
    )
    assert (union_size, intersection_size) == pytest.approx(
        (300_000, 50_000), abs=0.03 * 300_000
    )


def _assert_matches_distribution(probabilities, samples):
    assert set(samples) <= set(probabilities)
    for keyword, probability in probabilities.items():
        tolerance = 1 + 5 * math.sqrt(len(samples) * probability * (1 - probability))
        assert samples.count(keyword) == pytest.approx(
            len(samples) * probability, abs=tolerance
        )


def test_weighted_sampling_is_independent_of_partitioning(spark):
    df = spark.range(2000).withColumn(
        "word", F.when(F.col("id") < 100, F.floor(F.sqrt("id")).cast("string"))
    )
    assert_same_rows(
        *(
            fill_by_weighted_sampling(input_df, "word", "id")
            for input_df in (df, df.repartition(5))
        )
    )


def test_weighted_sampling_skips_imputation_with_two_distinct_keywords(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, word string")
    assert collect_sorted_tuples(fill_by_weighted_sampling(df, "word", "id")) == [
        (1, "a", False),
        (2, "b", False),
        (3, None, False),
    ]
