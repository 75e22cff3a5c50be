import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm import plans
from clickmill.llm import top_k as searching
from clickmill.llm.top_k import SortedLists, quantize, top_k
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import read_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def search(df, k, **options):
    vectors_df = df.withColumn("vector", quantize(F.col("embedding")))
    return top_k(vectors_df, vectors_df.where("vec_id % 5 = 0"), k, **options)


def test_plan_matches_brute_force(spark, sample_data):
    expected = brute_force.brute_force_top_k(
        read_rows(sample_data, "embeddings", "vec_id", "embedding"),
        lambda vec_id: vec_id % 20 == 0,
        20,
    )
    assert_same_rows(plans.nearest_vectors(spark, sample_data), expected)


@pytest.mark.parametrize(("k", "block_rows"), [(3, 1000), (7, 40), (500, 100), (2, 25)])
def test_handles_ties_edge_case_vectors_and_duplicate_rows(table, k, block_rows):
    rng = random.Random(k)
    vectors = [[rng.randint(-3, 3) / 64 for _ in range(3)] for _ in range(200)]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0],
        [0.5, None],
        [float("nan")],
        [float("inf")],
        [1e300],
        [9e6, -9e6, 1.0, 2.0],
    ]
    rows = list(enumerate(vectors + edge_cases * 5, -20))
    rows += [rows[1]] * 12 + [rows[0], (5, [0.25, 0.0, 0.0]), (None, [1.0, 1.0, 1.0])]
    neighbors_df = search(
        table(rows, VECTORS_SCHEMA, extra=["tile", "score"]), k, block_rows=block_rows
    )
    assert_same_rows(
        neighbors_df,
        brute_force.brute_force_top_k(rows, lambda vec_id: vec_id % 5 == 0, k),
    )


def test_search_stops_early_once_top_k_scores_exceed_upper_bound():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -2, 0])
    _, scores, n_scored = SortedLists(np.arange(20_000), vectors).search(
        np.array([-1]), query[None], 10
    )
    assert scores[0].tolist() == sorted(vectors @ query, reverse=True)[:10]
    assert n_scored < 2000


def test_search_stops_immediately_when_minimum_score_is_unreachable():
    vectors = np.random.default_rng(2).integers(-9, 10, (5000, 8))
    index = SortedLists(np.arange(5000), vectors)
    query = np.ones((1, 8), np.int64)
    _, scores, n_scored = index.search(np.array([-1]), query, 10, np.array([73]))
    assert scores.max() < vectors.sum(axis=1).min()
    assert n_scored <= 8


def test_later_rounds_return_few_candidates_regardless_of_block_count(
    table, monkeypatch
):
    rng = random.Random(3)
    candidate_counts = {}
    original_search_blocks = searching._search_blocks

    def search_blocks_spy(df, n_blocks, *args):
        candidates_df = original_search_blocks(df, n_blocks, *args)
        candidate_counts[n_blocks] = candidates_df.count()
        return candidates_df

    monkeypatch.setattr(searching, "_search_blocks", search_blocks_spy)
    # A third of the rows share one vector, so many rankings depend on tie-breaking.
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(4)] if vec_id % 3 else [1.0] * 4)
        for vec_id in range(1600)
    ]
    assert_same_rows(
        search(table(rows, VECTORS_SCHEMA), 5, block_rows=100),
        brute_force.brute_force_top_k(rows, lambda vec_id: vec_id % 5 == 0, 5),
    )
    assert list(candidate_counts) == [1, 7, 8]
    assert candidate_counts[8] < 2 * candidate_counts[1]


def test_returns_no_rows_without_candidates(table):
    assert search(table([], VECTORS_SCHEMA), 5).collect() == []
    assert search(table([(0, [1.0])], VECTORS_SCHEMA), 5).collect() == []
