import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm import plans
from clickmill.llm.mixing import sample_mix, mix_sources, plan_mix, solve_exponent
from tests.compare import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, n long"


def entropy(counts):
    probabilities = np.array(counts) / sum(counts)
    return -probabilities @ np.log(probabilities)


def test_bisection_reaches_target_entropy_unless_capped_by_max_boost():
    distinct_sizes = np.array([10.0, 100, 5000])
    counts = np.array([2.0, 1, 1])
    source_sizes = np.array([10.0, 10, 100, 5000])
    uncapped_exponent = solve_exponent(distinct_sizes, counts, 0.5, max_boost=1e9)
    assert entropy(source_sizes**uncapped_exponent) == pytest.approx(
        (entropy(source_sizes) + np.log(4)) / 2
    )
    capped_exponent = solve_exponent(distinct_sizes, counts, 0.5, max_boost=3)
    assert capped_exponent > uncapped_exponent
    assert 10**capped_exponent / sum(
        source_sizes**capped_exponent
    ) == pytest.approx(3 * 10 / sum(source_sizes))


def test_every_source_meets_token_budget_with_full_and_partial_epochs(
    table, as_if_large
):
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["middle"] * 500 + [None] * 120 + ["rare"] * 40
    docs_df = table(
        [
            (doc_id, source, rng.randint(1, 200))
            for doc_id, source in enumerate(sources)
        ],
        DOCUMENTS_SCHEMA,
    )
    plan_df = plan_mix(docs_df, F.col("n"), max_epochs=4, budget_share=0.9)
    sampled_rows = sample_mix(docs_df, plan_df).collect()
    source_plans = plan_df.collect()

    assert sum(row.weight for row in source_plans) == pytest.approx(1)
    assert max(row.budget / row.tokens for row in source_plans) == pytest.approx(
        4, abs=1e-3
    )
    for source_plan in source_plans:
        source_rows = [
            row for row in sampled_rows if [row.source] == source_plan.source
        ]
        assert abs(sum(row.n for row in source_rows) - source_plan.budget) <= 100
        epoch_counts = Counter(row.doc_id for row in source_rows).values()
        assert max(epoch_counts) - min(epoch_counts) <= 1 and max(epoch_counts) <= 4
        assert sum(row.n for row in source_rows if row.position < 0.5) == pytest.approx(
            source_plan.budget / 2, rel=0.4
        )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)

    resampled_df = mix_sources(
        docs_df.repartition(5), F.col("n"), max_epochs=4, budget_share=0.9
    )
    assert Counter(resampled_df.collect()) == Counter(sampled_rows)


def test_handles_edge_cases_and_column_name_collisions(table):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (None, "a", 0),
        (2, "a", 10**12),
    ]
    sampled_df = mix_sources(
        table(rows, DOCUMENTS_SCHEMA, extra=["epoch", "weight", "_draws", "lot"]),
        F.col("n"),
        budget_share=2,
    )
    assert Counter(
        collect_sorted_tuples(sampled_df, "doc_id", "source", "n", "epoch")
    ) == Counter((*row, epoch) for row in rows for epoch in (0, 1))
    assert set(collect_sorted_tuples(sampled_df, "weight", "_draws", "lot")) == {
        ("mine",) * 3
    }
    assert mix_sources(table([], DOCUMENTS_SCHEMA), F.col("n")).collect() == []


def test_plan_rebalances_sources(spark, sample_data):
    sources_df = plans.read_table(spark, sample_data, "documents").select(
        "doc_id", "source"
    )
    tokens_before, tokens_after = (
        [tokens for _, tokens in df.groupBy("source").sum("n_tokens").collect()]
        for df in (
            plans.token_counts(spark, sample_data).join(sources_df, "doc_id"),
            plans.temperature_mix(spark, sample_data),
        )
    )
    assert sum(tokens_after) == pytest.approx(sum(tokens_before), rel=0.02)
    assert entropy(tokens_after) > entropy(tokens_before)
