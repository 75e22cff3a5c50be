import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm import bloom, line_dedup, plans
from clickmill.llm.line_dedup import drop_repeated_lines, find_candidate_lines
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_random_text,
    read_rows,
    build_rows_with_edge_cases,
)


def test_plan_matches_brute_force(spark, sample_data):
    expected = list(
        brute_force.remove_repeated_lines(
            read_rows(sample_data, "documents", "doc_id", "text"), 40, 5, max
        )
    )
    for row in expected:
        row["kept_sha256"] = brute_force.sha256(row.pop("text").encode())
    assert_same_rows(plans.repeated_lines(spark, sample_data), expected)


@pytest.mark.parametrize(("keep", "keeper"), [("first", min), ("last", max)])
def test_handles_edge_cases_skew_and_column_name_collisions(
    table, as_if_large, configure, keep, keeper
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(1)
    base_lines = [generate_random_text(rng, rng.randint(1, 4)) for _ in range(150)]
    base_lines += ["", "é" * 9, "é" * 10, "É" * 10, "hot line of text"] * 9

    def random_line():
        return rng.choice([str, str.upper, "\t {}\r".format, "\u00a0{}".format])(
            rng.choice(base_lines)
        )

    rows = build_rows_with_edge_cases(
        [
            "\n".join(random_line() for _ in range(count))
            for count in [5] * 120 + [30_000]
        ]
    )
    deduped_df = drop_repeated_lines(
        table(rows, extra=["n_lines", "key", "_found", "version"]), 10, 3, keep
    )
    passthrough_values = dict.fromkeys(["key", "_found", "version"], "mine")
    assert_same_rows(
        deduped_df,
        [
            row | passthrough_values
            for row in brute_force.remove_repeated_lines(rows, 10, 3, keeper)
        ],
    )


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    hashed_df = (
        spark.range(100_000)
        .union(spark.range(500))
        .withColumn("hash", F.xxhash64("id"))
    )
    duplicate_filter = bloom.build_duplicate_filter(hashed_df)
    candidates_df = duplicate_filter.suspects(hashed_df)
    assert candidates_df.where("id < 500").count() == 1000
    assert candidates_df.where("id >= 500").count() < 1000

    ids, hashes = (column.to_numpy() for column in hashed_df.toArrow().columns)
    folded_filter = duplicate_filter.fold(duplicate_filter.needed_size())
    is_candidate = bloom.might_contain(folded_filter, hashes.view(np.uint64))
    assert len(folded_filter) < duplicate_filter.size / 100
    assert is_candidate[ids < 500].all() and is_candidate[ids >= 500].sum() < 1000


@pytest.mark.parametrize("max_words", [line_dedup.MAX_BROADCAST_WORDS, 1])
def test_prefilters_candidate_lines_regardless_of_broadcast_limit(
    table, monkeypatch, queries_run, max_words
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_WORDS", max_words)
    rng = random.Random(2)
    shared_lines = [generate_random_text(rng, 9) for _ in range(200)]
    texts = [
        "\n".join(["short", *(generate_random_text(rng, 9) for _ in range(10)), line])
        for line in shared_lines * 2
    ]
    candidates = set(
        collect_sorted_tuples(
            find_candidate_lines(table(enumerate(texts)), 10), "doc_id", "line", "key"
        )
    )
    duplicates = {(doc_id, 11, line) for doc_id, line in enumerate(shared_lines * 2)}
    assert duplicates <= candidates and len(candidates - duplicates) < 60
    assert ("Exchange" in queries_run[-1]) == (max_words == 1)


def test_handles_empty_input_and_input_without_long_lines(table):
    assert drop_repeated_lines(table([])).collect() == []
    assert [
        tuple(row) for row in drop_repeated_lines(table([(1, None)])).collect()
    ] == [(1, None, 1, 0)]
