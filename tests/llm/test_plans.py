"""Check the built-in plans' output schemas and compare the exact plans with their reference SQL in DuckDB."""

import pyarrow.parquet as pq
import pytest

from clickmill.llm import frames, plans, plans_sql
from tests.columns import schema_string
from tests.compare import assert_same_rows, run_sql

TABLES = ("documents", "labels", "pages", "embeddings")

EXPECTED_SCHEMAS = {
    plans.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    plans.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    plans.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    plans.packed_pieces: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint"
    ),
    plans.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, failed_rules string"
    ),
    plans.temperature_mix: (
        "doc_id bigint, source string, n_tokens bigint, epoch bigint, source_weight double, position double"
    ),
    plans.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    plans.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    plans.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    plans.repeated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
}


@pytest.mark.parametrize(
    "plan",
    [plan for plan in EXPECTED_SCHEMAS if hasattr(plans_sql, plan.__name__.upper())],
)
def test_plan_matches_reference_sql(spark, sample_data, plan):
    expected = run_sql(sample_data, getattr(plans_sql, plan.__name__.upper()), TABLES)
    assert_same_rows(plan(spark, sample_data), expected)


@pytest.mark.parametrize("plan", [plans.repeated_passages, plans.nearest_vectors])
def test_plan_output_is_independent_of_task_count(
    spark, sample_data, monkeypatch, plan
):
    expected = plan(spark, sample_data).collect()
    monkeypatch.setattr(frames, "MAX_TASKS", 2)
    assert_same_rows(plan(spark, sample_data), expected)


@pytest.mark.parametrize("plan", EXPECTED_SCHEMAS)
def test_plan_returns_expected_schema_for_empty_corpus(
    spark, sample_data, tmp_path, plan
):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_data}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result_df = plan(spark, str(tmp_path))
    assert (schema_string(result_df), result_df.collect()) == (
        EXPECTED_SCHEMAS[plan],
        [],
    )
