import random

import pytest

import corpus_pipeline
from clickmill.llm import plans
from clickmill.runtime import materialize
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import generate_random_text, build_rows_with_edge_cases

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages_separately(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark, sample_data, library_ids):
    filtered_df, line_deduped_df, near_deduped_df, mixed_df, pieces_df = (
        run_stages_separately(
            spark, plans.read_table(spark, sample_data, "documents"), sample_data
        )
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        plans.quality_verdicts(spark, sample_data).where("kept"), "doc_id"
    )

    reference_rows = brute_force.remove_repeated_lines(
        collect_sorted_tuples(filtered_df, "doc_id", "text"), 40, 5, max
    )
    expected = [
        (row["doc_id"], row["text"], len(row["text"]))
        for row in reference_rows
        if row["n_dropped"] < row["n_lines"]
    ]
    assert (
        collect_sorted_tuples(line_deduped_df, "doc_id", "text", "n_chars") == expected
    )

    groups = brute_force.near_duplicates(
        collect_sorted_tuples(line_deduped_df, "doc_id", "text"), 5, 80
    )
    assert collect_sorted_tuples(near_deduped_df, "doc_id") == [
        (row["doc_id"],) for row in groups if row["kept"]
    ]

    tokens_before, tokens_after = (
        {
            doc_id: len(library_ids(text))
            for doc_id, text in collect_sorted_tuples(df, "doc_id", "text")
        }
        for df in (near_deduped_df, mixed_df)
    )
    assert (
        tokens_after.items() < tokens_before.items()
        and len(tokens_after) == mixed_df.count()
    )
    assert sum(tokens_after.values()) == pytest.approx(
        0.8 * sum(tokens_before.values()), rel=0.03
    )

    assert dict(collect_sorted_tuples(pieces_df.groupBy("doc_id").sum("length"))) == {
        doc_id: tokens + 1 for doc_id, tokens in tokens_after.items()
    }
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, sample_data)
    ) == collect_sorted_tuples(pieces_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_column_name_collisions(
    spark, table, sample_data, name, stage
):
    rng = random.Random(1)
    rows = build_rows_with_edge_cases(
        [generate_random_text(rng, num_words) for num_words in (30, 40, 50, 20_000)]
    )
    extra_columns = ["kept", "original", "row", "n_lines", "epoch", "version", "a.b"]
    docs_df = table(
        [(*row, None, rng.choice(["web", None]), None) for row in rows],
        DOCUMENTS_SCHEMA,
        extra_columns,
    )
    result_df = stage(spark, docs_df, sample_data)
    assert (result_rows := result_df.collect())
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert {row[column] for row in result_rows for column in extra_columns} == {
            "mine"
        }


def test_empty_input_produces_empty_output(spark, table, sample_data):
    assert all(
        df.isEmpty()
        for df in run_stages_separately(spark, table([], DOCUMENTS_SCHEMA), sample_data)
    )
