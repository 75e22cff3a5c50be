import random

import pytest

from clickmill.llm import frames, pages, plans
from clickmill.llm.anchors import AnchorSampler
from clickmill.llm.substring_dedup import decode_kept_text, remove_repeated_passages
from clickmill.llm.suffix_index import SuffixIndex
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_random_text,
    read_rows,
    build_rows_with_edge_cases,
)


def test_plan_matches_brute_force(spark, sample_data):
    rows = read_rows(sample_data, "documents", "doc_id", "text")
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(deduped["kept_bytes"]),
            "n_spans": len(deduped["removed"]),
            "kept_sha256": brute_force.sha256(deduped["kept_bytes"]),
        }
        for (doc_id, text), deduped in zip(
            rows, brute_force.repeated_passages(rows, 50)
        )
    ]
    assert_same_rows(plans.repeated_passages(spark, sample_data), expected)


@pytest.mark.parametrize(
    ("size", "batches", "hot_count"),
    [(50, 5, 10_000), (50, 1, 3), (11, 3, 20), (130, 2, 8)],
)
def test_handles_overlapping_excerpts_edge_cases_and_column_collisions(
    table, as_if_large, size, batches, hot_count
):
    rng = random.Random(size + batches)
    source_texts = [
        generate_random_text(rng, 150),
        "".join(rng.choices("ab", k=600)),
        "\0" * 200,
        "xyz" * 90,
        "".join(rng.choices("é漢", k=300)),
    ]

    def sample_excerpt():
        source = rng.choice(source_texts)
        start = rng.randrange(len(source))
        return source[
            start : start + rng.randint(size // 2, 2 * size)
        ] + generate_random_text(rng, rng.randint(0, 3))

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 6))) for _ in range(200)
    ]
    rows = build_rows_with_edge_cases(texts)
    rng.shuffle(rows)
    docs_df = table(rows, extra=["removed", "_repeats", "version"])
    deduped_df = remove_repeated_passages(
        docs_df, size, batches=batches, hot_count=hot_count
    )
    passthrough_values = dict.fromkeys(["_repeats", "version"], "mine")
    assert_same_rows(
        deduped_df.drop("text"),
        [row | passthrough_values for row in brute_force.repeated_passages(rows, size)],
    )


def test_handles_texts_longer_than_a_slice_and_matches_at_minimum_length(table):
    rng = random.Random(1)
    long_text = generate_random_text(rng, 400_000).replace("é", "e")
    short_text = generate_random_text(rng, 50).replace("é", "e")
    rows = [
        (1, long_text),
        (2, f"<{long_text}>"),
        (3, short_text + "é"),
        (4, f"[{short_text[:49]}]"),
        (5, f"<{short_text[:50]}>"),
        (6, short_text + "è"),
    ]
    deduped_df = (
        remove_repeated_passages(table(rows))
        .where("doc_id IN (2, 4, 5, 6)")
        .select("doc_id", decode_kept_text())
    )
    assert collect_sorted_tuples(deduped_df) == [
        (2, "<>"),
        (4, rows[3][1]),
        (5, "<>"),
        (6, "\ufffd"),
    ]
    assert remove_repeated_passages(table([])).collect() == []


def test_routing_records_through_hubs_matches_brute_force(table, monkeypatch):
    monkeypatch.setattr(pages, "MAX_DIRECT_SHARDS", 0)
    rng = random.Random(3)
    passages = [generate_random_text(rng, 15) for _ in range(30)]
    rows = build_rows_with_edge_cases(
        [
            " ".join([*rng.sample(passages, 2), generate_random_text(rng, 20)])
            for _ in range(60)
        ]
    )
    deduped_df = remove_repeated_passages(table(rows), batches=2, hot_count=5)
    assert_same_rows(deduped_df.drop("text"), brute_force.repeated_passages(rows, 50))


def test_levels_compact_into_power_of_two_batch_counts(spark, table):
    rng = random.Random(2)
    index = SuffixIndex(spark, AnchorSampler(50), 0, 100)
    texts = [generate_random_text(rng, 40).encode() for _ in range(5)]
    for doc_id, text in enumerate([*texts, texts[0]]):
        index.add(table([(doc_id, text)], "doc_id long, text binary"))
    index.compact()
    assert [level.batches for level in index.levels] == [4, 2]
    assert {row.doc_id for row in index.matches().collect()} == {0, 5}


def test_add_shuffles_new_suffixes_but_not_existing_levels(spark, table, queries_run):
    rng = random.Random(4)
    index = SuffixIndex(spark, AnchorSampler(50), 0, 100)
    duplicate_text = generate_random_text(rng, 40).encode()
    unique_text = generate_random_text(rng, 40).encode()
    batches = [
        table([row], "doc_id long, text binary")
        for row in enumerate([duplicate_text, b"", unique_text, duplicate_text])
    ]
    queries_run.clear()
    for batch_df in batches:
        index.add(batch_df)
    # The third query merges two levels. Each of the others scans and shuffles only its own batch.
    operator_counts = [
        (plan.count("FileScan"), plan.count("Exchange")) for plan in queries_run
    ]
    assert operator_counts == [(1, 1), (1, 1), (0, 0), (1, 1), (1, 1)]
    assert {row.doc_id for row in index.matches().collect()} == {0, 3}


def test_multiple_shards_per_task_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(frames, "MAX_TASKS", 1)
    rng = random.Random(5)
    passages = [generate_random_text(rng, 15) for _ in range(30)]
    rows = build_rows_with_edge_cases(
        [f"{rng.choice(passages)} {generate_random_text(rng, 20)}" for _ in range(60)]
    )
    assert_same_rows(
        remove_repeated_passages(table(rows)).drop("text"),
        brute_force.repeated_passages(rows, 50),
    )
