import random

import pyarrow as pa
import pytest

from clickmill.llm import near_dedup, plans
from clickmill.llm.components import connected_components
from clickmill.llm.minhash import SimilarityConfig, compute_shingles, compute_signatures
from clickmill.llm.near_dedup import (
    BLOCK_BYTES,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    generate_random_text,
    read_rows,
    build_rows_with_edge_cases,
)


def test_plan_matches_brute_force(spark, sample_data):
    expected = brute_force.near_duplicates(
        read_rows(sample_data, "documents", "doc_id", "text"), 3, 85
    )
    assert_same_rows(plans.near_duplicate_groups(spark, sample_data), expected)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 60_000])
def test_finds_all_matches_in_dense_cluster_near_threshold(
    table, as_if_large, block_bytes
):
    rng = random.Random(1)
    base_text = generate_random_text(rng, 120)
    chain = [generate_random_text(rng, 100)]
    long_text = generate_random_text(rng, 40_000)
    variants = [
        replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(150)
    ]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    second_order_variants = [
        replace_random_words(rng, text, 2) for text in variants[:40]
    ]
    texts = (
        variants
        + second_order_variants
        + chain
        + [base_text.upper()] * 30
        + [long_text, long_text + " end"]
    )
    rng.shuffle(texts)
    rows = build_rows_with_edge_cases(texts)
    result_df = find_near_duplicates(
        table(rows, extra=["kept", "version", "leader"]),
        SimilarityConfig(3, 85),
        block_bytes,
    )
    assert_same_rows(result_df, brute_force.near_duplicates(rows, 3, 85))


def test_avoids_pairwise_comparison_of_pages_sharing_a_template(table, monkeypatch):
    rng = random.Random(4)
    template = generate_random_text(rng, 87)
    pages = [
        template + "".join(f" p{page}w{n}" for n in range(16)) for page in range(1500)
    ]
    # The last page has the template's 85 shingles plus 15 unique ones, so it exactly meets the similarity threshold.
    rows = list(
        enumerate(
            [
                *pages,
                pages[0] + " end",
                template,
                f"{template} {generate_random_text(rng, 15)}",
            ]
        )
    )

    tile_row_counts = []
    join_tiles = near_dedup._join_tiles

    def count_and_join(tiles, similarity):
        tile_row_counts.append(tiles.count())
        return join_tiles(tiles, similarity)

    monkeypatch.setattr(near_dedup, "_join_tiles", count_and_join)
    result_df = find_near_duplicates(
        table(rows), SimilarityConfig(3, 85), block_bytes=60_000
    )
    assert collect_sorted_tuples(
        result_df.where("NOT kept"), "doc_id", "component_id"
    ) == [(1500, 0), (1502, 1501)]
    assert sum(tile_row_counts) < len(pages) / 10


def test_similarity_threshold_is_exact(table):
    words = [f"w{n}" for n in range(300)]
    rows = enumerate(
        " ".join(part)
        for part in (words[:100], words[:85], words[200:], words[200:284])
    )
    result_df = find_near_duplicates(table(rows), SimilarityConfig(width=1, percent=85))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_minhash_collisions_follow_binomial_distribution():
    texts = [
        " ".join(f"p{pair}w{n}" for n in range(start, start + 90))
        for pair in range(3000)
        for start in (0, 10)
    ]
    signatures = compute_signatures(compute_shingles(pa.array(texts), 1))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.1)
    assert collisions.min() >= SimilarityConfig(percent=80).min_collisions


def test_keeps_one_row_per_group_and_preserves_columns(table):
    rng = random.Random(2)
    text = generate_random_text(rng, 200)
    other_text = generate_random_text(rng, 200)
    rows = [
        (3, text),
        (3, text),
        (4, text),
        (5, replace_random_words(rng, text, 1)),
        (6, other_text),
        (None, other_text),
        (7, None),
        (8, None),
    ]
    deduped_df = drop_near_duplicates(table(rows, extra=["_goes"]))
    assert collect_sorted_tuples(deduped_df, "doc_id", "_goes") == [
        (doc_id, "mine") for doc_id in (None, 3, 6, 7, 8)
    ]
    assert drop_near_duplicates(table([])).collect() == []


def test_long_path_forms_one_connected_component(table):
    path = random.Random(3).sample(range(2000), 2000)
    edges_df = table(
        [*zip(path, path[1:]), (5000, 5000), (7000, 6000)],
        "doc_id long, linked_id long",
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 2000)
    ] + [(7000, 6000)]
