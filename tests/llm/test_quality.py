import math
import random

import pytest

from clickmill.llm import plans
from clickmill.llm.quality import (
    apply_quality_rules,
    calibrate_cutoffs,
    apply_cutoffs,
    max_allowed_rejections,
)
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_random_text,
    read_rows,
    build_rows_with_edge_cases,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


@pytest.mark.parametrize("trials", [0, 10, 58, 59, 200, 900])
def test_binomial_bound_is_exact(trials):
    def binomial_cdf(k):
        return sum(
            math.comb(trials, count) * 0.05**count * 0.95 ** (trials - count)
            for count in range(k + 1)
        )

    max_rejections = max_allowed_rejections(trials, 0.05, 0.05)
    assert binomial_cdf(max_rejections) <= 0.05 < binomial_cdf(max_rejections + 1)


def test_plan_matches_brute_force_counts_and_agrees_with_labels(spark, sample_data):
    verdicts_df = plans.quality_verdicts(spark, sample_data)
    rows = read_rows(sample_data, "documents", "doc_id", "text")
    expected = [
        {"doc_id": doc_id} | brute_force.quality_counts(text) for doc_id, text in rows
    ]
    assert_same_rows(verdicts_df.drop("kept", "failed_rules"), expected)
    labels = dict(read_rows(sample_data, "labels", "doc_id", "quality"))
    outcomes = [
        (row.kept, labels[row.doc_id])
        for row in verdicts_df.where("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert sum(predicted != label for predicted, label in outcomes) <= 0.01 * len(
        outcomes
    )


def test_false_rejection_rate_is_bounded_per_stratum_on_held_out_documents(table):
    """In the synthetic "math" stratum, good and bad documents have the same symbol ratio distribution."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(4000):
        lang, is_good = rng.choice(["en", "math", None]), rng.random() < 0.6
        symbol_ratio = (
            rng.uniform(0, 3)
            if lang == "math"
            else rng.expovariate(8) if is_good else rng.uniform(0.1, 3)
        )
        rows.append(
            (
                doc_id,
                generate_random_text(rng, 40) + "#" * round(40 * symbol_ratio),
                lang,
            )
        )
        labels.append((doc_id, int(is_good)))
    held_out_rows = (
        apply_quality_rules(table(rows, DOCS), table(labels[:2500], LABELS))
        .where("doc_id >= 2500")
        .collect()
    )
    for lang in ("en", "math", None):
        good_rejected, bad_rejected = (
            [
                not row.kept
                for row in held_out_rows
                if (row.lang, labels[row.doc_id][1]) == (lang, q)
            ]
            for q in (1, 0)
        )
        assert sum(good_rejected) <= 0.05 * len(good_rejected)
        assert lang == "math" or sum(bad_rejected) >= 0.7 * len(bad_rejected)


def test_small_and_unseen_strata_use_pooled_cutoffs(table):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            generate_random_text(rng, 20) + "|" * 30 * (doc_id < 20),
            f"lang{doc_id % 5}",
        )
        for doc_id in range(200)
    ]
    cutoffs_df = calibrate_cutoffs(
        table(rows, DOCS),
        table([(doc_id, int(doc_id >= 20)) for doc_id in range(200)], LABELS),
    )
    assert collect_sorted_tuples(
        cutoffs_df, "stratum", "n_good", "good_rejected", "bad_rejected"
    ) == [([], 180, 0, 20)]
    unseen_df = table([(0, rows[0][1], "other"), (1, rows[50][1], "other")], DOCS)
    assert collect_sorted_tuples(
        apply_cutoffs(unseen_df, cutoffs_df), "doc_id", "failed_rules", "kept"
    ) == [(0, ["symbols"], False), (1, [], True)]


def test_edge_case_rows_with_too_few_labels_use_only_base_rules(table):
    rng = random.Random(3)
    texts = [
        generate_random_text(rng, 12) + " <&>" * 3,
        "a b c d e\n \n \na b c d e\nx\nx \nx",
        generate_random_text(rng, 250_000),
        "a b c d",
    ]
    rows = [(*row, None) for row in build_rows_with_edge_cases(texts)]
    labels_df = table([(0, 0), (0, 0), (1, 1), (1, 0), (None, 1), (2, None)], LABELS)
    verdicts_df = apply_quality_rules(
        table(rows, DOCS, extra=["kept", "n_words", "stratum", "_found"]), labels_df
    )
    counts = [
        {"doc_id": doc_id, "stratum": "mine", "_found": "mine"}
        | brute_force.quality_counts(text)
        for doc_id, text, _ in rows
    ]
    expected = [row | {"kept": not row["base_failed"]} for row in counts]
    assert_same_rows(verdicts_df.select(*expected[0]), expected)
    assert apply_quality_rules(table([], DOCS), table([], LABELS)).collect() == []
