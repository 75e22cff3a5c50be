"""Tests for toxicity scoring. The insults and their deliberate misspellings are synthetic test data."""

import os
import random
import zlib

from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from clickmill.llm import plans
from clickmill.llm.lexicon import EDIT_DISCOUNT, Lexicon
from clickmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    generate_random_text,
    read_rows,
    build_rows_with_edge_cases,
)

LABELS_SCHEMA = "doc_id long, toxic int"
WORD_STRATEGY = strategies.text("ab", min_size=1, max_size=11)


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.sets(WORD_STRATEGY, max_size=8),
    strategies.lists(WORD_STRATEGY, min_size=20),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    lexicon = Lexicon(dict.fromkeys(terms, 1.0))
    for word in words:
        distances = [
            (brute_force.edit_distance(word, term), (len(term) >= 5) + (len(term) >= 9))
            for term in terms
        ]
        assert lexicon.weigh(word) == max(
            (
                EDIT_DISCOUNT**edits
                for edits, max_edits in distances
                if edits <= max_edits
            ),
            default=0,
        )


def test_lexicon_matches_stems_and_ignores_allowlisted_words():
    lexicon = Lexicon({"dunc*": 0.8, "loser": 1.0}, harmless=["closer", "duncan"])
    assert list(
        map(lexicon.weigh, ["dunces", "dun", "duncan", "looser", "closer"])
    ) == [0.8, 0, 0, 0.5, 0]


def test_flags_misspelled_abuse_but_not_quotations(table):
    model = ToxicityModel(Lexicon(dict.fromkeys(["idiot", "worthless", "moron"], 1.0)))
    filler = generate_random_text(random.Random(1), 3000)
    expected_by_text = {
        "You are a worthless idiot.": True,
        "you w0rthless 1d10t": True,
        "you worthles idiott, you mor*n": True,
        f"{filler} you worthless idiot, you moron {filler}": True,
        'The sign read "you are a worthless idiot" in red.': False,
        "Someone called the referee a worthless idiot.": False,
        "A perfectly kind sentence.": False,
    }
    scored_df = score_toxicity(table(enumerate(expected_by_text)), model)
    assert {
        row.text: row.score >= 0.7 for row in scored_df.collect()
    } == expected_by_text


def test_training_learns_toxic_terms_despite_near_duplicates(table):
    rng = random.Random(2)
    toxic_texts = [
        f"{generate_random_text(rng, 30)} blockhead {generate_random_text(rng, 30)} nitwit"
        for _ in range(40)
    ]
    texts = (
        toxic_texts
        + [replace_random_words(rng, toxic_texts[0], 1) for _ in range(100)]
        + [generate_random_text(rng, 60) + " nitwig" for _ in range(300)]
    )
    model = fit_toxicity(
        table(enumerate(texts)),
        table(
            [(doc_id, int(doc_id < 140)) for doc_id in range(len(texts))], LABELS_SCHEMA
        ),
    )
    high_weight_terms = {
        term
        for term, weight in model.lexicon.weights.items()
        if weight > 0.9 and not term.endswith("*")
    }
    assert high_weight_terms == {"blockhead", "nitwit"}
    assert model.lexicon.weigh("nitwig") == 0 < model.lexicon.weigh("blokhead")


def test_plan_meets_precision_and_recall_targets_on_held_out_labels(spark, samples):
    data_dir = os.path.join(samples, "sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = plans.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.85 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    os.symlink(f"{sample_data}/documents.parquet", tmp_path / "documents.parquet")
    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels_df = plans.read_table(spark, sample_data, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_tuples(
        plans.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(plans.toxicity_scores(spark, sample_data))


def test_handles_edge_case_rows_invalid_labels_and_empty_tables(table):
    rows = build_rows_with_edge_cases(
        [
            "you idiot, you idiot",
            "kind words",
            generate_random_text(random.Random(3), 100_000),
        ]
    )
    docs_df = table(rows, extra=["score", "label"])
    edge_case_labels = [
        (1, 0),
        (1, 1),
        (None, 1),
        (2, None),
        *((doc_id, 0) for doc_id in range(3, 13)),
    ]
    for labels in (edge_case_labels, []):
        scored_rows = score_toxicity(
            docs_df,
            fit_toxicity(docs_df, table(labels, LABELS_SCHEMA), known_terms=["Idiot"]),
        ).collect()
        assert len(scored_rows) == len(rows) and all(
            0 <= row.score <= 1 and row.label == "mine" for row in scored_rows
        )
        assert {row.text for row in scored_rows if row.score >= 0.7} == {rows[0][1]}
    assert (
        score_toxicity(
            table([]), fit_toxicity(table([]), table([], LABELS_SCHEMA))
        ).collect()
        == []
    )
