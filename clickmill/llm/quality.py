"""Document quality rules with cutoffs calibrated to statistically bound the false rejection rate.

Two fixed base rules reject very short and very repetitive texts. Every other rule has a grid of cutoffs from loose
to strict, defined before any label is seen. A *setting* is a subset of the rules at one grid index. Labelled
documents are used only as a holdout set for testing the settings ("Learn then Test", Angelopoulos et al., 2021):

1. In each stratum, an exact binomial test checks whether a setting may exceed the allowed false rejection rate.
   Cutoffs are tested in order until one fails. This fixed-sequence testing needs no multiple-testing correction.
2. The error probability is split across all rule subsets and strata (Bonferroni correction).
3. The bound therefore holds for all passing settings simultaneously, so each stratum can select the one with the
   fewest misclassified documents.
"""

import functools
import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.arrays import (
    get_string_buffers,
    segment_sums,
    find_runs,
    mix64,
    make_text_udf,
)
from clickmill.llm.words import TokenizedTexts, split_words, window_hashes
from clickmill.operators.joins import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WIDTH = 5
SYMBOLS = b"#*$%&|<>"
NUM_CUTOFFS = 24

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_text_lines",
)

_SETTINGS_SCHEMA = "stratum array<string>, cutoffs map<string, double>, n_good long, good_rejected long, bad_rejected long"


class QualityRule(NamedTuple):
    """Rejects a document whose `signal`, a SQL expression over its counts, exceeds a cutoff in the given range."""

    name: str
    signal: str
    loosest: float
    strictest: float

    def ladder(self) -> list[float]:
        """Return the candidate cutoffs for calibration, from loosest to strictest."""
        return np.geomspace(self.loosest, self.strictest, NUM_CUTOFFS).tolist()


DEFAULT_QUALITY_RULES = (
    QualityRule("symbols", "n_symbols / n_words", 4.0, 0.05),
    QualityRule("repeated_lines", "n_dup_lines / n_text_lines", 0.95, 0.3),
    QualityRule("long_words", "word_chars / n_words", 40.0, 8.0),
    QualityRule("short_words", "n_words / word_chars", 0.95, 0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = DEFAULT_QUALITY_RULES,
    **risk,
) -> DataFrame:
    """Calibrate cutoffs on labelled documents and apply them to all. `risk` is passed to `calibrate_cutoffs`."""
    return apply_cutoffs(
        docs, calibrate_cutoffs(docs, labels, stratum, rules, **risk), stratum, rules
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` and `base_failed` for each full text. Null or empty texts have zero counts and fail.

    `word_chars` counts code points in words. `n_text_lines` counts non-blank lines, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts words covered by a 5-gram that is repeated within the text.
    """

    def build_columns(counts: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        return {name: counts[name] for name in COUNT_COLUMNS} | {
            "base_failed": (counts["n_words"] < MIN_WORDS) | is_repetitive
        }

    count_udf = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return frames.extend(docs, count_udf(frames.text()), build_columns)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = DEFAULT_QUALITY_RULES,
    *,
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
    min_good: int = 200,
) -> DataFrame:
    """Choose cutoffs from `labels` (doc_id, quality: 1 good, 0 bad), which must be a random sample of the corpus.

    With the given confidence, the combined cutoffs in every stratum reject at most `max_false_rejection` of the
    good documents that pass the base rules. Values of `stratum` with fewer than `min_good` such labels are pooled
    into one stratum, and the guarantee holds for the pool. Null is treated as a regular stratum value. Null and
    conflicting labels are ignored, and duplicate rows count once.

    Returns one row per stratum: `stratum` (a single-element array, or empty for the pool), `cutoffs` by rule,
    `n_good`, and the holdout counts `good_rejected` and `bad_rejected`. If no setting passes, `cutoffs` is empty.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1 and rules):
        raise ValueError(
            "Calibration needs a rule, and a risk and a confidence between 0 and 1."
        )
    keyed_docs = docs.select(
        *frames.alias_columns(frames.row_key()),
        "text",
        _stratum_key(stratum).alias("stratum"),
    )
    holdout = add_quality_metrics(
        lookup_join(
            keyed_docs,
            frames.get_consistent_labels(labels, "quality"),
            ["doc_id"],
            "inner",
        )
    )
    cutoff_indices = F.array(*map(_first_rejecting_cutoff_index, rules)).alias("rungs")
    deduplicated = (
        holdout.where(~F.col("base_failed"))
        .select("doc_id", "version", "stratum", "label", cutoff_indices)
        .distinct()
    )
    doc_counts = frames.save(deduplicated.groupBy("stratum", "label", "rungs").count())

    good_counts = doc_counts.groupBy("stratum").agg(
        F.sum(F.col("label") * F.col("count")).alias("n_good")
    )
    large_strata = frames.save(good_counts.where(F.col("n_good") >= min_good))
    group_key = F.when(F.col("n_good").isNotNull(), F.col("stratum")).otherwise(
        _pool_key()
    )
    pooled = doc_counts.join(large_strata, "stratum", "left").groupBy(
        group_key.alias("stratum"), "label", "rungs"
    )
    select_setting = functools.partial(
        _choose,
        tuple(rules),
        max_false_rejection,
        (1 - confidence) / (large_strata.count() + 1),
    )
    by_stratum = pooled.agg(F.sum("count").alias("docs")).groupBy("stratum")
    return frames.save(
        by_stratum.applyInPandas(lambda pdf: select_setting(pdf), _SETTINGS_SCHEMA)
    )


def apply_cutoffs(
    docs: DataFrame,
    settings: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = DEFAULT_QUALITY_RULES,
) -> DataFrame:
    """Add the `add_quality_metrics` columns, `failed_rules` (calibrated rules only) and `kept` (all rules pass).

    A stratum without its own settings falls back to the pooled settings. A signal equal to its cutoff passes. Rows
    are evaluated independently, regardless of id. Empty input produces empty output.
    """
    pool_row = settings.where(F.size("stratum") == 0).select("cutoffs").first()
    fallback_cutoffs = pool_row.cutoffs if pool_row else {}

    def build_columns(setting: Column) -> dict[str, Column]:
        def get_name_if_failed(rule: QualityRule) -> Column:
            cutoff = F.when(
                setting.isNotNull(), setting["cutoffs"][rule.name]
            ).otherwise(fallback_cutoffs.get(rule.name))
            return F.when(_signal(rule) > cutoff, rule.name)

        failed_rules = F.array_compact(F.array(*map(get_name_if_failed, rules)))
        return {
            "failed_rules": failed_rules,
            "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
        }

    lookup = settings.select("stratum", "cutoffs")
    return frames.add_lookup_columns(
        add_quality_metrics(docs),
        lookup,
        {"stratum": _stratum_key(stratum)},
        build_columns,
        few_keys=True,
    )


def max_allowed_rejections(trials: int, risk: float, error: float) -> int:
    """Return the most rejections in `trials` whose exact binomial upper bound is within `risk`, or -1 if none is."""
    counts = np.arange(1, int(trials * risk) + 1)
    log_ratios = np.log((trials - counts + 1) / counts * risk / (1 - risk))
    log_pmf = trials * np.log1p(-risk) + np.concatenate([[0], np.cumsum(log_ratios)])
    return int(np.sum(np.logaddexp.accumulate(log_pmf) <= np.log(error))) - 1


def _stratum_key(column: str) -> Column:
    """Wrap the column in an array to get a null-safe join key."""
    return F.array(F.col(column).cast("string"))


def _pool_key() -> Column:
    return F.array().cast("array<string>")


def _signal(rule: QualityRule) -> Column:
    return F.when(~F.col("base_failed"), F.expr(rule.signal))


def _first_rejecting_cutoff_index(rule: QualityRule) -> Column:
    return NUM_CUTOFFS - F.size(
        F.filter(F.lit(rule.ladder()), lambda cutoff: _signal(rule) > cutoff)
    )


def _choose(
    rules: Sequence[QualityRule], risk: float, error: float, tally: pd.DataFrame
) -> pd.DataFrame:
    """Select the best setting for one stratum from its document counts by label and cutoff indices."""
    cutoff_indices = np.stack(tally["rungs"])
    doc_counts = tally["docs"].to_numpy()
    is_good = tally["label"].to_numpy() == 1
    rule_indices = range(len(rules))
    rule_subsets = [
        list(subset)
        for size in rule_indices
        for subset in itertools.combinations(rule_indices, size + 1)
    ]
    n_good = int(doc_counts[is_good].sum())
    max_rejections = max_allowed_rejections(n_good, risk, error / len(rule_subsets))

    # Ties go to the first setting, which has the fewest rules and the loosest cutoffs.
    best = ({}, 0, 0)
    for subset in rule_subsets:
        first_rejecting = cutoff_indices[:, subset].min(axis=1)
        good_rejected, bad_rejected = (
            np.bincount(first_rejecting, doc_counts * mask, NUM_CUTOFFS + 1)
            .cumsum()
            .astype(int)
            for mask in (is_good, ~is_good)
        )
        for cutoff_idx in np.flatnonzero(good_rejected[:NUM_CUTOFFS] <= max_rejections):
            if bad_rejected[cutoff_idx] - good_rejected[cutoff_idx] > best[2] - best[1]:
                best = (
                    {rules[i].name: rules[i].ladder()[cutoff_idx] for i in subset},
                    good_rejected[cutoff_idx],
                    bad_rejected[cutoff_idx],
                )
    return pd.DataFrame([(tally["stratum"][0], best[0], n_good, best[1], best[2])])


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocab_bytes, offsets = get_string_buffers(words.vocabulary)
    symbol_counts = segment_sums(
        np.isin(vocab_bytes, list(SYMBOLS), kind="table"), offsets
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_lines, n_distinct_lines = _count_lines(texts)
    sums = [
        segment_sums(per_word[words.codes], words.offsets)
        for per_word in (word_lengths, symbol_counts)
    ]
    counts = [
        words.counts,
        *sums,
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    row_idx = pc.list_parent_indices(lines_by_text).to_numpy()[is_non_blank]
    distinct_line_rows = np.unique(
        row_idx * len(lines)
        + lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    ) // len(lines)
    return np.bincount(row_idx, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    hashes, is_full_window = window_hashes(words, REPEAT_WIDTH)
    starts = np.flatnonzero(is_full_window)
    keys = (
        hashes[starts]
        + mix64(np.arange(len(words.counts), dtype=np.uint64))[words.owners[starts]]
    )
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WIDTH):
        is_covered[repeated_starts + shift] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
