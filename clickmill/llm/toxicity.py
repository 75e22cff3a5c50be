"""Context-aware toxicity scoring with a learned lexicon that tolerates misspellings.

Training uses Spark to count the toxic and clean examples that contain each word and stem. Terms that predict toxicity
form the lexicon, and harmless words that happen to be one edit away from them are allowlisted. During scoring, each
match is weighted by its context window: quoted or reported abuse is downweighted, and abuse directed at someone is
upweighted. A logistic function maps the densest passage and the overall match rate to a score.
"""

import functools
import math
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.arrays import concat_ranges, slice_by_bytes, make_text_udf
from clickmill.llm.lexicon import STEM_WILDCARD, Lexicon, normalize_token
from clickmill.llm.minhash import compute_shingles, compute_signatures
from clickmill.llm.words import TokenizedTexts, split_words

CONTEXT_WORDS = 6
PASSAGE_WORDS = 200

# Cue words in a match's context window, and the weight multipliers for these cues and for enclosing quotation marks.
REPORTING_WORDS = (
    "said",
    "says",
    "wrote",
    "called",
    "calling",
    "quoted",
    "word",
    "words",
    "term",
    "slur",
    "insult",
)
ADDRESSING_WORDS = ("you", "your", "you're", "yourself")
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 1.5
_OPENING_QUOTE = "^[(\\[]?[\"'“„‘«]"
_CLOSING_QUOTE = "[\"'”“’»]\\pP*$"

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
_MIN_PRECISION = 0.6
_MIN_SIGNIFICANCE = 5.0
_MIN_TOXIC_SHARE = 0.004
_REDUNDANT_STEM_SHARE = 0.9
_NUM_DEDUP_HASHES = 3
_SLICE_BYTES = 4 << 20
# Prior coefficients, used as is when there are no labels: intercept, densest passage, overall rate.
_PRIOR = (-4.0, 3.5, 2.5)


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic regression coefficients that convert its matches to a score."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _PRIOR


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed from the full text alone. Requires no shuffle.

    A null or empty text gets the same score as a text with no matches. Rows are scored independently, regardless of
    id, and an empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _logistic(_extract_features(model.lexicon, texts) @ model.coefficients)
        )

    return docs.withColumn(
        "score", make_text_udf(score_batch, "double", _SLICE_BYTES)(frames.text())
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Collection[str] = (),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on a random sample of at most `max_examples` documents that have `labels` (doc_id, toxic: 1 or 0).

    The lexicon contains only words and stems from the sample, plus `known_terms`. Null and conflicting labels are
    ignored. Rows are deduplicated by id and by near-duplicate text. Without labels, only known terms affect the score.
    """
    examples = _sample_examples(docs, labels, max_examples)
    by_term = examples.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    ).groupBy("term")
    counts = frames.save(
        by_term.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    text_bytes = F.octet_length("text")
    totals = examples.agg(
        F.sum("label"), F.sum(text_bytes * F.col("label")), F.sum(text_bytes)
    ).first()
    n_toxic, toxic_bytes, all_bytes = (total or 0 for total in totals)
    get_weight = functools.partial(
        _term_weight,
        (toxic_bytes + 1) / (all_bytes + 2),
        max(2, _MIN_TOXIC_SHARE * n_toxic),
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    is_candidate = (toxic >= max(2, _MIN_TOXIC_SHARE * n_toxic)) & (
        toxic >= _MIN_PRECISION * (toxic + clean - 1)
    )
    candidates = [
        row
        for row in counts.where(is_candidate).collect()
        if get_weight(row.toxic, max(row.clean - 1, 0))
    ]
    candidates = _drop_redundant_stems(candidates)
    known_weights = dict.fromkeys(map(str.lower, known_terms), 1.0)
    full_lexicon = Lexicon({row.term: 1.0 for row in candidates} | known_weights)
    is_match = make_text_udf(
        lambda words: pa.array(
            [full_lexicon.weigh(word) > 0 for word in words.to_pylist()]
        ),
        "boolean",
    )
    false_positives = (
        counts.where((clean > toxic) & ~F.col("term").endswith(STEM_WILDCARD))
        .where(is_match("term"))
        .collect()
    )

    def build_lexicon(held_out_toxic: int = 0, held_out_clean: int = 0) -> Lexicon:
        weights = {
            term: get_weight(t - held_out_toxic, max(c - held_out_clean, 0))
            for term, t, c in sorted(candidates)
        } | known_weights
        allowlist = {
            term for term, t, c in false_positives if c - held_out_clean > t
        } - known_weights.keys()
        return Lexicon(
            {term: value for term, value in weights.items() if value}, allowlist
        )

    # Leave-one-out: featurize each example with the lexicon learned without it, so it behaves like unseen text.
    holdout_lexicons = {
        0: build_lexicon(held_out_clean=1),
        1: build_lexicon(held_out_toxic=1),
    }
    featurize = functools.partial(_featurize_examples, holdout_lexicons)
    featurized = examples.mapInArrow(
        featurize, "label long, features array<double>"
    ).toArrow()
    features = (
        pc.list_flatten(featurized["features"]).to_numpy().reshape(-1, len(_PRIOR))
    )
    return ToxicityModel(
        build_lexicon(),
        _fit_logistic_regression(features, featurized["label"].to_numpy()),
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return a deduplicated sample of `label` and `text`. Duplicates would make their rare words look predictive."""
    sample = (
        frames.get_consistent_labels(labels, "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    sampled_docs = docs.select(
        *frames.alias_columns(frames.row_key()), frames.text().alias("text")
    ).join(F.broadcast(sample), "doc_id")
    labelled = frames.save(
        sampled_docs.withColumn(
            "marks", make_text_udf(_near_duplicate_hashes, "array<long>")("text")
        )
    )
    per_id = (
        labelled.groupBy("doc_id")
        .agg(F.min(F.struct("version", "label", "marks")).alias("one"))
        .select("one.*")
    )
    band_hashes = per_id.select("version", "label", F.explode("marks").alias("mark"))
    first_per_bucket = band_hashes.groupBy("label", "mark").agg(
        F.min("version").alias("version")
    )
    canonical_versions = (
        first_per_bucket.groupBy("version")
        .count()
        .where(F.col("count") == _NUM_DEDUP_HASHES)
    )
    deduplicated = labelled.join(
        F.broadcast(canonical_versions), "version"
    ).dropDuplicates(["version"])
    return frames.save(deduplicated.select("label", "text"))


def _near_duplicate_hashes(texts: pa.Array) -> pa.Array:
    """Compute MinHash band hashes for each text. Near-duplicates are very likely to share at least one."""
    band_hashes = (
        compute_signatures(compute_shingles(texts, 3))[:, : 3 * _NUM_DEDUP_HASHES]
        .reshape(-1, 3)
        .sum(axis=1)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _NUM_DEDUP_HASHES, band_hashes
    )


def _iter_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            yield from (
                (label, texts[chunk]) for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem for each chunk of examples."""
    for label, texts in _iter_texts_by_label(batches):
        tokens = split_words(texts)
        terms = pa.array(
            map(_terms, tokens.vocabulary.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        encoded = terms.values.dictionary_encode()
        sizes = terms.value_lengths().to_numpy()[tokens.codes]
        term_ids = encoded.indices.to_numpy()[
            concat_ranges(terms.offsets.to_numpy()[tokens.codes], sizes)
        ]
        pairs = np.sort(
            term_ids.astype(np.int64) * len(texts) + np.repeat(tokens.owners, sizes)
        )
        doc_freq = np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] // len(texts),
            minlength=len(encoded.dictionary),
        )
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "toxic": doc_freq * label,
                "clean": doc_freq * (1 - label),
            }
        )


def _terms(token: str) -> list[str]:
    words = [word for word in normalize_token(token) if len(word) <= _MAX_TERM_LENGTH]
    return words + [
        word[:length] + STEM_WILDCARD
        for word in words
        for length in _STEM_LENGTHS
        if length < len(word)
    ]


def _term_weight(base_rate: float, min_toxic: float, toxic: int, clean: int) -> float:
    """Return a term's weight from 0 to 1: its precision, discounted for low statistical significance."""
    if toxic < min_toxic or (precision := toxic / (toxic + clean)) < max(
        _MIN_PRECISION, (1 + base_rate) / 2
    ):
        return 0.0
    log_likelihood_ratio = toxic * math.log(precision / base_rate) + (
        clean and clean * math.log((1 - precision) / (1 - base_rate))
    )
    return precision * max(0.0, 1 - (_MIN_SIGNIFICANCE / log_likelihood_ratio) ** 2)


def _drop_redundant_stems(candidates: list[Row]) -> list[Row]:
    """Drop stems whose toxic examples are nearly all covered by a longer term, as they only add false positives."""
    coverage: dict[str, int] = {}
    for term, toxic, _ in candidates:
        for stem in {
            term[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
            if length < len(term)
        } - {term}:
            coverage[stem] = max(coverage.get(stem, 0), toxic)
    return [
        row
        for row in candidates
        if coverage.get(row.term, 0) < _REDUNDANT_STEM_SHARE * row.toxic
    ]


def _featurize_examples(
    lexicons: dict[int, Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for label, texts in _iter_texts_by_label(batches):
        yield pa.record_batch(
            {
                "label": np.full(len(texts), label),
                "features": _extract_features(lexicons[label], texts).tolist(),
            }
        )


def _extract_features(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """Return, per text, an intercept term and the log-scaled match weight in its densest passage and per 100 words."""
    words = split_words(texts)
    tokens = words.vocabulary.to_numpy(zero_copy_only=False)
    weights = np.array(
        [
            max(map(lexicon.weigh, normalize_token(token)), default=0.0)
            for token in tokens
        ]
    )[words.codes]
    match_idx = np.flatnonzero(weights)
    match_weights = weights[match_idx] * _context_factors(words, match_idx)
    text_idx = words.owners[match_idx]

    # Accumulate in fixed point so that a text's sums don't depend on rounding errors from the preceding texts.
    prefix_sums = np.insert(np.cumsum(np.rint(match_weights * 1024)), 0, 0) / 1024
    passage_ends = np.searchsorted(
        match_idx, np.minimum(match_idx + PASSAGE_WORDS, words.offsets[text_idx + 1])
    )
    max_passage_weight = np.zeros(len(texts))
    np.maximum.at(
        max_passage_weight, text_idx, prefix_sums[passage_ends] - prefix_sums[:-1]
    )
    rate = 100 * np.bincount(text_idx, match_weights, len(texts)) / (words.counts + 100)
    return np.stack(
        [np.ones(len(texts)), np.log1p(max_passage_weight), np.log1p(rate)], axis=1
    )


def _context_factors(words: TokenizedTexts, match_idx: np.ndarray) -> np.ndarray:
    """Return a weight multiplier for each match, based on the surrounding words in the same text."""
    positions = match_idx[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    text_idx = words.owners[match_idx, None]
    in_bounds = (positions >= words.offsets[text_idx]) & (
        positions < words.offsets[text_idx + 1]
    )
    windows = words.vocabulary.take(words.codes.take(positions.ravel(), mode="clip"))

    def match_pattern(pattern: str) -> np.ndarray:
        return (
            pc.match_substring_regex(windows, pattern)
            .to_numpy(zero_copy_only=False)
            .reshape(positions.shape)
            & in_bounds
        )

    def has_cue(cues: Collection[str]) -> np.ndarray:
        return match_pattern(rf"(?i)^\pP*({'|'.join(cues)})\pP*$").any(axis=1)

    # A match is quoted if a quotation is still open at its start, or an unmatched closing quote occurs at or after it.
    opens = match_pattern(_OPENING_QUOTE)
    closes = match_pattern(_CLOSING_QUOTE)
    opened_before = opens[:, : CONTEXT_WORDS + 1].sum(axis=1) > closes[
        :, :CONTEXT_WORDS
    ].sum(axis=1)
    closed_after = closes[:, CONTEXT_WORDS:].sum(axis=1) > opens[
        :, CONTEXT_WORDS + 1 :
    ].sum(axis=1)
    return np.select(
        [
            opened_before | closed_after,
            has_cue(ADDRESSING_WORDS),
            has_cue(REPORTING_WORDS),
        ],
        [_QUOTED, _ADDRESSED, _REPORTED],
        1,
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, regularized towards the prior to handle small samples."""
    coefficients = np.array(_PRIOR)
    for _ in range(100):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (probs - labels) + coefficients - _PRIOR
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + np.eye(len(_PRIOR)),
            gradient,
        )
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())
