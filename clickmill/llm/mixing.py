"""Temperature sampling across sources: upweight small sources relative to large ones within a token budget.

A source's weight is its token share raised to an exponent, then normalised. The exponent is found by bisection.
Each source's budget covers a number of full epochs plus one partial epoch, which samples permuted blocks of
documents until the budget is exhausted. Only counts are shuffled: documents are assigned to blocks by hash, and
their sample counts are derived from their source's row in the plan.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.operators.joins import broadcast_if_small

_BISECTION_STEPS = 50


def mix_sources(
    docs: DataFrame, tokens: Column, source: str = "source", seed: int = 0, **targets
) -> DataFrame:
    """Build a sampling plan by passing `targets` to `plan_mix`, then apply it with `sample_mix`."""
    return sample_mix(docs, plan_mix(docs, tokens, source, seed, **targets), source)


def plan_mix(
    docs: DataFrame,
    tokens: Column,
    source: str = "source",
    seed: int = 0,
    *,
    evenness: float = 0.75,
    max_epochs: float = 4.0,
    budget_share: float = 1.0,
) -> DataFrame:
    """Return one row per source with its `tokens`, `exponent`, `weight`, `budget` and partial-epoch cutoff.

    The total budget is `budget_share` of all `tokens`. `evenness` interpolates the target entropy of the weights
    between that of the natural distribution (0) and the uniform one (1). The largest exponent that reaches the target
    is used, unless a source would exceed `max_epochs`; in that case the smallest exponent within the limit is used.
    Every source meets its budget to within half a document.

    A null source is treated as its own source. A document with a null or zero token count counts as one token.
    """
    if not (0 <= evenness <= 1 and 0 < budget_share <= max_epochs):
        raise ValueError(
            "Evenness lies between 0 and 1, and the budget share above 0 and within the epochs."
        )
    size = F.greatest(tokens.cast("long"), F.lit(1))
    doc_sizes = frames.save(
        docs.select(
            _source_key(source).alias("source"),
            _sampling_key(F.lit(seed)),
            size.alias("size"),
        )
    )
    totals = frames.save(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("docs")
        )
    )

    # Safe to collect: T tokens yield fewer than sqrt(2T) distinct totals, regardless of the number of sources.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    token_totals, counts = (
        histogram[name].to_numpy().astype(float) for name in ("tokens", "count")
    )
    exponent = solve_exponent(token_totals, counts, evenness, max_epochs / budget_share)
    weight = F.pow("tokens", F.lit(exponent)) / float(
        counts @ token_totals**exponent or 1
    )
    budget = F.round(weight * float(budget_share * counts @ token_totals)).cast("long")
    plan_columns = {
        "exponent": F.lit(exponent),
        "weight": weight,
        "budget": budget,
        "seed": F.lit(seed),
    }
    plan = totals.withColumns(plan_columns | {"blocks": F.ceil(F.sqrt("docs"))})
    return frames.save(
        plan.join(_find_sampling_cutoffs(doc_sizes, plan), "source", "left")
    )


def sample_mix(docs: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Sample rows according to the plan, adding a zero-based `epoch`, a `source_weight` and a `position`.

    Sorting by position (0 to about 1) interleaves the sources by weight, with a different block order in each
    epoch. Rows of a source that share an id, or have a null id, are sampled together. Sources missing from the
    plan are dropped, and empty input yields empty output.
    """

    def sample_columns(source_plan: Column) -> dict[str, Column]:
        sampling_key = _sampling_key(source_plan["seed"])
        block = F.pmod(sampling_key, source_plan["blocks"])
        full_epochs = F.floor(source_plan["budget"] / source_plan["tokens"])
        block_key = _block_sort_key(
            source_plan["seed"], _source_key(source), block, full_epochs
        )
        in_partial_epoch = (block_key < source_plan["last_turn"]) | (
            block_key == source_plan["last_turn"]
        ) & (sampling_key <= source_plan["last_lot"])
        epochs = F.slice(
            F.sequence(F.lit(0), full_epochs),
            1,
            (full_epochs + F.when(in_partial_epoch, 1).otherwise(0)).cast("int"),
        )

        def build_sample(epoch: Column) -> Column:
            progress = (
                _block_sort_key(source_plan["seed"], _source_key(source), block, epoch)
                / 2.0**64
                + 0.5
            )
            position = F.try_divide(
                (epoch + progress) * source_plan["tokens"], source_plan["budget"]
            )
            return F.struct(
                epoch.alias("epoch"),
                source_plan["weight"].alias("source_weight"),
                position.alias("position"),
            )

        return {samples_col: F.transform(epochs, build_sample)}

    samples_col = frames.unused_name(docs, "draws")
    with_samples = frames.add_lookup_columns(
        docs, plan, {"source": _source_key(source)}, sample_columns, few_keys=True
    )
    added_cols = ("epoch", "source_weight", "position")
    return frames.extend(
        with_samples,
        F.explode(samples_col),
        lambda sample: {column: sample[column] for column in added_cols},
    ).drop(samples_col)


def solve_exponent(
    token_totals: np.ndarray, counts: np.ndarray, evenness: float, max_boost: float
) -> float:
    """Solve for the sampling exponent, capping each source's weight at `max_boost` times its token share.

    `counts[i]` is the number of sources with `token_totals[i]` tokens.
    """
    if len(token_totals) < 2:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return token_totals**exponent / (counts @ token_totals**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log(weights(exponent)))

    target_entropy = entropy(1) + evenness * (entropy(0) - entropy(1))
    entropy_bound = _bisect_threshold(
        lambda exponent: entropy(exponent) <= target_entropy
    )
    boost_bound = _bisect_threshold(
        lambda exponent: (weights(exponent) / weights(1)).max() <= max_boost
    )
    return max(entropy_bound, boost_bound)


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] that satisfies a monotonic predicate."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _find_sampling_cutoffs(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Find where each source's partial epoch ends.

    `last_turn` is the sort key of the block that exhausts the budget, and `last_lot` is the last sampling key
    included from it. A source of n documents has about sqrt(n) blocks of sqrt(n) documents, which keeps the
    partitions of both windows small.
    """
    block_key = _block_sort_key(
        F.col("seed"),
        F.col("source"),
        F.pmod("lot", "blocks"),
        F.floor(F.col("budget") / F.col("tokens")),
    )
    remainder = (F.col("budget") % F.col("tokens")).alias("rest")
    keyed_docs = doc_sizes.join(broadcast_if_small(plan), "source").select(
        "source", block_key.alias("last_turn"), "lot", "size", remainder
    )

    def compute_remaining_budget(df: DataFrame, *order_cols: str) -> DataFrame:
        """Return each group's size and the budget remaining before it, in `order_cols` order."""
        groups = df.groupBy("source", "rest", *order_cols).agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(*order_cols)
        ) - F.col("size")
        return groups.withColumn("rest", F.col("rest") - preceding_size)

    cutoff_blocks = frames.save(
        compute_remaining_budget(keyed_docs, "last_turn")
        .where("rest >= 0 AND rest < size")
        .drop("size")
    )
    cutoff_docs = keyed_docs.drop("rest").join(
        broadcast_if_small(cutoff_blocks), ["source", "last_turn"]
    )
    cutoff_key = F.max(F.when(2 * F.col("rest") >= F.col("size"), F.col("lot"))).alias(
        "last_lot"
    )
    return (
        compute_remaining_budget(cutoff_docs, "last_turn", "lot")
        .groupBy("source", "last_turn")
        .agg(cutoff_key)
    )


def _source_key(column: str) -> Column:
    """Wrap the source in an array to make a null-safe join key."""
    return F.array(F.col(column).cast("string"))


def _sampling_key(seed: Column) -> Column:
    """Return the seeded hash that determines a document's block and its order within that block."""
    return F.xxhash64(seed, frames.doc_id()).alias("lot")


def _block_sort_key(
    seed: Column, source: Column, block: Column, epoch: Column
) -> Column:
    """Return a block's pseudorandom sort key for the given epoch."""
    return F.xxhash64(seed, source, block, epoch)
