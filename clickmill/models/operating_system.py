"""Prediction of a session's operating system from its other device attributes.

The model is a table of rules that maps each combination of attribute values seen in training to its
most frequent OS. The rules that match a device take a weighted vote. Training is one aggregation and
prediction is a join, so neither limits the number of devices or operating systems.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.flags import valid_os
from clickmill.operators.joins import lookup_join
from clickmill.runtime import materialize

FEATURES = (
    "device_category",
    "device_brand",
    "device_browser",
    "device_screen_resolution",
)

# A rule's vote is multiplied by this factor for each attribute it matches.
_WEIGHT_PER_ATTRIBUTE = 2.0


def _hash_attributes(names: tuple[str, ...]) -> Column:
    """Hash the named attributes, treating null as a distinct value."""
    parts = [part for name in names for part in (F.isnull(name), F.col(name))]
    return F.xxhash64(F.lit(",".join(names)), *parts)


def _explode_attribute_subsets() -> Column:
    """Generate one row per subset of the attributes. The empty subset matches every device."""
    subsets = [
        names
        for size in range(len(FEATURES) + 1)
        for names in itertools.combinations(FEATURES, size)
    ]
    rules = [
        F.struct(
            _hash_attributes(names).alias("rule"),
            F.lit(_WEIGHT_PER_ATTRIBUTE ** len(names)).alias("weight"),
        )
        for names in subsets
    ]
    return F.inline(F.array(*rules))


def fit_rules(sessions: DataFrame) -> DataFrame:
    """Fit the rules on sessions with a valid OS. The result is materialized.

    A rule's vote is based on its log-odds of being correct, smoothed to downweight rules with few sessions.
    """
    device_counts = (
        sessions.groupBy(*FEATURES, valid_os().alias("os"))
        .agg(F.count("*").alias("n"))
        .where(F.isnotnull("os"))
    )
    rule_counts = (
        device_counts.select("os", "n", _explode_attribute_subsets())
        .groupBy("rule", "weight", "os")
        .agg(F.sum("n").alias("n"))
    )
    num_correct = F.max("n")
    num_incorrect = F.sum("n") - F.max("n")
    return materialize(
        rule_counts.groupBy("rule").agg(
            F.min_by("os", F.struct(-F.col("n"), "os")).alias("os"),
            (F.max("weight") * F.log1p(num_correct / (num_incorrect + 1)) * 1000)
            .cast("bigint")
            .alias("vote"),
        )
    )


def predict_os(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted_os`, which is null only if there are no rules. Each distinct device is scored once."""
    device_key = _hash_attributes(FEATURES).alias("_device")
    devices = sessions.select(*FEATURES).distinct()
    matched_rules = lookup_join(
        devices.select(device_key, _explode_attribute_subsets()),
        rules,
        ["rule"],
        "inner",
    )
    predictions = (
        matched_rules.groupBy("_device", "os")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("_device")
        .agg(F.min_by("os", F.struct(-F.col("votes"), "os")).alias("predicted_os"))
    )
    with_predictions = lookup_join(
        sessions.select("*", device_key), materialize(predictions), ["_device"]
    )
    return with_predictions.select(*sessions.columns, "predicted_os")
