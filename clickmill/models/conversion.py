"""Conversion prediction from features available at session start: marketing tags, device and location.

The model is a table with one weight per attribute value seen in training, so it has no fixed cardinality limit. A
session's log-odds are the weight of its medium plus the effects of its other attribute values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.joins import broadcast_if_small, lookup_join
from clickmill.operators.reshape import literal_frame, union_all
from clickmill.runtime import materialize
from clickmill.sources.tables import Table

MEDIUM = "utm_medium"

# Prior standard deviation of each attribute's effect on the log-odds. Effects shrink towards 0 accordingly, so a
# rare city with only a few sessions cannot outweigh the medium.
_EXPECTED_EFFECT = {
    "returning": 0.3,
    "device_category": 0.3,
    "utm_campaign": 0.3,
    "utm_source": 0.05,
    "utm_adcontent": 0.05,
    "device_brand": 0.05,
    "device_screen_resolution": 0.05,
    "device_browser": 0.05,
    "geo_country": 0.05,
    "geo_city": 0.05,
}
# A medium's rate is smoothed as if it had this many more sessions at the overall rate.
_PRIOR_SESSIONS = 15
_UNSEEN_MEDIUM = "unseen_medium"
_WEIGHTS_SCHEMA = "attribute string, value string, weight double"


@dataclass(frozen=True)
class ConversionModel:
    """An additive log-odds model keyed by `attribute` and `value`. Scores both raw and cleaned sessions."""

    weights: DataFrame

    @classmethod
    def fit(cls, visits: DataFrame) -> "ConversionModel":
        """Fit the model to `target` on sessions that have been joined with their hits."""
        features = [
            _attribute_value(name).alias(name) for name in (MEDIUM, *_EXPECTED_EFFECT)
        ]
        # Fitting takes four passes over the data, so pre-aggregate sessions with identical features.
        counts = materialize(
            visits.groupBy(*features).agg(
                F.count("*").alias("n"), F.sum("target").alias("converted")
            )
        )
        num_sessions, num_converted = (
            total or 0 for total in counts.agg(F.sum("n"), F.sum("converted")).first()
        )
        overall_rate = (num_converted + 1) / (num_sessions + 2)
        smoothed_rate = (F.sum("converted") + _PRIOR_SESSIONS * overall_rate) / (
            F.sum("n") + _PRIOR_SESSIONS
        )
        medium_rates = materialize(
            counts.groupBy(MEDIUM).agg(smoothed_rate.alias("rate"))
        )

        unpivoted = lookup_join(counts, medium_rates, [MEDIUM]).unpivot(
            [MEDIUM, "rate", "n", "converted"],
            list(_EXPECTED_EFFECT),
            "attribute",
            "value",
        )
        effects = materialize(_estimate_effects(unpivoted))
        # Subtract the mean effect of each medium's sessions from its weight to preserve its conversion rate.
        with_effects = lookup_join(unpivoted, effects, ["attribute", "value"]).fillna(
            0.0, "weight"
        )
        mean_effect = (
            F.sum(F.col("n") * F.col("weight")) / F.sum("n") * len(_EXPECTED_EFFECT)
        )
        by_medium = with_effects.groupBy(MEDIUM, "rate").agg(mean_effect.alias("usual"))
        by_medium = by_medium.select(
            F.lit(MEDIUM), MEDIUM, _log_odds("rate") - F.col("usual")
        ).toDF(*effects.columns)
        fallback = literal_frame(
            visits.sparkSession, _WEIGHTS_SCHEMA, [(_UNSEEN_MEDIUM, None, overall_rate)]
        )
        return cls(
            materialize(
                union_all(
                    [
                        effects,
                        by_medium,
                        fallback.withColumn("weight", _log_odds("weight")),
                    ]
                )
            )
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully written model exists at `path`."""
        return bool(Table(spark, path).folders())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConversionModel":
        """Load the latest model saved to `path`."""
        return cls(Table(spark, path).read())

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at `path`. An interrupted save leaves the previous model intact."""
        Table(spark, path).replace(self.weights)

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add `score`, the conversion probability, to a batch or streaming DataFrame.

        An unseen medium falls back to the overall rate; other unseen values get zero weight.
        """
        fallback_weight = (
            self.weights.where(F.col("attribute") == _UNSEEN_MEDIUM).first().weight
        )
        scored, log_odds = sessions, F.lit(0.0)
        for name in (MEDIUM, *_EXPECTED_EFFECT):
            lookup = self.weights.where(F.col("attribute") == name).selectExpr(
                "value AS _value", f"weight AS _{name}"
            )
            scored = scored.withColumn("_value", _attribute_value(name)).join(
                broadcast_if_small(lookup), "_value", "left"
            )
            log_odds += F.coalesce(
                f"_{name}", F.lit(fallback_weight if name == MEDIUM else 0.0)
            )
        return scored.select(
            *sessions.columns, (1 / (1 + F.exp(-log_odds))).alias("score")
        )


def _attribute_value(attribute: str) -> Column:
    return (
        F.expr("string(visit_number > 1)")
        if attribute == "returning"
        else F.col(attribute)
    )


def _log_odds(rate_col: str) -> Column:
    return F.log(F.col(rate_col) / (1 - F.col(rate_col)))


def _estimate_effects(unpivoted: DataFrame) -> DataFrame:
    """Estimate each value's effect with one step of ridge logistic regression, starting from the per-medium rates."""
    prior_stddev = F.map_from_arrays(
        F.lit(list(_EXPECTED_EFFECT)), F.lit(list(_EXPECTED_EFFECT.values()))
    )
    residual = F.expr("sum(converted - n * rate)")
    variance = F.expr("sum(n * rate * (1 - rate))")
    effect = residual / (variance + F.pow(prior_stddev[F.col("attribute")], F.lit(-2)))
    return unpivoted.groupBy("attribute", "value").agg(effect.alias("weight"))
