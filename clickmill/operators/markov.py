"""Absorbing Markov chains estimated from observed paths, such as visitors moving from page to page.

Success probabilities are the solution of a linear system with one equation per state. Most states are rare and have
low degree, such as pages visited only by a crawler, so they are eliminated first. Each pass removes a set of
non-adjacent states and replaces the transitions through them with direct ones, never increasing the transition count.
The reduced system goes to the distributed solvers in `linear`, and the results are back-substituted through the passes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators import linear
from clickmill.operators.joins import broadcast_if_small, lookup_join
from clickmill.runtime import materialize

# Average number of states solved per task. Their dense matrix takes 32 MB.
BLOCK_STATES = 2048


class _EliminationPass(NamedTuple):
    """Transitions into and out of the states eliminated in one pass, with the eliminated state in `via`.

    `inward` has `state` and the count `n`. `outward` has `next_state`, `success`, and the fraction `p` of `departures`.
    """

    inward: DataFrame
    outward: DataFrame


class MarkovChain:
    """A first-order Markov chain fitted to `transitions`, which has one row per step of every path.

    Its columns are `state`, `next_state` (null where the path ends) and `success` (1 where it ends in success, else 0).
    """

    def __init__(self, transitions: DataFrame, block_states: int = BLOCK_STATES):
        self._block_states = block_states
        counts = materialize(
            transitions.groupBy("state", "next_state", "success").agg(
                F.count("*").alias("n")
            )
        )
        self._states = counts.groupBy("state").agg(
            F.expr("sum(n) AS moves"), F.expr("sum(n * success) AS successes")
        )

        self._rest = _drop_self_loops(counts)
        self._passes = []
        num_states = self._states.count()
        while num_states > block_states and (
            num_eliminated := (
                selected := _select_states_to_eliminate(self._rest, num_states)
            ).count()
        ):
            self._eliminate(selected)
            num_states -= num_eliminated

        off_diagonal = self._rest.where("next_state IS NOT NULL").selectExpr(
            "state AS row", "next_state AS col", "-double(n) AS entry"
        )
        self._equations = materialize(
            off_diagonal.union(
                self._rest.groupBy("state").agg(F.col("state"), F.sum("n"))
            )
        )

    def success_chances(self) -> DataFrame:
        """Return each `state` with its transition count (`moves`) and limiting probability of success (`chance`)."""
        successes = self._rest.where("success = 1").selectExpr(
            "state AS row", "double(n) AS value"
        )
        probabilities = linear.solve(
            self._equations, successes, self._block_states
        ).toDF("next_state", "chance")
        for step in reversed(self._passes):
            successors = lookup_join(step.outward, probabilities, ["next_state"])
            probabilities = probabilities.union(
                materialize(
                    successors.groupBy("via").agg(
                        F.expr("sum(p * coalesce(chance, success)) AS chance")
                    )
                )
            )
        clamped = F.greatest(F.least("chance", F.lit(1.0)), F.lit(0.0)).alias("chance")
        return self._states.join(probabilities.toDF("state", "chance"), "state").select(
            "state", "moves", clamped
        )

    def removal_effects(self) -> DataFrame:
        """Return each `state` with its `successes` and the fraction of all successes lost if entering it meant failure.

        Lost successes are the number of paths that reach the state times its success probability. For a chain fitted
        to complete paths, expected departures equal observed departures, so the number of paths that reach a state
        is the reciprocal of its diagonal entry in the inverse of the system matrix.
        """
        diagonal = (
            self._inverse().where("row = col").selectExpr("row AS state", "inverse")
        )
        lost_successes = F.col("chance") / F.col("inverse")
        effect = F.coalesce(
            F.try_divide(lost_successes, self._states.agg(F.sum("successes")).scalar()),
            F.lit(0.0),
        )
        return (
            self._states.join(self.success_chances().drop("moves"), "state")
            .join(diagonal, "state")
            .select(
                "state",
                "successes",
                F.least(effect, F.lit(1.0)).alias("removal_effect"),
            )
        )

    def _eliminate(self, states: DataFrame) -> None:
        transitions = self._rest
        via = broadcast_if_small(states)
        inward = transitions.join(via, F.col("next_state") == F.col("via")).select(
            "state", "via", "n"
        )
        outward = transitions.join(via, F.col("state") == F.col("via"))
        outward = outward.selectExpr(
            "via", "next_state", "success", "n / departures AS p", "departures"
        )
        direct = inward.join(outward, "via").selectExpr(
            "state", "next_state", "success", "n * p AS n"
        )
        for endpoint in ("state", "next_state"):
            transitions = transitions.join(
                via, F.col(endpoint) == F.col("via"), "left_anti"
            )
        merged = _drop_self_loops(transitions.unionByName(direct)).groupBy(
            "state", "next_state", "success"
        )
        self._rest = materialize(merged.agg(F.sum("n").alias("n")))
        self._passes.append(_EliminationPass(inward, outward))

    def _inverse(self) -> DataFrame:
        """Compute the system matrix's inverse on the diagonal, and at (col, row) for each transition from row to col.

        An eliminated state's entries follow from those of the direct transitions that replaced it (Takahashi's
        equations), so no other pairs of states are needed.
        """
        inverse = materialize(
            linear.inverse_entries(self._equations, self._block_states)
        )
        for step in reversed(self._passes):
            two_hop = step.inward.join(step.outward, "via")
            two_hop = lookup_join(
                two_hop,
                inverse.toDF("state", "next_state", "z"),
                ["state", "next_state"],
                "inner",
            )
            terms = two_hop.selectExpr(
                "stack(3, state, via, p * z, via, next_state, z * n / departures, via, via, p * z * n / departures)"
            )
            diagonal_terms = step.outward.selectExpr("via", "via", "p / departures")
            grouped = (
                terms.union(diagonal_terms).toDF(*inverse.columns).groupBy("row", "col")
            )
            inverse = inverse.union(
                materialize(grouped.agg(F.sum("inverse").alias("inverse")))
            )
        return inverse


def _drop_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop transitions from a state to itself, since they do not affect the outcome."""
    return transitions.where("state IS DISTINCT FROM next_state")


def _select_states_to_eliminate(transitions: DataFrame, seed: int) -> DataFrame:
    """Select non-adjacent states (`via`, `departures`) whose elimination does not increase the edge count."""
    endpoints = transitions.selectExpr(
        "stack(2, state, 0, int(next_state IS NOT NULL), double(n), next_state, 1, 0, 0D)"
    )
    degrees = (
        endpoints.toDF("via", "ins", "outs", "n")
        .where("via IS NOT NULL")
        .groupBy("via")
        .sum("ins", "outs", "n")
    )
    candidates = materialize(
        degrees.toDF("via", "ins", "outs", "departures")
        .where("ins * outs <= ins + outs")
        .drop("ins", "outs")
    )
    for endpoint in ("state", "next_state"):
        transitions = transitions.join(
            broadcast_if_small(candidates), F.col(endpoint) == F.col("via"), "left_semi"
        )
    tiebreakers = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("lot"), F.col(endpoint).alias("via")
        )
        for endpoint in ("state", "next_state")
    ]
    return materialize(
        candidates.join(
            transitions.select(F.greatest(*tiebreakers)["via"].alias("via")),
            "via",
            "left_anti",
        )
    )
