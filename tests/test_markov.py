"""Test success probabilities and removal effects against direct solutions of the linear systems."""

import itertools
import random
import subprocess
import sys
import threading
from collections import Counter

import numpy as np
import pytest

from clickmill.operators.markov import MarkovChain
from tests.compare import collect_sorted_tuples

START = object()
SUCCESS = object()
FAILURE = object()


def compute_success_probabilities(paths, removed_state=None):
    """Return each state's success probability, given paths that end in SUCCESS or FAILURE."""
    transitions = Counter(
        transition
        for path in paths
        for transition in itertools.pairwise([START, *path])
    )
    index = {
        state: position
        for position, state in enumerate({state for state, _ in transitions})
    }
    matrix = np.zeros((len(index), len(index)))
    success_counts = np.zeros(len(index))
    for (state, next_state), count in transitions.items():
        matrix[index[state], index[state]] += count
        if next_state is SUCCESS:
            success_counts[index[state]] += count
        elif next_state not in (FAILURE, removed_state):
            matrix[index[state], index[next_state]] -= count
    return dict(
        zip(index, np.linalg.solve(matrix, success_counts).tolist(), strict=True)
    )


def removal_effects(paths):
    baseline = compute_success_probabilities(paths)
    return {
        state: 1 - compute_success_probabilities(paths, state)[START] / baseline[START]
        for state in baseline
        if state is not START
    }


def build_chain(spark, paths, **kwargs):
    transitions = [
        (
            state,
            next_state if isinstance(next_state, str) else None,
            int(next_state is SUCCESS),
        )
        for path in paths
        for state, next_state in itertools.pairwise(path)
    ]
    return MarkovChain(
        spark.createDataFrame(
            transitions, "state string, next_state string, success int"
        ),
        **kwargs,
    )


def test_multi_block_chain_converges_to_direct_solution(spark):
    rng = random.Random(3)
    weights = [30, 30, 30, 1, 1, 1, 1]
    lengths = [1, 1, 1, 1, 2]
    outcomes = [SUCCESS, FAILURE]
    paths = [
        [*rng.choices("abcdefg", weights, k=rng.choice(lengths)), rng.choice(outcomes)]
        for _ in range(600)
    ]
    chain = build_chain(spark, paths, block_states=3)
    expected = {
        state: prob
        for state, prob in compute_success_probabilities(paths).items()
        if state is not START
    }
    assert dict(
        collect_sorted_tuples(chain.success_chances(), "state", "chance")
    ) == pytest.approx(expected, abs=1e-10)
    actual = dict(
        collect_sorted_tuples(chain.removal_effects(), "state", "removal_effect")
    )
    assert actual == pytest.approx(removal_effects(paths), abs=1e-10)


def test_repeated_cycle_converges_and_dead_end_probability_is_exactly_zero(spark):
    paths = [
        ["ping", "pong"] * 5000 + [SUCCESS],
        ["ping", "dead", "end", "dead", FAILURE],
        ["tail", "ping", FAILURE],
    ]
    for block_states in (4, 100):
        actual = dict(
            collect_sorted_tuples(
                build_chain(spark, paths, block_states=block_states).success_chances(),
                "state",
                "chance",
            )
        )
        assert (actual["ping"], actual["tail"]) == pytest.approx(
            (1 / 3, 1 / 3), abs=1e-9
        )
        assert actual["dead"] == actual["end"] == 0.0


def test_removal_effects_converge_quickly_with_repeated_cycle(spark):
    cycle = ["ping", "pong"] * 5000
    paths = [
        [*cycle, "a", "b", "ping", "a", SUCCESS],
        ["c", "pong", FAILURE],
        ["b", *cycle, "d", SUCCESS],
    ]
    actual = dict(
        collect_sorted_tuples(
            build_chain(spark, paths, block_states=2).removal_effects(),
            "state",
            "removal_effect",
        )
    )
    assert actual == pytest.approx(removal_effects(paths), abs=1e-8)


def test_success_probabilities_propagate_along_long_path(spark):
    pages = [f"page {i}" for i in range(20_000)]
    middle_page = pages[10_000]
    paths = [
        ["home", *pages, "end", FAILURE],
        [middle_page, SUCCESS],
        ["end", SUCCESS],
        *[["home", FAILURE]] * 2,
    ]
    actual = dict(
        collect_sorted_tuples(
            build_chain(spark, paths).success_chances(), "state", "chance"
        )
    )
    expected = {page: 0.75 if i <= 10_000 else 0.5 for i, page in enumerate(pages)}
    assert actual == pytest.approx(expected | {"home": 0.25, "end": 0.5}, abs=1e-9)


def test_solves_large_chain_with_three_state_bot_cycle(spark, queries_run):
    rng = random.Random(4)
    frequent = [f"busy {n}" for n in range(2200)]
    rare = [f"rare {n}" for n in range(3000)]
    paths = [
        [*rng.sample(frequent, 2), rng.choice([SUCCESS, FAILURE])]
        for _ in range(25_000)
    ]
    paths += [
        [
            rng.choice(frequent),
            state,
            rng.choice(frequent),
            rng.choice([SUCCESS, FAILURE]),
        ]
        for state in rare
    ]
    paths += [
        [*frequent[:3] * 2000, SUCCESS],
        [frequent[5], *rng.choices("vwxyz", k=200), FAILURE],
    ]
    chain = build_chain(spark, paths)
    actual = dict(collect_sorted_tuples(chain.success_chances(), "state", "chance"))
    expected = compute_success_probabilities(paths)
    baseline = expected.pop(START)
    assert actual == pytest.approx(expected, abs=1e-10) and actual["z"] == 0
    assert len(queries_run) < 150

    effects = dict(
        collect_sorted_tuples(chain.removal_effects(), "state", "removal_effect")
    )
    for state in (frequent[0], rare[0]):
        assert effects[state] == pytest.approx(
            1 - compute_success_probabilities(paths, state)[START] / baseline, abs=1e-10
        )


def test_solver_does_not_hang_after_fork(spark):
    chain = build_chain(spark, [[*map(str, range(109)), SUCCESS]])
    results = []
    subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None, check=True)
    solver_thread = threading.Thread(
        target=lambda: results.append(chain.removal_effects()), daemon=True
    )
    solver_thread.start()
    solver_thread.join(timeout=120)
    [effects_df] = results
    assert [row.removal_effect for row in effects_df.collect()] == pytest.approx(
        [1.0] * 109
    )


def test_removal_effects_are_zero_without_successes(spark):
    effects_df = build_chain(
        spark, [["a", "b", FAILURE], ["b", "b", FAILURE]]
    ).removal_effects()
    assert collect_sorted_tuples(effects_df, "state", "removal_effect") == [
        ("a", 0.0),
        ("b", 0.0),
    ]
