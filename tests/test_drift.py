"""Tests that the drift report reuses history computations and still detects every difference from a full rebuild."""

import math
import random
import statistics

import pytest

from clickmill.operators.medians import Rollup, group_medians
from clickmill.plans import merging
from tests import datasets
from tests.compare import collect_sorted_tuples
from tests.datasets import make_hit, make_session


def test_history_is_scanned_once_for_all_imputations_and_hits_are_reduced_once(
    spark, tmp_path, queries_run, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    data_dir = datasets.write(
        tmp_path,
        hits_raw=[make_hit("gap", hit_time=None), make_hit("known")],
        hits_new=[make_hit("late", hit_time=5.0)],
        sessions_raw=[make_session("gap")],
    )
    assert collect_sorted_tuples(merging.incremental_drift(spark, data_dir)) == [
        ("hits", "gap", "changed", "hit_time")
    ]
    assert [
        "".join(queries_run).count(f"{name}_raw.parquet")
        for name in ("hits", "sessions")
    ] == [2, 3]


@pytest.mark.parametrize("large", [False, True])
def test_rebuild_restores_rows_imputable_only_from_incremental_data(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    # These rows are synthetic, including the null IDs, duplicates and edge-case dates.
    missing_time_fields = {"event_category": "untimed", "hit_time": math.nan}
    edge_case_hits = [
        make_hit(None),
        make_hit("", hit_date="0001-01-01"),
        make_hit("undated", hit_date="soon"),
        make_hit("bare", event_category=None),
    ]
    data_dir = datasets.write(
        tmp_path,
        hits_raw=[
            make_hit("swapped", **missing_time_fields),
            make_hit("swapped"),
            make_hit("revived", **missing_time_fields),
            make_hit("device"),
            *edge_case_hits,
            *edge_case_hits,
        ],
        hits_new=[make_hit("donor", event_category="untimed"), *edge_case_hits],
        sessions_raw=[
            make_session("revived"),
            make_session("device", device_brand="rare", device_os=None),
            make_session("device"),
        ],
        sessions_new=[
            make_session(None, device_brand="rare"),
            make_session("donor", device_os="y"),
        ],
    )
    assert collect_sorted_tuples(merging.incremental_drift(spark, data_dir)) == [
        ("hits", "revived", "only_rebuilt", None),
        ("hits", "swapped", "changed", "event_category"),
        ("sessions", "device", "changed", "device_brand"),
        ("sessions", "donor", "changed", "device_os_y"),
        ("sessions", "revived", "only_rebuilt", None),
    ]


def test_rebuild_selects_next_duplicate_when_imputation_median_becomes_undefined(
    spark, tmp_path
):
    def make_hit_in_category(session_id, hit_time):
        return make_hit(session_id, event_category="endless", hit_time=hit_time)

    history = [
        make_hit_in_category("a", None),
        make_hit("a"),
        make_hit_in_category("b", math.inf),
    ]
    data_dir = datasets.write(
        tmp_path, hits_raw=history, hits_new=[make_hit_in_category("c", -math.inf)]
    )
    assert collect_sorted_tuples(merging.incremental_drift(spark, data_dir)) == [
        ("hits", "a", "changed", "hit_time,event_category")
    ]


def test_rollup_median_matches_median_of_combined_groups(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        group_id: [1000 + rng.randrange(400) / 128 for _ in range(size)]
        for group_id, size in enumerate((300, 51))
    }
    df = spark.createDataFrame(
        [(group_id, x) for group_id, values in groups.items() for x in values],
        "part int, x double",
    )
    expected = [
        (group_id, statistics.median(values))
        for group_id, values in (groups | {9: groups[0] + groups[1]}).items()
    ]
    assert (
        collect_sorted_tuples(
            group_medians(df, ["part"], "x", Rollup("part", 9)), "part", "median"
        )
        == expected
    )
