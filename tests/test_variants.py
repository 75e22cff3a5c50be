"""Test that warehouses built together with different cleaning rules share computation and match standalone builds."""

import pyarrow.parquet as pq
import pytest

from clickmill.feeds import FEEDS, Rules
from clickmill.jobs.build import build_warehouse
from clickmill.plans import loading
from clickmill.sources.dataset import Dataset
from clickmill.sources.warehouse import Warehouse
from tests import datasets
from tests.compare import collect_sorted_tuples
from tests.datasets import make_hit, make_session


@pytest.fixture
def odd_data(tmp_path):
    # All rows and files are synthetic, including the unparseable dates and the truncated drop file.
    dates = {
        "iso": "2021-12-21",
        "dotted": "21.12.2021",
        "slashed": "21/12/2021",
        "": "",
        None: "soon",
        "bare": None,
    }
    hits = [
        make_hit(key, hit_date=date, hit_time=time)
        for key, date in dates.items()
        for time in (None, 3.0, 3.0)
    ]
    sessions = [make_session(key, visit_date=date) for key, date in dates.items()] * 2
    file_contents = {
        "ga_hits_new.json": datasets.drop(
            [
                make_hit("late", event_action="submit_click", hit_time=None),
                make_hit(None),
            ]
        ),
        "ga_sessions_new.json": datasets.drop(
            [make_session("orphan"), make_session("late", device_os="y")]
        ),
        "ga_hits_new_cut.json": '{"2022-01-01": [',
    }
    drop_files = [
        {"file_path": name, "body": body} for name, body in file_contents.items()
    ]
    return datasets.write(
        tmp_path / "data", hits_raw=hits, sessions_raw=sessions, drop_files=drop_files
    )


EXPECTED_CHANGES = [
    ("hits", "dotted", "added", None),
    ("hits", "late", "changed", "target"),
    ("sessions", "dotted", "added", None),
    ("sessions", "late", "changed", "device_os_y"),
]


def collect_changes(diff_df):
    return collect_sorted_tuples(
        diff_df, "feed", "session_id", "difference", "changed_columns"
    )


def read_warehouse_tables(warehouse):
    tables = (
        warehouse.raw_tables()
        | warehouse.set_aside()
        | {"ledger": warehouse.merged_files()}
    )
    tables |= {"hits": warehouse.store.hits, "sessions": warehouse.store.sessions}
    return {name: collect_sorted_tuples(table.read()) for name, table in tables.items()}


def test_rebuild_parses_and_fits_once_for_both_stores(
    spark, odd_data, queries_run, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert (
        collect_changes(loading.rule_change_rebuild(spark, odd_data))
        == EXPECTED_CHANGES
    )
    assert sum("from_json" in plan for plan in queries_run) == 1
    assert sum("Window" in plan for plan in queries_run) == 2
    # One scan for the medians, one for the dates, and one for each store.
    assert sum("hits_raw.parquet" in plan for plan in queries_run) == 4


def test_variants_match_standalone_builds_in_every_table(
    spark, odd_data, tmp_path, as_if_large
):
    dataset = Dataset(spark, odd_data)
    inputs = {"csv_folder": None, "inbox": dataset.restore_drops(str(tmp_path))}
    for feed in FEEDS:
        snapshot_path = inputs[f"{feed.name}_snapshot"] = (
            f"{tmp_path}/{feed.name}.parquet"
        )
        pq.write_table(
            pq.read_table(dataset.location(f"{feed.name}_raw")).drop_columns("row_no"),
            snapshot_path,
        )
    first_rules = Rules(date_formats=("dd/MM/yyyy",))
    second_rules = loading.REVISED_RULES

    build_warehouse(
        spark,
        **inputs,
        location=f"{tmp_path}/first",
        rules=first_rules,
        variants={f"{tmp_path}/second": second_rules},
    )
    for name, rules in (("first", first_rules), ("second", second_rules)):
        standalone = build_warehouse(
            spark, **inputs, location=f"{tmp_path}/{name}-alone", rules=rules
        )
        assert read_warehouse_tables(
            Warehouse(spark, f"{tmp_path}/{name}")
        ) == read_warehouse_tables(standalone)


def test_rebuild_resumes_when_only_one_store_has_loaded_history(
    spark, odd_data, tmp_path, stopping_before
):
    with stopping_before("new/store/sessions"):
        loading.rule_change_rebuild(spark, odd_data, f"{tmp_path}/work")
    assert (
        collect_changes(
            loading.rule_change_rebuild(spark, odd_data, f"{tmp_path}/work")
        )
        == EXPECTED_CHANGES
    )
