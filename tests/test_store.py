"""Test that table commits are atomic and the store enforces its key constraints across any sequence of merges."""

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from clickmill.feeds import FEEDS
from clickmill.jobs.refresh import publish_daily_totals, refresh_daily_totals
from clickmill.operators.cleaning import clean_batch
from clickmill.operators.integrity import KeyViolationError
from clickmill.plans import merging_sql
from clickmill.sources import files
from clickmill.sources import store as store_module
from clickmill.sources.buckets import BUCKET_BYTES_SETTING
from clickmill.sources.dataset import Dataset
from clickmill.sources.tables import MARKERS_PER_FOLDER, Table
from tests import datasets
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.datasets import DAY, DELIVERIES, make_visit


def test_table_appends_replaces_and_deduplicates_commits_by_label(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(0, 1), "first/label.1")
    table.append(spark.range(1, 2))
    assert collect_sorted_tuples(table.append(spark.range(8, 9), "first/label.1")) == [
        (0,)
    ]
    previous_df = table.read()
    previous_dirs = table.folders()

    table.replace(spark.range(2, 3))
    assert collect_sorted_tuples(table.read()) == [(2,)]
    assert collect_sorted_tuples(previous_df) == [(0,), (1,)]
    assert table.superseded() == previous_dirs


def test_commit_marker_listing_does_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    labels = [str(i) for i in range(3 * MARKERS_PER_FOLDER + 2)]
    for label in labels:
        table.publish(table.new_folder(), label)
    assert [commit.label for commit in Table(spark, str(tmp_path)).commits()] == labels

    seen_names, list_names = [], files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: seen_names.extend(names := list_names(*args)) or names,
    )
    table.append(spark.range(1), "new")
    assert len(set(seen_names)) == 2


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="lost on purpose"):
        table.replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "if(id = 99, raise_error('lost on purpose'), id) AS id"
            )
        )
    assert collect_sorted_tuples(table.read()) == [(0,)]


@pytest.mark.parametrize(
    ("keys", "violation"), [(["a", "a"], "duplicate_key"), (["b", None], "null_key")]
)
def test_key_violations_leave_store_unchanged(spark, warehouse, keys, violation):
    store = warehouse.store
    store.start_from(datasets.cleaned(spark, [make_visit("a")]))
    files_before = sorted(Path(warehouse.path).rglob("*"))
    for write in (store.stage, store.merge):
        with pytest.raises(KeyViolationError, match=violation):
            write(datasets.cleaned(spark, [make_visit(key, target=1) for key in keys]))
    assert sorted(Path(warehouse.path).rglob("*")) == files_before


def test_merges_write_only_changed_rows_and_survive_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGES_BETWEEN_COMPACTIONS", 2)
    store = warehouse.store
    store.start_from(datasets.cleaned(spark, [make_visit("a"), make_visit("b")]))
    store.merge(
        datasets.cleaned(
            spark, [make_visit("a", hit_page_path="/ignored"), make_visit("c")]
        )
    )
    assert collect_sorted_tuples(
        store.hits.changes(store.hits.commits()[-1].label), "session_id", "outcome"
    ) == [("c", "inserted")]

    updates = datasets.cleaned(
        spark, [make_visit(key, target=1, hit_page_path="/buy") for key in "ac"]
    )
    expected = [("a", "/buy", 1), ("b", "/a", 0), ("c", "/buy", 1)]
    for num_live_commits in (3, 2):
        store.merge(updates)
        assert (
            collect_sorted_tuples(
                store.hits.read(), "session_id", "hit_page_path", "target"
            )
            == expected
        )
        assert len(store.hits.live()) == num_live_commits
    assert [df.schema for df in store.read()] == [feed.clean for feed in FEEDS]


def test_external_tables_are_not_copied_modified_or_marked_superseded(
    spark, warehouse, tmp_path
):
    external_dir = tmp_path / "earlier loads.é"
    locations = [str(external_dir / feed.name) for feed in FEEDS]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.store.adopt(*locations)
    for df, location in zip(
        datasets.cleaned(spark, [make_visit("a"), make_visit("b")]),
        locations,
        strict=True,
    ):
        df.write.parquet(location)
    files_before = sorted(external_dir.rglob("*"))

    warehouse.store.adopt(*locations)
    assert not list(Path(warehouse.path).rglob("*.parquet"))
    warehouse.store.merge(
        datasets.cleaned(spark, [make_visit("a", target=1), make_visit("c")])
    )

    reopened_store = store_module.Store(spark, f"{warehouse.path}/store")
    expected = [("a", 1), ("b", 0), ("c", 0)]
    reopened_store.adopt(*locations)
    assert (
        collect_sorted_tuples(reopened_store.read().joined(), "session_id", "target")
        == expected
    )
    assert reopened_store.hits.superseded() == []
    _, merge_dir = reopened_store.hits.folders()
    reopened_store.compact()
    assert (
        collect_sorted_tuples(reopened_store.read().joined(), "session_id", "target")
        == expected
    )
    assert reopened_store.hits.superseded() == [merge_dir]
    assert sorted(external_dir.rglob("*")) == files_before


@pytest.mark.usefixtures("as_if_large")
def test_large_store_is_not_shuffled_by_merge_or_join(
    spark, sample_data, tmp_path, configure, queries_run
):
    configure({BUCKET_BYTES_SETTING: "15000"})
    dataset = Dataset(spark, sample_data)
    store = store_module.Store(spark, str(tmp_path / "large store%"))
    store.publish(*store.stage(dataset.store()))
    batch = clean_batch(dataset.increments())
    queries_run.clear()
    store.merge(batch)
    bucketed_flags = re.findall(
        r"FileScan parquet spark_catalog.* Bucketed: (\w+)", "".join(queries_run)
    )
    assert bucketed_flags == ["true", "true"]
    reference_sql = f"FROM ({merging_sql.UPSERT_HITS}) LEFT JOIN ({merging_sql.UPSERT_SESSIONS}) USING (session_id)"
    assert_same_rows(store.read().joined("left"), run_sql(sample_data, reference_sql))

    store.compact()
    assert_same_rows(store.read().joined("left"), run_sql(sample_data, reference_sql))
    assert "Exchange" not in queries_run[-1]
    assert not spark.catalog.listTables()


def test_refresh_moves_updated_session_and_removes_empty_date(spark, warehouse):
    totals_table, later_date, unchanged_date = (
        warehouse.snapshot("totals"),
        *DELIVERIES[:2],
    )
    store = datasets.cleaned(
        spark, [make_visit("a"), make_visit("b", hit_date=unchanged_date)]
    )
    publish_daily_totals(totals_table, store)
    batch = datasets.cleaned(
        spark, [make_visit("a", hit_date=later_date, target=1)], sessions=[]
    )
    changes_df = refresh_daily_totals(totals_table, store, batch)
    assert collect_sorted_tuples(
        changes_df, "hit_date", "sessions_before", "sessions_after"
    ) == [(DAY, 1, 0), (later_date, 0, 1)]
    assert collect_sorted_tuples(totals_table.read()) == [
        (later_date, 1, 1, 0),
        (unchanged_date, 1, 0, 0),
    ]
