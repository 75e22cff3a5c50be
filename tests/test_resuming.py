"""Test that jobs interrupted between any two writes and then rerun match an uninterrupted run."""

import pytest

from clickmill.feeds import FEEDS, HITS
from clickmill.jobs import increment
from clickmill.jobs.catch_up import catch_up
from clickmill.plans import loading, merging, streams, streams_sql
from clickmill.sources.store import KeyedTable
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming import drops
from tests import brute_force, datasets
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.datasets import DELIVERIES, drop, make_hit, make_session


def assert_each_file_is_recorded_once(warehouse, files):
    for feed in FEEDS:
        ingested_df = warehouse.raw(feed.file_stem).appended(
            "file_path string, record_no int"
        )
        assert collect_sorted_tuples(ingested_df) == [
            (row["file_path"], row["record_no"])
            for row in brute_force.accepted_records(files, feed)
        ]
    feed_files = [
        file for file in files if brute_force.feed_from_path(file["file_path"])
    ]
    malformed_files = [
        (file["file_path"], file["body"])
        for file in feed_files
        if brute_force.parse_record_lists(file["body"]) is None
    ]
    assert collect_sorted_tuples(
        warehouse.broken_drops.read(), "file_path", "body"
    ) == sorted(malformed_files)


def test_build_resumes_from_either_stage_and_is_idempotent(
    spark, awkward_data, warehouse, stopping_before
):
    for finished_stages in (0, 1):
        with stopping_before("store/sessions", skip=finished_stages):
            loading.warehouse_build(spark, awkward_data, warehouse.path)
    result_df = loading.warehouse_build(spark, awkward_data, warehouse.path)

    expected = brute_force.Store()
    files = datasets.read(awkward_data, "drop_files")
    expected.merge(
        lambda feed: brute_force.read_ordered_rows(awkward_data, f"{feed.name}_raw")
    )
    expected.merge(lambda feed: brute_force.accepted_records(files, feed))
    assert_same_rows(result_df, expected.hits_with_sessions())
    assert_each_file_is_recorded_once(warehouse, files)
    _, csv_rows = brute_force.parse_csv_tables(
        datasets.read(awkward_data, "csv_files")
    )[HITS.file_stem]
    assert warehouse.raw(HITS.file_stem).read().count() == len(csv_rows) + len(
        brute_force.accepted_records(files, HITS)
    )


def test_batch_and_stream_skip_already_merged_files(
    spark, awkward_data, warehouse, monkeypatch
):
    initial_rows = collect_sorted_tuples(
        loading.warehouse_build(spark, awkward_data, warehouse.path)
    )
    orphans = collect_sorted_tuples(warehouse.store.orphans.read())
    monkeypatch.setattr(increment, "parse_drops", None)
    assert (
        collect_sorted_tuples(
            drops.upsert_drops(warehouse, f"{warehouse.path}/inbox").catch_up()
        )
        == initial_rows
    )
    assert (
        collect_sorted_tuples(
            loading.incremental_load(spark, awkward_data, warehouse.path)
        )
        == initial_rows
    )
    assert orphans and collect_sorted_tuples(warehouse.store.orphans.read()) == orphans


def test_partially_copied_delivery_eventually_matches_complete_delivery(
    spark, tmp_path, warehouse, stopping_before
):
    tables = datasets.make_edge_case_tables(seed=2)
    files = [
        file | {"file_path": file["file_path"].replace("_new_", "_new:")}
        for file in tables.pop("drop_files")
    ]
    early_files = brute_force.filter_by_delivery(files, DELIVERIES[0])[::2]
    data_dir = datasets.write(tmp_path / "data", **tables, drop_files=early_files)
    streams.stream_drop_upsert(spark, data_dir, warehouse.path)

    datasets.add(
        data_dir,
        "later",
        drop_files=[file for file in files if file not in early_files],
    )
    with stopping_before("store/sessions"):
        streams.stream_drop_upsert(spark, data_dir, warehouse.path)
    rate_limited_stream = drops.upsert_drops(
        warehouse, f"{warehouse.path}/inbox", max_bytes=1
    )
    assert_same_rows(
        rate_limited_stream.catch_up(),
        brute_force.store_after_each_delivery(data_dir).hits_with_sessions(),
    )
    assert_each_file_is_recorded_once(warehouse, files)


def test_catch_up_counts_each_store_table_once(spark, warehouse, monkeypatch):
    counted_feeds = []
    written_rows = KeyedTable.written_rows
    monkeypatch.setattr(
        KeyedTable,
        "written_rows",
        lambda table: counted_feeds.append(table.feed) or written_rows(table),
    )
    ledger_df = catch_up(
        warehouse,
        datasets.raw(
            spark,
            [make_hit(str(day), delivery_date=day) for day in DELIVERIES],
            stage="new",
        ),
    )
    assert collect_sorted_tuples(ledger_df.where("feed = 'hits'"), "table_rows") == [
        (1,),
        (2,),
        (3,),
    ]
    assert counted_feeds == list(FEEDS)


def test_ledger_is_unaffected_by_interruptions_between_writes(
    spark, awkward_data, warehouse, stopping_before
):
    with stopping_before("store/sessions", skip=2):
        merging.catch_up_deliveries(spark, awkward_data, warehouse.path)
    assert (
        len(warehouse.store.hits.commits())
        == len(warehouse.store.sessions.commits()) + 1
    )
    with stopping_before("deliveries"):
        merging.catch_up_deliveries(spark, awkward_data, warehouse.path)

    for _ in range(2):
        ledger_df = merging.catch_up_deliveries(spark, awkward_data, warehouse.path)
        assert_same_rows(ledger_df, brute_force.expected_ledger(awkward_data))
        assert len(warehouse.store.sessions.commits()) == 1 + len(DELIVERIES)


def test_ledger_includes_row_for_empty_feed(spark, warehouse):
    ledger_df = catch_up(
        warehouse, datasets.raw(spark, sessions=[make_session("early")], stage="new")
    )
    assert collect_sorted_tuples(
        ledger_df, "feed", "raw_rows", "orphans", "table_rows"
    ) == [("hits", 0, 0, 0), ("sessions", 1, 1, 0)]


def test_orphan_is_not_merged_on_batch_replay(warehouse, tmp_path, stopping_before):
    first_partition, second_partition, third_partition = (
        f"delivery_date={day}" for day in DELIVERIES
    )
    file_contents = {
        f"{first_partition}/ga_sessions_new.json": drop(
            [make_session("s", utm_campaign="too early", utm_medium="organic")]
        ),
        f"{second_partition}/ga_hits_new.json": drop([make_hit("s")]),
        f"{third_partition}/ga_sessions_new.json": drop(
            [make_session("s", utm_campaign="in time")]
        ),
    }
    stream = drops.upsert_drops(
        warehouse, datasets.write_files(tmp_path / "inbox", file_contents)
    )
    with stopping_before("store/hits", skip=2):
        stream.catch_up()
    assert collect_sorted_tuples(stream.catch_up(), "session_id", "utm_campaign") == [
        ("s", "in time")
    ]
    assert collect_sorted_tuples(warehouse.store.orphans.read(), "utm_campaign") == [
        ("too early",)
    ]


@pytest.mark.parametrize(
    ("plan", "table", "expected"),
    [
        (streams.stream_raw_append, "table_ga_sessions", brute_force.lateness),
        (
            streams.stream_drop_upsert,
            "store/sessions",
            lambda data_dir: brute_force.store_after_each_delivery(
                data_dir
            ).hits_with_sessions(),
        ),
    ],
)
def test_drop_stream_ingests_each_file_exactly_once(
    spark, tmp_path, stopping_before, plan, table, expected
):
    tables = datasets.make_edge_case_tables(seed=2)
    work_dir = str(tmp_path / "work")
    files = tables.pop("drop_files")
    data_dir = datasets.write(
        tmp_path / "data",
        **tables,
        drop_files=brute_force.filter_by_delivery(files, DELIVERIES[0]),
    )
    plan(spark, data_dir, work_dir)

    datasets.add(
        data_dir,
        "later",
        drop_files=[file for file in files if file["delivery_date"] > DELIVERIES[0]],
    )
    with stopping_before(table):
        plan(spark, data_dir, work_dir)
    assert_same_rows(plan(spark, data_dir, work_dir), expected(data_dir))
    assert_each_file_is_recorded_once(Warehouse(spark, work_dir), files)


def run_in_three_batches(spark, base_dir, plan, interruption):
    """Run the plan on three batches, out of delivery and row-number order, interrupting the second batch once."""
    tables = datasets.make_edge_case_tables(seed=3)
    work_dir = str(base_dir / "work")
    increments = {name: tables.pop(name) for name in ("hits_new", "sessions_new")}
    first, second, third = (
        {name: rows[start::3] for name, rows in increments.items()}
        for start in range(3)
    )
    data_dir = datasets.write(base_dir / "data", **tables, **first)
    plan(spark, data_dir, work_dir)
    datasets.add(data_dir, "second", **second)
    with interruption:
        plan(spark, data_dir, work_dir)
    datasets.add(data_dir, "third", **third)
    return data_dir, plan(spark, data_dir, work_dir)


@pytest.mark.parametrize(
    ("plan", "last_table"),
    [
        (streams.stream_distinct_hits, "rows"),
        (streams.stream_session_flags, "rows"),
        (streams.stream_new_conversions, "rows"),
        (streams.stream_waiting_sessions, "rows"),
        (streams.stream_quality_monitor, "rows"),
        (streams.stream_daily_traffic, "totals"),
        (streams.stream_top_campaigns, "report"),
    ],
)
def test_streaming_output_is_unaffected_by_batching_and_restarts(
    spark, tmp_path, stopping_before, plan, last_table
):
    data_dir, result_df = run_in_three_batches(
        spark, tmp_path, plan, stopping_before(last_table)
    )
    assert_same_rows(
        result_df, run_sql(data_dir, getattr(streams_sql, plan.__name__.upper()))
    )


@pytest.mark.parametrize(
    "plan", [streams.stream_distinct_hits, streams.stream_session_flags]
)
def test_replaying_uncheckpointed_batch_is_idempotent(spark, tmp_path, plan):
    data_dir = datasets.write(
        tmp_path / "data", hits_new=[make_hit("a"), make_hit("b")]
    )
    work_dir = tmp_path / "work"
    plan(spark, data_dir, str(work_dir))
    for commit_file in (work_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    datasets.add(
        data_dir, "later", hits_new=[make_hit("b", row_no=3), make_hit("c", row_no=4)]
    )
    assert_same_rows(
        plan(spark, data_dir, str(work_dir)),
        run_sql(data_dir, getattr(streams_sql, plan.__name__.upper())),
    )


def test_scoring_reuses_model_across_restarts(spark, tmp_path, stopping_before):
    data_dir, result_df = run_in_three_batches(
        spark, tmp_path, streams.stream_conversion_scores, stopping_before("rows")
    )
    assert len(list((tmp_path / "work" / "model").glob("0*"))) == 1
    scores = dict(collect_sorted_tuples(result_df, "row_no", "score"))
    scores_by_content = {}
    sessions = datasets.read(data_dir, "sessions_new")
    assert result_df.count() == len(scores) == len(sessions)
    for row in sessions:
        score = scores[row.pop("row_no")]
        assert 0 < score < 1
        assert (
            scores_by_content.setdefault(
                tuple((row | {"delivery_date": None}).values()), score
            )
            == score
        )
