"""Test streaming sinks across multiple micro-batches of a running query."""

from clickmill.sources.dataset import Dataset
from clickmill.sources.tables import Table
from clickmill.streaming import dashboards, sinks
from tests import datasets
from tests.compare import collect_sorted_tuples
from tests.datasets import DAY, DELIVERIES, make_hit, make_session


def test_streaming_report_moves_session_to_new_date_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_BETWEEN_COMPACTIONS", 1)
    data_dir = datasets.write(
        tmp_path / "data",
        hits_new=[make_hit("a"), make_hit("b")],
        sessions_new=[make_session("a")],
    )
    later_date = DELIVERIES[0]
    conversion = make_hit(
        "a", row_no=9, hit_date=str(later_date), event_action="sub_submit_success"
    )
    steps = [
        ({}, [(DAY, 1, 0, 0)]),
        (
            {
                "sessions_new": [
                    make_session("b"),
                    make_session("a", utm_medium="organic"),
                ]
            },
            [(DAY, 2, 0, 0.5)],
        ),
        ({"hits_new": [conversion]}, [(DAY, 1, 0, 0), (later_date, 1, 1, 1)]),
    ]

    report = dashboards.daily_traffic(
        Dataset(spark, data_dir).streams(), str(tmp_path / "work")
    )
    query = report.start(every="200 milliseconds")
    try:
        for i, (increments, expected) in enumerate(steps):
            datasets.add(data_dir, f"arrival-{i}", **increments)
            query.processAllAvailable()
            assert collect_sorted_tuples(report.read()) == expected
    finally:
        query.stop()
    assert [
        commit.replaces
        for commit in Table(spark, str(tmp_path / "work" / "sessions")).live()
    ] == [True, False]
