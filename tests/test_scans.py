"""Test that queries prune columns, push down date filters and avoid shuffling a large store."""

import re

import pytest

from clickmill.feeds import HITS, ROW_NO
from clickmill.operators import cleaning, merge
from clickmill.plans import reporting
from clickmill.reports.cleaning_audits import find_rejected_rows
from clickmill.runtime import materialize
from clickmill.sources.dataset import Dataset


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a physical plan, with auto-broadcast disabled to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def get_input_columns(plan, node_name):
    inputs = re.findall(rf"\(\d+\) {node_name}\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_campaign_report_scans_each_table_once_and_prunes_columns(
    spark, sample_data, plan_of
):
    plan = plan_of(reporting.campaign_daily_report(spark, sample_data))
    assert get_scanned_columns(plan) == [
        {"session_id", "hit_date", "target"},
        {"session_id", "utm_campaign", "organic_traff"},
    ]
    assert "WindowGroupLimit" in plan


def test_drilldown_pushes_down_date_filter(spark, sample_data, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(hit_date",
        plan_of(reporting.day_drilldown(spark, sample_data)),
    )


def test_clean_hits_shuffles_once_after_partial_aggregation(
    spark, sample_data, plan_of
):
    plan = plan_of(cleaning.clean_hits(Dataset(spark, sample_data).raw(HITS)))
    assert len(re.findall(r"\+- Exchange", plan)) == 1
    assert re.search(r"\+- Exchange .*\n.*Aggregate", plan)
    assert (
        not {"hit_type", "hit_referer", "event_label", "event_value"}
        & get_scanned_columns(plan)[0]
    )


def test_small_batch_filters_store_with_broadcast_semi_join(
    spark, sample_data, plan_of
):
    dataset = Dataset(spark, sample_data)
    batch_df = materialize(cleaning.clean_hits(dataset.new(HITS)))
    assert "BroadcastHashJoin LeftSemi" in plan_of(
        merge.propagate_stored_flag(batch_df, dataset.stored(HITS), HITS)
    )


def test_rejected_rows_are_shuffled_once_without_cleaned_columns_and_never_sorted(
    spark, sample_data, plan_of
):
    for feed, rejected_df in find_rejected_rows(
        Dataset(spark, sample_data).history()
    ).by_feed():
        plan = plan_of(rejected_df)
        [shuffled_columns] = [
            columns
            for columns in get_input_columns(plan, "Exchange")
            if columns & {"_raw", feed.date}
        ]
        assert shuffled_columns == {ROW_NO, *feed.raw.names, "_block", "_missing"}
        assert not any(
            columns & {"_raw", feed.date} for columns in get_input_columns(plan, "Sort")
        )
