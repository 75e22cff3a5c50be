"""Test a small historical load and one incremental load against hand-computed results."""

import datetime

import pytest

from clickmill.feeds import HITS, SESSIONS, Rules
from clickmill.jobs.history import UnreadableDateError, clean_to_snapshot, load_history
from clickmill.jobs.increment import load_increment
from clickmill.operators.cleaning import clean_hits, clean_sessions
from clickmill.reports import campaigns
from clickmill.sources.warehouse import Warehouse
from tests import datasets
from tests.compare import collect_sorted_tuples

DAY_1, DAY_2 = "2021-12-21", "2021-12-22"
CONVERSION_ACTION = "sub_submit_success"


def hit(session_id, date, time, page_path, category, action):
    values = {"hit_date": date, "hit_time": time, "hit_page_path": page_path}
    return datasets.make_hit(
        session_id, **values, event_category=category, event_action=action
    )


def session(session_id, medium, campaign, brand, device_os):
    return datasets.make_session(
        session_id,
        utm_medium=medium,
        utm_campaign=campaign,
        device_brand=brand,
        device_os=device_os,
    )


OLD_HITS = [
    hit("s1", DAY_1, 10, "/a", "card", "view"),  # superseded by the later conversion
    hit(
        "s1", DAY_1, None, "/b", "card", CONVERSION_ACTION
    ),  # time imputed with the median (mean of the middle two)
    hit("s2", DAY_1, 20, "/a", "card", "view"),
    hit(
        "s2", DAY_1, 40, None, "card", CONVERSION_ACTION
    ),  # included in the median, then dropped as incomplete
    hit("s3", DAY_1, 100, "/c", "card", f"x_{CONVERSION_ACTION}_v2"),
    hit(
        "s4", DAY_1, None, "/d", "untimed", CONVERSION_ACTION
    ),  # no category median to impute from
    hit("s5", DAY_2, 5, "/a", "nav", CONVERSION_ACTION.upper()),
    hit("s5", DAY_2, 7, "/b", "nav", "view"),  # deduplication keeps the earlier row
    hit("s6", DAY_2, 9, "/a", None, "view"),
    hit("s7", DAY_2, 3, "/a", "nav", "view"),  # retained without a matching session
]
OLD_SESSIONS = [
    session(
        "s0", "cpc", None, "Alpha", "os_t"
    ),  # dropped as incomplete, but still used for OS imputation
    session("s1", "cpc", "A", "Beta", "(not set)"),
    session("s2", "organic", "B", "Beta", "os_i"),
    session("s3", "banner", "B", "Alpha", "os_a"),  # existing OS is overwritten
    session("s4", "referral", "A", "Beta", None),  # complete, but its hit is incomplete
    session("s5", "(none)", "A", "", "os_w"),
    session("s6", "cpc", "A", None, "os_w"),
    session(
        "s7", "cpc", "A", "Gamma", None
    ),  # no row of this brand to impute the OS from
]
NEW_HITS = [
    hit("s1", DAY_2, 1, "/z", "nav", "view"),  # target: stored 1, new 0
    hit("s2", DAY_2, 2, "/y", "nav", CONVERSION_ACTION),  # target: stored 0, new 1
    hit("s3", DAY_2, 4, "/x", "nav", CONVERSION_ACTION),  # target: stored 1, new 1
    hit("s5", DAY_2, 6, "/w", "nav", "view"),  # target: stored 0, new 0
    hit(
        "s8", DAY_2, None, "/v", "nav", "view"
    ),  # time imputed with the median of this batch only
]
NEW_SESSIONS = [
    session("s1", "organic", "C", "Beta", "os_i"),  # organic_traff: stored 0, new 1
    session("s2", "cpc", "C", "Beta", None),  # organic_traff: stored 1, new 0
    session("s7", "cpc", "A", "Beta", None),  # matches a stored hit
    session("s8", "cpc", "A", "Beta", None),  # matches a hit in the same batch
    session("s9", "cpc", "A", "Beta", None),  # orphan: no matching hit
]


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    """Return the store snapshot after the historical load and the warehouse after the incremental load."""
    base_dir = tmp_path_factory.mktemp("example")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    load_history(warehouse, datasets.raw(spark, OLD_HITS, OLD_SESSIONS))
    history_snapshot = warehouse.store.read()
    drop_files = {
        "ga_hits_new.json": datasets.drop(NEW_HITS),
        "ga_sessions_new.json": datasets.drop(NEW_SESSIONS),
    }
    load_increment(warehouse, datasets.write_files(base_dir / "inbox", drop_files))
    return history_snapshot, warehouse


def test_store_after_historical_load(loads):
    (hits_df, sessions_df), _ = loads
    assert collect_sorted_tuples(
        hits_df, "session_id", "hit_page_path", "hit_time", "target"
    ) == [
        ("s1", "/b", 30, 1),
        ("s2", "/a", 20, 0),
        ("s3", "/c", 100, 1),
        ("s5", "/a", 5, 0),
        ("s7", "/a", 3, 0),
    ]
    assert collect_sorted_tuples(
        sessions_df, "session_id", "device_os_y", "organic_traff"
    ) == [
        ("s1", "os_i", 0),
        ("s2", "os_i", 1),
        ("s3", "os_t", 0),
        ("s5", "os_w", 1),
    ]


def test_store_after_incremental_load(loads):
    store = loads[1].store
    hits_df, sessions_df = store.read()
    assert (hits_df.schema, sessions_df.schema) == (HITS.clean, SESSIONS.clean)
    assert collect_sorted_tuples(
        hits_df, "session_id", "hit_page_path", "hit_time", "target"
    ) == [
        ("s1", "/b", 30, 1),
        ("s2", "/y", 2, 1),
        ("s3", "/c", 100, 1),
        ("s5", "/a", 5, 0),
        ("s7", "/a", 3, 0),
        ("s8", "/v", 3, 0),
    ]
    assert collect_sorted_tuples(
        sessions_df, "session_id", "utm_campaign", "organic_traff"
    ) == [
        ("s1", "C", 1),
        ("s2", "B", 1),
        ("s3", "B", 0),
        ("s5", "A", 1),
        ("s7", "A", 0),
        ("s8", "A", 0),
    ]
    assert collect_sorted_tuples(store.orphans.read(), "session_id") == [("s9",)]


def test_reports_after_incremental_load(loads):
    ranking_df = campaigns.daily_ranking(loads[1].store.read().joined())
    first_date, second_date = map(datetime.date.fromisoformat, (DAY_1, DAY_2))
    assert collect_sorted_tuples(campaigns.daily_report(ranking_df)) == [
        (first_date, "B", 1, 0.5, 1, 0, 0),
        (first_date, "C", 1, 0.5, 1, 1, 1),
        (second_date, "A", 0, 0, 0, 1, 0),
        (second_date, "B", 1, 1, 1, 1, 1),
    ]
    best_df = campaigns.best_campaigns(ranking_df, peak_above=0)
    assert collect_sorted_tuples(best_df, "date", "add_compain", "top_six_target") == [
        (first_date, "B", 2),
        (second_date, "B", 1),
    ]
    assert collect_sorted_tuples(best_df, "is_peak") == [(True,), (True,)]
    assert collect_sorted_tuples(
        campaigns.best_campaigns(ranking_df, peak_above=1), "is_peak"
    ) == [(False,), (False,)]


def test_custom_rules_override_keywords_and_media_and_preserve_known_os(spark):
    raw = datasets.raw(spark, OLD_HITS[:3], OLD_SESSIONS[:4])
    hits_df = clean_hits(raw.hits, rules=Rules(keywords=["view"]))
    assert collect_sorted_tuples(hits_df, "session_id", "hit_page_path", "target") == [
        ("s1", "/a", 1),
        ("s2", "/a", 1),
    ]
    sessions_df = clean_sessions(
        raw.sessions, rules=Rules(media=["banner"], only_missing_os=True)
    )
    expected = [("s1", "os_i", 0), ("s2", "os_i", 0), ("s3", "os_a", 1)]
    assert (
        collect_sorted_tuples(sessions_df, "session_id", "device_os_y", "organic_traff")
        == expected
    )


def test_invalid_date_is_quarantined_or_fails_strict_job_before_writing(
    spark, warehouse, tmp_path
):
    dates = {"good": DAY_1, "impossible": "2021-11-31", "absent": None}
    raw = datasets.raw(
        spark, [datasets.make_hit(key, hit_date=date) for key, date in dates.items()]
    )
    with pytest.raises(UnreadableDateError, match="2021-11-31"):
        load_history(warehouse, raw, strict=True)
    with pytest.raises(UnreadableDateError):
        clean_to_snapshot(warehouse, raw.hits, HITS, strict=True)
    assert not list(tmp_path.iterdir())

    assert collect_sorted_tuples(
        clean_to_snapshot(warehouse, raw.hits, HITS), "session_id"
    ) == [("good",)]
    assert collect_sorted_tuples(
        warehouse.quarantine("unreadable_dates_hits").read(), "session_id"
    ) == [("impossible",)]
