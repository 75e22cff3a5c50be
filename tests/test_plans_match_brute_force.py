"""Test file ingestion and incremental merge plans against pure-Python reference results."""

import re

import pytest

from clickmill.feeds import FEEDS
from clickmill.plans import cleaning, streams
from tests import datasets
from tests.compare import assert_same_rows


def _is_bigint(text):
    return re.fullmatch(r"[+-]?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63


def test_rejected_rows_are_quarantined_with_all_columns(spark, awkward_data, warehouse):
    rejected_rows = cleaning.cleaning_rejects(
        spark, awkward_data, warehouse.path
    ).collect()
    for feed in FEEDS:
        row_numbers = {row.row_no for row in rejected_rows if row.feed == feed.name}
        expected = [
            row
            for row in datasets.read(awkward_data, f"{feed.name}_raw")
            if row["row_no"] in row_numbers
        ]
        assert expected
        assert_same_rows(
            warehouse.quarantine(f"rejected_{feed.name}").read().select(*expected[0]),
            expected,
        )


def test_rejection_reasons_are_correct_for_arbitrary_row_numbers(spark, tmp_path):
    keys = {
        -(2**63): "a",
        -65: "a",
        -1: "b",
        0: "b",
        31: "c",
        32: None,
        63: "d",
        64: "d",
        127: "c",
        2**63 - 1: "e",
    }
    hits = [
        datasets.make_hit(key, row_no=row_no)
        for row_no, key in keys.items()
        if key not in ("b", "e")
    ]
    sessions = [
        datasets.make_session(key, row_no=row_no) for row_no, key in keys.items()
    ]
    rejected_df = cleaning.cleaning_rejects(
        spark, datasets.write(tmp_path, hits_raw=hits, sessions_raw=sessions)
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        ("hits", -65, "a", "superseded", None),
        ("hits", 32, None, "incomplete", "session_id"),
        ("hits", 64, "d", "superseded", None),
        ("hits", 127, "c", "superseded", None),
        ("sessions", -65, "a", "superseded", None),
        ("sessions", -1, "b", "orphan", None),
        ("sessions", 0, "b", "superseded", None),
        ("sessions", 32, None, "incomplete", "session_id"),
        ("sessions", 64, "d", "superseded", None),
        ("sessions", 127, "c", "superseded", None),
        ("sessions", 2**63 - 1, "e", "orphan", None),
    ]
