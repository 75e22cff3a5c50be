"""Tests for reading and writing files on disk. All file contents are synthetic, including the malformed ones."""

import csv
import datetime
import io
import itertools
import json
import math
import os
from pathlib import Path

import pandas as pd
import pytest

from clickmill.feeds import HITS
from clickmill.jobs.analysis import get_feed_export, export_store
from clickmill.jobs.increment import ingest_feed, load_increment
from clickmill.jobs.landing import land_csv_folder, read_csv_feed
from clickmill.operators.cleaning import clean_hits
from clickmill.plans import loading
from clickmill.reports.drop_audits import audit_files
from clickmill.sources import archive, json_drops
from clickmill.sources.csv_folder import SPLIT_BYTES_SETTING
from clickmill.sources.snapshots import read_raw_snapshot
from tests import datasets
from tests.compare import collect_sorted_tuples
from tests.datasets import EDGE_CASE_STRINGS, drop, make_hit, make_visit, write_files

# All three-character strings over "a" and the characters that are special in various CSV dialects.
SPECIAL_CHAR_TEXTS = [
    "".join(characters)
    for characters in itertools.product('",\n\r\\ #\0\ufeffa', repeat=3)
]


def test_strict_load_fails_on_malformed_drop_before_writing(warehouse, tmp_path):
    inbox = write_files(
        tmp_path / "inbox",
        {"ga_hits_new_1.json": drop([make_hit("a")]), "ga_hits_new_2.json": ""},
    )
    with pytest.raises(json_drops.BrokenDropError, match="ga_hits_new_2.json"):
        load_increment(warehouse, inbox, strict=True)
    assert not Path(warehouse.path).exists()


def test_stop_at_empty_skips_records_after_first_empty_date(warehouse, tmp_path):
    inbox = write_files(
        tmp_path / "inbox",
        {"ga_hits_new.json": drop([{}, make_hit("early")], [], [make_hit("late")])},
    )
    assert collect_sorted_tuples(
        ingest_feed(warehouse, inbox, HITS, stop_at_empty=True),
        "record_no",
        "session_id",
    ) == [(2, "early")]


def test_reingestion_appends_only_new_files_and_overwrites_snapshot(
    warehouse, tmp_path
):
    first_inbox = write_files(
        tmp_path / "in box é%", {"ga_hits_new_1.json": drop([make_hit("a")])}
    )
    files = {
        "ga_hits_new_1.json": drop([make_hit("a")]),
        "ga_hits_new_2.json": drop([make_hit("a")]),
    }
    for inbox in (first_inbox, write_files(tmp_path / "next", files)):
        ingest_feed(warehouse, inbox, HITS)
    expected = [("ga_hits_new_1.json", "a"), ("ga_hits_new_2.json", "a")]
    assert (
        collect_sorted_tuples(
            warehouse.raw(HITS.file_stem).read(), "file_path", "session_id"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            warehouse.snapshot("new_hits").read(), "file_path", "session_id"
        )
        == expected
    )


def test_delivery_date_uses_partition_directory_or_falls_back_to_mtime(spark, tmp_path):
    paths = [
        "ga_hits_new_1.json",
        "delivery_date=2022-01-05/ga_hits_new_2.json",
        "old/ga_hits_new_3.json",
    ]
    inbox = write_files(tmp_path, dict.fromkeys(paths, "{}"))
    mtime = datetime.datetime(2022, 1, 2, 12, tzinfo=datetime.UTC).timestamp()
    os.utime(tmp_path / paths[0], (mtime, mtime))
    assert collect_sorted_tuples(
        json_drops.list_drops(spark, f"file://{inbox}/"), "file_path", "delivery_date"
    ) == [
        ("ga_hits_new_1.json", datetime.date(2022, 1, 2)),
        ("ga_hits_new_2.json", datetime.date(2022, 1, 5)),
    ]


def test_csv_files_are_unioned_by_name_with_schema_inferred_across_files(
    warehouse, tmp_path
):
    files = {
        "spend.1.csv": 'clicks,cost,note\r\n5000000000,1,"two\r\nlines"\r\n\r\n-2,2, NA \r\n1,2,3,too many\r\n',
        "spend.2.csv": "note,clicks\nNA,+3\n",
        "README.md": "not,a,table\n",
    }
    landed_tables = land_csv_folder(warehouse, write_files(tmp_path / "csv", files))
    assert list(landed_tables) == ["table_spend"]
    assert dict(landed_tables["table_spend"].dtypes) == {
        "clicks": "bigint",
        "cost": "string",
        "note": "string",
    }
    expected = [
        (-2, "2", " NA "),
        (3, None, "NA"),
        (5_000_000_000, "1", "two\r\nlines"),
    ]
    assert (
        collect_sorted_tuples(warehouse.raw("spend").read(), "clicks", "cost", "note")
        == expected
    )
    [(path, record)] = collect_sorted_tuples(
        warehouse.quarantine("surplus_csv_records").read()
    )
    assert (path, record.strip()) == ("spend.1.csv", "1,2,3,too many")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_landing_preserves_special_characters(warehouse, tmp_path, line_end):
    records = [(text, text) for text in SPECIAL_CHAR_TEXTS]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("first", "last"), *records])
    landed_tables = land_csv_folder(
        warehouse, write_files(tmp_path / "csv", {"t.csv": buffer.getvalue()})
    )
    assert collect_sorted_tuples(landed_tables["table_t"]) == sorted(records)


def test_export_round_trips_special_characters(spark, tmp_path):
    tables = datasets.cleaned(
        spark,
        [make_visit(text, hit_page_path=text) for text in SPECIAL_CHAR_TEXTS],
        sessions=[],
    )
    assert collect_sorted_tuples(
        export_store(tables, str(tmp_path)).hits
    ) == collect_sorted_tuples(tables.hits)


def test_csv_splits_inside_quoted_fields_preserve_records_and_order(
    warehouse, tmp_path, configure
):
    configure({SPLIT_BYTES_SETTING: "37"})
    texts = [*SPECIAL_CHAR_TEXTS, 'many\n"lines",\n' * 30]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("hit_number", "session_id"), *enumerate(texts)])
    malformed_lines = f'\r\n{len(texts)},a 5" disk\rdrive\n1,2,3\n{len(texts) + 1}'
    csv_dir = write_files(
        tmp_path / "csv",
        {"ga_hits.csv": "\ufeff" + buffer.getvalue() + malformed_lines},
    )
    ordered_rows = [
        (row.hit_number, row.session_id)
        for row in read_csv_feed(warehouse, csv_dir, HITS).sort("row_no").collect()
    ]
    assert ordered_rows == list(enumerate([*texts, 'a 5" disk\rdrive', None]))
    assert collect_sorted_tuples(warehouse.quarantine("surplus_csv_hits").read()) == [
        ("ga_hits.csv", "1,2,3")
    ]


def test_loads_files_with_special_names_and_records_identical_to_header(
    warehouse, tmp_path
):
    files = {
        "_under.csv": "a\n1\n",
        "t.2021-01-01T10:00.csv": "a\n2\n",
        "blank.csv": "\na,b\n1,2\na,b\n3,4\n",
    }
    landed_tables = land_csv_folder(warehouse, write_files(tmp_path / "csv", files))
    expected = {
        "table__under": [(1,)],
        "table_t": [(2,)],
        "table_blank": [("1", "2"), ("3", "4"), ("a", "b")],
    }
    assert {
        name: collect_sorted_tuples(df) for name, df in landed_tables.items()
    } == expected


def test_supports_different_column_order_in_every_file(warehouse, tmp_path):
    headers = map(
        ",".join, itertools.islice(itertools.permutations("12345678"), 10_050)
    )
    files = {f"t.{i}.csv": f"{header}\n{header}\n" for i, header in enumerate(headers)}
    landed_df = land_csv_folder(warehouse, write_files(tmp_path / "csv", files))[
        "table_t"
    ]
    assert collect_sorted_tuples(landed_df.groupBy(*"12345678").count()) == [
        (1, 2, 3, 4, 5, 6, 7, 8, 10_050)
    ]


def test_empty_csv_input_does_not_truncate_loaded_store(spark, warehouse, empty_data):
    warehouse.store.start_from(datasets.cleaned(spark, [make_visit("a")]))
    with pytest.raises(FileNotFoundError):
        loading.csv_history_load(spark, empty_data, warehouse.path)
    assert warehouse.store.hits.read().count() == 1


def test_audit_flags_non_whitespace_after_top_level_json_object(spark):
    suffixes = [
        "",
        " \n",
        ',"x":1',
        ",{}",
        "]",
        "]}",
        '],"x":[1',
        "{}",
        "}",
        ",",
        "\0",
        ',{"k":[]}]}',
    ]
    files = [
        {
            "file_path": f"ga_hits_new_{i:02d}.json",
            "body": drop([make_hit("a")]) + suffix,
        }
        for i, suffix in enumerate(suffixes)
    ]
    audit_rows = collect_sorted_tuples(
        audit_files(datasets.make_df(spark, "drop_files", files)), "file_path", "status"
    )
    assert [status for _, status in audit_rows] == ["ok"] * 2 + ["broken"] * 10


def test_ingestion_preserves_source_text_of_json_values(warehouse, tmp_path):
    expected_by_literal = {
        r'"\"NaN\""': '"NaN"',
        "NaN": None,
        '"NaN"': None,
        "Infinity": "Infinity",
        "1E+2": "1E+2",
    }
    expected_by_literal |= {
        "2108382700.1637753791": "2108382700.1637753791",
        r'"a\\\": 1.50"': r"a\": 1.50",
    }
    expected_by_literal |= {'"first", "session_id": "last"': "last"}
    records = ",".join(
        json.dumps(make_hit("?")).replace('"?"', literal)
        for literal in expected_by_literal
    )
    inbox = write_files(
        tmp_path / "inbox",
        {"ga_hits_new_2022-01-02T10:00.json": f'{{"d": [{records}]}}'},
    )
    assert collect_sorted_tuples(
        ingest_feed(warehouse, inbox, HITS), "record_no", "session_id"
    ) == list(enumerate(expected_by_literal.values(), 1))


def test_csv_reload_overwrites_table_and_applies_null_markers(warehouse, tmp_path):
    land_csv_folder(warehouse, write_files(tmp_path / "old", {"t.csv": "a\n1\n"}))
    land_csv_folder(
        warehouse,
        write_files(tmp_path / "new", {"t.csv": "b\nNA\nna\n"}),
        null_markers=["NA"],
    )
    assert collect_sorted_tuples(warehouse.raw("t").read(), "b") == [(None,), ("na",)]


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    export_store(datasets.cleaned(spark, [make_visit("earlier")]), str(tmp_path))
    rows = [
        make_visit(text, hit_page_path=text, hit_time=math.pi * 1e17)
        for text in EDGE_CASE_STRINGS
    ]
    export_store(datasets.cleaned(spark, rows), str(tmp_path))

    [export_dir], records = get_feed_export(spark, str(tmp_path), HITS).folders(), []
    for part_path in Path(export_dir).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *lines = csv.reader(csv_file)
        assert header == HITS.clean.names
        records += [
            (session_id, hit_date, float(hit_time), page_path)
            for session_id, hit_date, hit_time, _, page_path, *_ in lines
        ]
    assert sorted(records) == sorted(
        (text, "2021-12-21", math.pi * 1e17, text) for text in EDGE_CASE_STRINGS
    )


def test_snapshot_without_row_numbers_is_ordered_by_file_and_position(spark, tmp_path):
    for file_name, pages in (
        ("b.parquet", ["/third"]),
        ("a.parquet", ["/first", "/second"]),
    ):
        hits_pdf = pd.DataFrame([make_hit("s", hit_page_path=page) for page in pages])
        hits_pdf.astype({"hit_date": "datetime64[us]", "hit_number": float}).to_parquet(
            tmp_path / file_name
        )
    cleaned_df = clean_hits(read_raw_snapshot(spark, str(tmp_path), HITS))
    assert collect_sorted_tuples(
        cleaned_df, "hit_page_path", "hit_date", "hit_number"
    ) == [("/first", datasets.DAY, 1)]


def test_snapshot_supports_custom_date_format(spark, tmp_path):
    pd.DataFrame(
        [make_hit("s", hit_date=day) for day in ("21.12.2021", "soon")]
    ).to_parquet(tmp_path / "hits.parquet")
    snapshot_df = read_raw_snapshot(
        spark, str(tmp_path), HITS, date_format="dd.MM.yyyy"
    )
    assert collect_sorted_tuples(snapshot_df, "hit_date") == [
        ("2021-12-21",),
        ("soon",),
    ]


def test_archive_restore_rejects_path_traversal(spark, tmp_path):
    traversal_df = datasets.make_df(
        spark, "csv_files", [{"file_path": "../outside.csv", "body": "x"}]
    )
    with pytest.raises(Exception, match="inside the folder"):
        archive.restore(traversal_df, str(tmp_path / "folder"))
    assert not (tmp_path / "outside.csv").exists()
