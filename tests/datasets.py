"""Builders for small test datasets. All ids, tags and file contents are synthetic, including the malformed ones."""

import csv
import datetime
import io
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickmill.feeds import FEEDS, HITS, SESSIONS, Tables

DELIVERIES = [datetime.date(2022, 1, day) for day in (2, 3, 5)]
DAY = datetime.date(2021, 12, 21)

SCHEMAS = {
    "drop_files": pa.schema(
        {"file_path": pa.string(), "delivery_date": pa.date32(), "body": pa.string()}
    ),
    "csv_files": pa.schema({"file_path": pa.string(), "body": pa.string()}),
}
for _feed in FEEDS:
    _raw = list(to_arrow_schema(_feed.raw))
    SCHEMAS[f"{_feed.name}_raw"] = pa.schema([("row_no", pa.int64()), *_raw])
    SCHEMAS[f"{_feed.name}_new"] = pa.schema(
        [("row_no", pa.int64()), ("delivery_date", pa.date32()), *_raw]
    )
    SCHEMAS[f"stored_{_feed.name}"] = to_arrow_schema(_feed.clean)


def make_hit(session_id, **overrides):
    """Build a complete raw hit. Columns that cleaning ignores are null."""
    defaults = {
        "hit_date": "2021-12-21",
        "hit_time": 1.0,
        "hit_number": 1,
        "hit_page_path": "/a",
    }
    defaults |= {"event_category": "nav", "event_action": "view"}
    return (
        dict.fromkeys(HITS.raw.names)
        | defaults
        | {"session_id": session_id}
        | overrides
    )


def make_session(session_id, **overrides):
    """Build a complete raw session. Columns that cleaning ignores are null."""
    defaults = {
        "visit_date": "2021-12-21",
        "visit_time": "10:00:00",
        "visit_number": 1,
        "utm_medium": "cpc",
    }
    defaults |= {"utm_keyword": None, "device_model": None}
    return (
        dict.fromkeys(SESSIONS.raw.names, "x")
        | defaults
        | {"session_id": session_id}
        | overrides
    )


def make_visit(session_id, **overrides):
    """Build a row that serves as both a stored hit and its stored session."""
    cleaned_fields = {
        "hit_date": DAY,
        "visit_date": DAY,
        "target": 0,
        "organic_traff": 0,
        "device_os_y": "x",
    }
    return make_hit(session_id) | make_session(session_id) | cleaned_fields | overrides


def table(name, rows):
    """Build an Arrow table with the named schema. Rows without a `row_no` are numbered in input order."""
    numbered_rows = [
        {"row_no": row_no, "delivery_date": DELIVERIES[0]} | row
        for row_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, SCHEMAS[name])


def make_df(spark, name, rows):
    return spark.createDataFrame(table(name, rows))


def raw(spark, hits=(), sessions=(), stage="raw") -> Tables:
    """Build raw hits and sessions tables: historical data by default, or deliveries with `stage="new"`."""
    return Tables(
        make_df(spark, f"hits_{stage}", hits),
        make_df(spark, f"sessions_{stage}", sessions),
    )


def cleaned(spark, hits, sessions=None) -> Tables:
    """Build cleaned hits and sessions tables from visit rows. `sessions` defaults to the rows in `hits`."""
    sessions = hits if sessions is None else sessions
    return Tables(
        make_df(spark, "stored_hits", hits), make_df(spark, "stored_sessions", sessions)
    )


def write(folder: Path, **tables) -> str:
    """Write a dataset directory with several Parquet files per table. Omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        (folder / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = math.ceil(len(arrow_table) / 3)
        for part in range(3 if rows_per_file else 1):
            pq.write_table(
                arrow_table.slice(part * rows_per_file, rows_per_file),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def add(data_dir: str, part_name: str, **tables) -> None:
    """Append rows to a dataset. Each file is published atomically because a stream may be watching the directory."""
    for name, rows in tables.items():
        temp_path = Path(data_dir, f"{name}.parquet", f".{part_name}")
        pq.write_table(table(name, rows), temp_path)
        temp_path.rename(temp_path.with_name(f"{part_name}.parquet"))


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_files(folder: Path, contents_by_name: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def drop(*record_lists) -> str:
    """Serialize a JSON drop file with one date key per list of records."""
    return json.dumps(
        {
            f"2022-01-{day:02d}": list(records)
            for day, records in enumerate(record_lists, 1)
        }
    )


EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "a",
        "A",
        "a ",
        "NA",
        "null",
        "\\N",
        "(not set)",
        "007",
        "1e3",
        "#note",
        "tab\t",
        "back\\slash\\",
    ),
    *(
        '"',
        '""',
        'say "hi", twice',
        ",",
        "two\nlines",
        "cr\rinside",
        "crlf\r\ninside",
        "\n",
    ),
    *("café", "café", "скидка", "～", "\U0001f697"),
]
_VALID_DATES = [
    "2021-05-24",
    "2021-10-30",
    "2021-11-02",
    "2021-11-29",
    "2021-11-30",
    "2021-12-03",
]
_INVALID_DATES = [
    "",
    "2021-11-31",
    "2021-5-24",
    "2021-05-24 ",
    "2021-05-24\n",
    "24.05.2021",
    "0000-01-01",
]
_ACTIONS = ["view"] * 12 + [
    "",
    "sub_submit_success",
    "x_sub_call_number_click_2",
    "SUB_SUBMIT_SUCCESS",
    "sub_submit",
]
_PAGES = [
    "/a",
    "/a?x=1",
    "/a?x?y",
    "?only",
    "/b",
    "/B",
    "/c,d",
    '/"q"',
    "/line\nbreak",
    "/" + "long" * 600,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all eight tables with nulls, ties, duplicates, near-duplicates and skew (a third of raw hits share a key)."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_session_id():
        return choice(["", "s1 ", "S1", *(f"s{number}" for number in range(150))])

    def inject_nulls(row):
        return {
            name: None if rng.random() < 0.03 else value for name, value in row.items()
        }

    def random_hit():
        return make_hit(
            "bot" if rng.random() < 1 / 3 else random_session_id(),
            hit_date=choice(_VALID_DATES * 8 + _INVALID_DATES),
            hit_time=choice(
                [
                    None,
                    math.nan,
                    0.0,
                    -0.0,
                    -3.5,
                    float(rng.randrange(9)),
                    rng.randrange(10**6) / 4,
                ]
            ),
            hit_number=choice([1, 1, 2, 3, 4, 0, -1, 2**31 - 1]),
            hit_page_path=choice(_PAGES),
            event_category=choice(
                ["nav", "Nav", "", "card", "card", f"rare{rng.randrange(30)}"]
            ),
            event_action=choice(_ACTIONS),
            event_label=choice([None, *EDGE_CASE_STRINGS]),
        )

    def random_session():
        return make_session(
            random_session_id(),
            client_id=choice(
                ["(not set)"] * 4
                + ["1.", ".5", "1.2.3", "-4", "7\n", "12", f"{rng.randrange(40)}.25"]
            ),
            visit_date=choice(_VALID_DATES * 8 + _INVALID_DATES),
            visit_time=choice(["10:00:00", "09:59:59", ""]),
            visit_number=rng.randrange(1, 4),
            utm_medium=choice(
                [
                    "organic",
                    "Organic",
                    "referral",
                    "referral ",
                    "(none)",
                    "cpc",
                    "cpc",
                    "",
                ]
            ),
            utm_campaign=choice(["big"] * 10 + [""] * 3 + EDGE_CASE_STRINGS),
            utm_keyword=choice([None, None, "k1", "k1", "k2", "k3", ""]),
            device_category=choice(["mobile", "desktop"]),
            device_brand=choice(
                ["", "Alpha", "alpha", "Beta", f"rare{rng.randrange(20)}"]
            ),
            device_os=choice([None, "(not set)", "", "os_a", "os_b"]),
            geo_city=choice(EDGE_CASE_STRINGS),
        )

    row_factories = {HITS: random_hit, SESSIONS: random_session}

    def make_raw_rows(feed, count):
        rows = [inject_nulls(row_factories[feed]()) for _ in range(count)]
        rows += rng.choices(rows, k=count // 10)
        row_numbers = rng.sample(range(-50, 10**6), len(rows))
        return [
            row | {"row_no": n, "delivery_date": choice(DELIVERIES)}
            for row, n in zip(rows, row_numbers, strict=True)
        ]

    def make_stored_row(session_id):
        dates = {
            name: datetime.date.fromisoformat(choice(_VALID_DATES))
            for name in ("hit_date", "visit_date")
        }
        flags = {"target": int(rng.random() < 0.3), "organic_traff": rng.randrange(2)}
        row = make_visit(session_id) | random_hit() | random_session() | dates | flags
        return row | {"session_id": session_id, "hit_time": rng.random() * 1e9}

    def make_json_record(feed):
        row = inject_nulls(row_factories[feed]())
        numeric_column = (
            choice(["hit_time", "hit_number"]) if feed is HITS else "visit_number"
        )
        mutations = [
            {numeric_column: choice(["12", 3.0, 2.5, "n/a", True, 2**31, [1], "NaN"])},
            {"extra": {"session_id": None}},
        ]
        mutations += [
            {choice(feed.raw.names): choice([math.nan, "NaN"])},
            {"session_id": 10**25},
            {"Session_ID": None},
        ]
        row |= choice(mutations + [{}] * 10)
        if rng.random() < 0.1:
            del row[choice(feed.raw.names)]
        return dict(rng.sample(list(row.items()), len(row)))

    def make_json_body(feed):
        records_by_day = {
            f"day {n}": [make_json_record(feed) for _ in range(choice([0, 3, 12]))]
            for n in rng.sample(range(9), 4)
        }
        return json.dumps(
            records_by_day, indent=choice([None, 2]), ensure_ascii=choice([True, False])
        )

    drop_files = {}
    for feed in FEEDS:
        stem, valid_body = feed.file_stem, make_json_body(feed)
        drop_files |= {
            f"{stem}_new{suffix}.json": make_json_body(feed)
            for suffix in ("", "_10", "_9", " a+b%20", "_Z", "_a")
        }
        drop_files |= {
            name.format(stem): valid_body
            for name in ("old/{}_new.json", "{}_new.json.tmp", "{}_old.json")
        }
        malformed_bodies = [
            "",
            valid_body[:-9],
            valid_body + " x",
            f"[{valid_body}]",
            "null",
            '{"d": null}',
            '{"d": {}}',
            '{"d": ["{}"]}',
        ]
        malformed_bodies += [
            drop([make_json_record(feed), None]),
            drop([make_json_record(feed)], [17]),
            "{'d': []}",
        ]
        drop_files |= {
            f"{stem}_new_{n}_other.json": body
            for n, body in enumerate([*malformed_bodies, "{}", valid_body, valid_body])
        }
        drop_files[f"{stem}_new.json".upper()] = valid_body

    def make_csv_body(columns, make_row):
        buffer = io.StringIO()
        header = choice(
            [columns, columns, columns[::-1], columns[:-1], [*columns, "extra"]]
        )
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        rows = [
            [row.get(name) for name in header]
            for row in (make_row() for _ in range(choice([0, 10, 25])))
        ]
        for row in [
            header,
            *(
                choice([row] * 8 + [row[:2], [*row, ""], [*row, "", "x"], []])
                for row in rows
            ),
        ]:
            csv.writer(
                buffer, quoting=quoting, lineterminator=choice(["\n", "\r\n"])
            ).writerow(row)
        return buffer.getvalue()

    def make_ad_spend_row():
        numeric_fields = {
            "big": rng.randrange(2**63),
            "signed": choice(["+7", "007", "-0", "7"]),
            "gap": choice([1, 2, 3, None]),
        }
        return numeric_fields | {
            "huge": choice([1, 2**63]),
            "padded": choice(["1", "1 "]),
            "a.b `c`": 1,
            "BIG": "x",
            "": "y",
        }

    csv_files = {
        f"ad spend.{n}.csv": make_csv_body(list(make_ad_spend_row()), make_ad_spend_row)
        for n in range(4)
    }
    for feed in FEEDS:
        csv_files |= {
            f"{feed.file_stem}.{n}.csv": make_csv_body(
                feed.raw.names, row_factories[feed]
            )
            for n in range(6)
        }
    unrelated_files = dict.fromkeys(
        ["notes.md", "ga_hits.9.csv.bak", "old/ga_hits.9.csv", "k=v/x.csv"],
        "a,b\n1,2\n",
    )
    csv_files |= unrelated_files | {
        "bare.csv": "only,header",
        "nothing.csv": "",
        "late.csv": "\r\n\r\na,b\r\n1,2\r\n",
    }

    session_ids = sorted({random_session_id() for _ in range(220)})
    return {
        "hits_raw": make_raw_rows(HITS, 700),
        "sessions_raw": make_raw_rows(SESSIONS, 300),
        "hits_new": make_raw_rows(HITS, 350),
        "sessions_new": make_raw_rows(SESSIONS, 250),
        "stored_hits": [
            make_stored_row(session_id)
            for session_id in session_ids
            if rng.random() < 0.85
        ],
        "stored_sessions": [
            make_stored_row(session_id)
            for session_id in session_ids
            if rng.random() < 0.85
        ],
        "drop_files": [
            {"file_path": k, "delivery_date": choice(DELIVERIES), "body": v}
            for k, v in drop_files.items()
        ],
        "csv_files": [{"file_path": k, "body": v} for k, v in csv_files.items()],
    }
