"""Pure-Python reference implementation of the load rules, for testing jobs that cannot be expressed in SQL."""

import csv
import datetime
import io
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from fnmatch import fnmatchcase

from clickmill.feeds import CONVERSION_ACTIONS, FEEDS, HITS, SESSIONS, DEFAULT_RULES
from tests import datasets


def is_missing(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def day(text):
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def number(value):
    try:
        return (
            float(value)
            if not isinstance(value, bool) and math.isfinite(float(value))
            else None
        )
    except (TypeError, ValueError):
        return None


def cast_raw_value(column_name, value):
    """Cast an input value to the type of the given raw column."""
    if column_name == "hit_time":
        return number(value)
    if column_name in ("hit_number", "visit_number"):
        parsed = number(value)
        return (
            int(parsed)
            if parsed is not None and parsed.is_integer() and -(2**31) <= parsed < 2**31
            else None
        )
    return None if value is None else str(value)


def conversion_flag(action, keywords=CONVERSION_ACTIONS) -> int:
    return int(any(keyword in (action or "") for keyword in keywords))


def feed_from_path(path):
    return next(
        (
            feed
            for feed in FEEDS
            if "/" not in path and fnmatchcase(path, f"{feed.file_stem}_new*.json")
        ),
        None,
    )


def parse_record_lists(body):
    """Parse a drop file into lists of records, or return None if it is malformed."""
    try:
        payload = json.loads(body)
    except ValueError:
        return None
    if isinstance(payload, dict) and all(
        isinstance(records, list) for records in payload.values()
    ):
        return (
            list(payload.values())
            if all(isinstance(r, dict) for rs in payload.values() for r in rs)
            else None
        )
    return None


def accepted_records(drop_files, feed):
    """Return a feed's valid records in input order."""
    rows = []
    for file in sorted(drop_files, key=lambda file: file["file_path"]):
        record_lists = (
            parse_record_lists(file["body"])
            if feed_from_path(file["file_path"]) is feed
            else None
        )
        for record_no, record in enumerate(sum(record_lists or [], []), 1):
            if set(feed.raw.names) <= set(record):
                normalized = {
                    name: None if is_missing(value) or value == "NaN" else value
                    for name, value in record.items()
                }
                values = {
                    name: cast_raw_value(name, normalized[name])
                    for name in feed.raw.names
                }
                rows.append(
                    {"file_path": file["file_path"], "record_no": record_no} | values
                )
    return rows


def parse_csv_tables(csv_files):
    """Map each file stem to its column names and records, where a record is (file path, values by column)."""
    tables = defaultdict(lambda: ({}, []))
    for file in csv_files:
        path = file["file_path"]
        lines = [
            fields
            for fields in csv.reader(io.StringIO(file["body"], newline=""))
            if fields
        ]
        if path.endswith(".csv") and "/" not in path and lines:
            (header, *data_rows), (column_names, records) = (
                lines,
                tables[path.split(".")[0]],
            )
            column_names.update(dict.fromkeys(header))
            for fields in data_rows:
                if len(fields) <= len(header):
                    records.append(
                        (
                            path,
                            {
                                name: text or None
                                for name, text in zip(header, fields, strict=False)
                            },
                        )
                    )
    return tables


def clean(rows, feed, rules=DEFAULT_RULES):
    """Clean and deduplicate raw rows, given in input order, and return them keyed by session ID."""
    times_by_category = defaultdict(list)
    os_by_device = {}
    for row in rows:
        if feed is HITS and not is_missing(row["hit_time"]):
            times_by_category[row["event_category"]].append(row["hit_time"])
        if feed is SESSIONS and row["device_os"] not in (None, "(not set)"):
            os_by_device.setdefault(
                (row["device_category"], row["device_brand"]), row["device_os"]
            )
    medians = {
        category: statistics.median(values)
        for category, values in times_by_category.items()
    }

    rows_by_session = {}
    for raw in rows:
        date_str = raw[feed.date] or ""
        if "dd.MM.yyyy" in rules.date_formats:
            date_str = re.sub(r"\A(\d\d)\.(\d\d)\.(\d{4})\Z", r"\3-\2-\1", date_str)
        row = {name: raw.get(name) for name in feed.clean.names} | {
            feed.date: day(date_str)
        }
        if feed is HITS:
            row["target"] = conversion_flag(raw["event_action"], rules.keywords)
            row["hit_time"] = (
                medians.get(raw["event_category"])
                if is_missing(raw["hit_time"])
                else raw["hit_time"]
            )
        else:
            row["organic_traff"] = int(raw["utm_medium"] in rules.media)
            row["device_os_y"] = os_by_device.get(
                (raw["device_category"], raw["device_brand"])
            )
            if rules.only_missing_os and raw["device_os"] not in (None, "(not set)"):
                row["device_os_y"] = raw["device_os"]
        existing_row = rows_by_session.get(row["session_id"])
        if None not in row.values() and (
            not existing_row
            or (feed is HITS and row["target"] > existing_row["target"])
        ):
            rows_by_session[row["session_id"]] = row
    return rows_by_session


class Store:
    """In-memory hits and sessions tables, stored as dictionaries keyed by session ID."""

    def __init__(self, data_dir=None):
        stored_rows = {
            feed: datasets.read(data_dir, f"stored_{feed.name}") if data_dir else []
            for feed in FEEDS
        }
        self.tables = {
            feed: {row["session_id"]: row for row in rows}
            for feed, rows in stored_rows.items()
        }

    def merge(self, get_raw_rows, rules=DEFAULT_RULES):
        """Clean and upsert one batch, read with `get_raw_rows(feed)`, and return outcome counts per feed."""
        outcomes = {feed: Counter() for feed in FEEDS}
        for feed, table in self.tables.items():
            for key, row in clean(get_raw_rows(feed), feed, rules).items():
                if feed is SESSIONS and key not in self.tables[HITS]:
                    outcomes[feed]["orphans"] += 1
                elif key in table and row[feed.flag] <= table[key][feed.flag]:
                    outcomes[feed]["ignored"] += 1
                else:
                    outcomes[feed]["promoted" if key in table else "inserted"] += 1
                    table[key] = row
        return outcomes

    def hits_with_sessions(self):
        null_session = dict.fromkeys(SESSIONS.clean.names)
        return [
            self.tables[SESSIONS].get(key, null_session) | row
            for key, row in self.tables[HITS].items()
        ]


def read_ordered_rows(data_dir, table_name):
    return sorted(datasets.read(data_dir, table_name), key=lambda row: row["row_no"])


def filter_by_delivery(rows, delivery_date):
    return [row for row in rows if row["delivery_date"] == delivery_date]


def expected_ledger(data_dir):
    """Return the expected ledger after merging a dataset's increments in delivery order."""
    store, entries = Store(data_dir), []
    increments = {
        feed: read_ordered_rows(data_dir, f"{feed.name}_new") for feed in FEEDS
    }
    for delivery_date in sorted(
        {row["delivery_date"] for rows in increments.values() for row in rows}
    ):
        batch = {
            feed: filter_by_delivery(rows, delivery_date)
            for feed, rows in increments.items()
        }
        for feed, outcomes in store.merge(batch.get).items():
            table_rows = store.tables[feed].values()
            entries.append(
                {
                    name: outcomes[name]
                    for name in ("orphans", "inserted", "promoted", "ignored")
                }
                | {"delivery_date": delivery_date, "feed": feed.name}
                | {"raw_rows": len(batch[feed]), "cleaned_rows": outcomes.total()}
                | {
                    "table_rows": len(table_rows),
                    "flagged_rows": sum(row[feed.flag] for row in table_rows),
                }
            )
    return entries


def store_after_each_delivery(data_dir):
    """Return the store after merging a dataset's drop files in delivery order."""
    store = Store(data_dir)
    files = datasets.read(data_dir, "drop_files")
    for delivery_date in sorted({file["delivery_date"] for file in files}):
        store.merge(
            {
                feed: accepted_records(filter_by_delivery(files, delivery_date), feed)
                for feed in FEEDS
            }.get
        )
    return store


def lateness(data_dir):
    """Count a dataset's valid records and sessions by feed, delivery date and event date."""
    groups = defaultdict(list)
    for feed in FEEDS:
        for file in datasets.read(data_dir, "drop_files"):
            for record in accepted_records([file], feed):
                groups[feed.name, file["delivery_date"], day(record[feed.date])].append(
                    record["session_id"]
                )
    return [
        {
            "feed": feed_name,
            "delivery_date": delivery_date,
            "event_date": event_date,
            "days_late": event_date and (delivery_date - event_date).days,
        }
        | {"records": len(session_ids), "sessions": len(set(session_ids) - {None})}
        for (feed_name, delivery_date, event_date), session_ids in groups.items()
    ]
