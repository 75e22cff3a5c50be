"""Read CSV records from a byte range of a file. Used by `csv_folder` tasks.

Fields are comma-separated, and quoted fields may contain doubled quotes and line breaks. Records end with LF or
CRLF, and blank lines are skipped. Fields are parsed by Arrow's CSV reader.
"""

import csv
import re
import uuid
from codecs import BOM_UTF8
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

# Matches text in which every quoted field is closed. A quote inside an unquoted field is a literal character.
_BALANCED_QUOTES_PATTERN = re.compile(
    rb'(?:[^"]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+'
)
# The parsers treat a lone CR as a record terminator, so replace it with a random placeholder while parsing.
_LONE_CR = re.compile(r"\r(?!\n)")
_STAND_IN = uuid.uuid4().hex


def scan_quote_states(file: BinaryIO, start: int, end: int) -> list[bool]:
    """Return whether the lines starting in a byte range end inside quotes, for an unquoted and a quoted start."""
    _seek_line(file, start)
    lines = _read_lines_before(file, end)
    return [_ends_quoted(lines, False), _ends_quoted(lines, True)]


def read_records(
    file: BinaryIO, start: int, end: int, starts_quoted: bool
) -> tuple[pa.Table, list[str]]:
    """Return the records starting in a byte range, with header column names, and the text of those with extra fields.

    `starts_quoted` indicates that the range's first line continues a quoted field. Empty and missing fields are null.
    """
    header = _read_header(file)
    if start > file.tell():
        _seek_line(file, start)
        _read_rest_of_record(file, starts_quoted)
    text = _read_complete_records(file, _read_lines_before(file, end))
    table, overlong_records = _parse(text, len(header) or 1)
    columns = {name: table.column(header.index(name)) for name in header}
    if _STAND_IN in text:
        columns = {
            name: pc.replace_substring(values, _STAND_IN, "\r")
            for name, values in columns.items()
        }
    return pa.table(columns), [
        record.replace(_STAND_IN, "\r") for record in overlong_records
    ]


def _ends_quoted(lines: bytes, starts_quoted: bool) -> bool:
    return (
        not _BALANCED_QUOTES_PATTERN.fullmatch(b'"' * starts_quoted + lines)
        if b'"' in lines
        else starts_quoted
    )


def _seek_line(file: BinaryIO, start: int) -> None:
    """Seek to the first line that begins at or after `start`."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    elif file.read(len(BOM_UTF8)) != BOM_UTF8:
        file.seek(0)


def _read_lines_before(file: BinaryIO, end: int) -> bytes:
    lines = file.read(max(end - file.tell(), 0))
    return lines + file.readline() if lines and not lines.endswith(b"\n") else lines


def _read_rest_of_record(file: BinaryIO, in_quotes: bool) -> bytes:
    lines = []
    while in_quotes and (line := file.readline()):
        lines.append(line)
        in_quotes = _ends_quoted(line, True)
    return b"".join(lines)


def _read_complete_records(file: BinaryIO, lines: bytes) -> str:
    """Extend `lines` to the end of their last record and decode them for parsing."""
    return _LONE_CR.sub(
        _STAND_IN,
        (lines + _read_rest_of_record(file, _ends_quoted(lines, False))).decode(
            errors="replace"
        ),
    )


def _read_header(file: BinaryIO) -> list[str]:
    _seek_line(file, 0)
    line = next(
        (line for line in iter(file.readline, b"") if line not in (b"\n", b"\r\n")), b""
    )
    return [
        name.replace(_STAND_IN, "\r")
        for name in next(csv.reader([_read_complete_records(file, line)]))
    ]


def _parse(text: str, n_columns: int) -> tuple[pa.Table, list[str]]:
    """Parse CSV text. Arrow needs an exact field count, so short records are padded, reparsed and restored in order."""
    names = list(map(str, range(n_columns)))
    invalid_records = []

    def collect_invalid_record(record: arrow_csv.InvalidRow) -> str:
        invalid_records.append(record)
        return "skip"

    # Prepend a blank line so Arrow does not treat the first record's first character as a byte order mark.
    data = f"\n{text}".encode()
    table = arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            column_names=names, use_threads=False, block_size=len(data) + 1
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_invalid_record
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    if short_records := [
        record for record in invalid_records if record.actual_columns < n_columns
    ]:
        lines = [
            record.text + '"' * _ends_quoted(record.text.encode(), False)
            for record in short_records
        ]
        padded, _ = _parse(
            "\n".join(
                line + "," * (n_columns - r.actual_columns)
                for line, r in zip(lines, short_records)
            ),
            n_columns,
        )
        valid_row_numbers = np.setdiff1d(
            np.arange(1, len(table) + len(invalid_records) + 1),
            [record.number for record in invalid_records],
        )
        sort_indices = np.argsort(
            np.append(valid_row_numbers, [record.number for record in short_records]),
            kind="stable",
        )
        table = pa.concat_tables([table, padded]).take(sort_indices)
    return table, [
        record.text for record in invalid_records if record.actual_columns > n_columns
    ]
