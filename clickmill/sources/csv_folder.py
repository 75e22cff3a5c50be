"""Read CSV directories. Files with the same stem (the name up to the first dot) are unioned by column name.

Spark's CSV reader applies one header to all files, cannot distinguish a quoted CR from a line ending, and reads each
multiline file in a single task. This module instead divides files into splits that tasks parse with Arrow. A first pass
collects each split's column stats and records with extra fields, so a table can be written once with its final types.
"""

import functools
import io
import itertools
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.parsing import parse_bigint
from clickmill.runtime import materialize
from clickmill.sources import csv_records, files, listing

SPLIT_BYTES_SETTING = "spark.clickmill.csv.pieceBytes"
_DEFAULT_SPLIT_BYTES = 16 * 1024 * 1024

# Any integer with at most this many characters fits in 64 bits.
_MAX_SAFE_LONG_DIGITS = 18
_SPLIT_STATS_SCHEMA = "file_path string, position long, name string, records long, digits boolean, texts array<string>"
_SPLIT_STATS_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "position": pa.int64(),
        "name": pa.string(),
        "records": pa.int64(),
        "digits": pa.bool_(),
        "texts": pa.list_(pa.string()),
    }
)

FileOpener = Callable[[str], BinaryIO]


class CsvFolder:
    """Reader for the `<prefix>*.csv` files directly in a directory. Fields equal to a null marker are read as null."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str = "",
        null_markers: Sequence[str] = (),
    ):
        path = F.col("path")
        files_df = materialize(
            listing.list_files(spark, folder).where(
                path.startswith(prefix) & path.endswith(".csv")
            )
        )
        n_files, n_bytes, max_file_bytes = (
            value or 0
            for value in files_df.agg(
                F.count("*"), F.sum("size"), F.max("size")
            ).first()
        )
        self._open = functools.partial(_open, *files.resolve_arrow_path(spark, folder))
        self._null_markers = list(null_markers)
        self._tasks = listing.choose_task_count(spark, n_files, n_bytes)

        split_bytes = int(
            spark.conf.get(SPLIT_BYTES_SETTING, str(_DEFAULT_SPLIT_BYTES))
        )
        offsets_df = files_df.selectExpr(
            "path AS file_path",
            "size",
            f"explode(sequence(0, greatest(size - 1, 0), {split_bytes})) AS start",
        )
        self._pieces = offsets_df.selectExpr(
            "file_path",
            "start",
            f"least(start + {split_bytes}, size) AS end",
            "false AS quoted",
        )
        if max_file_bytes > split_bytes:
            self._pieces = materialize(
                _with_quote_states(self._pieces.repartition(self._tasks), self._open)
            )

    def columns(self) -> dict[str, dict[str, bool]]:
        """Return `{stem: {column: is_bigint}}`. A column is bigint if it has records and all are 64-bit integers."""
        is_bigint = F.col("digits") & F.forall(
            "texts", lambda text: parse_bigint(text).isNotNull()
        )
        counts_df = self._notes.groupBy(
            F.substring_index("file_path", ".", 1).alias("stem"), "name"
        ).agg(
            F.min("position").alias("position"),
            F.sum(F.when(F.isnull("name") | is_bigint, F.col("records"))),
        )
        tables, total_records = {}, 0
        for stem, name, _, count in sorted(
            counts_df.collect(), key=lambda row: (row.stem, row.position, row.name)
        ):
            if name is None:
                total_records = count
            else:
                tables.setdefault(stem, {})[name] = 0 < total_records == count
        return tables

    def surplus(self) -> DataFrame:
        """Return the `file_path` and raw text of each `record` that has more fields than its header."""
        return self._notes.where("name IS NULL").select(
            "file_path", F.explode("texts").alias("record")
        )

    def records(self, stem: str, columns: Sequence[str]) -> DataFrame:
        """Return a table's records as `file_path`, `position` (increasing within a file) and strings `c0`, `c1`, ...

        Records with extra fields are excluded. Empty and missing fields are null, and whitespace is preserved.
        """
        value_columns = [f"c{index}" for index in range(len(columns))]
        read_splits = functools.partial(_read_splits, self._open, self._null_markers)

        def project_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split, table, _ in read_splits(batches):
                nulls = pa.nulls(len(table), pa.string())
                metadata = [
                    pa.repeat(split["file_path"], len(table)),
                    split["start"] + np.arange(len(table)),
                ]
                values = [
                    table[name] if name in table.column_names else nulls
                    for name in columns
                ]
                yield from pa.table(
                    metadata + values, ["file_path", "position", *value_columns]
                ).to_batches()

        splits_df = self._pieces.where(
            F.col("file_path").startswith(f"{stem}.")
        ).repartition(self._tasks)
        return splits_df.mapInArrow(
            project_columns,
            ", ".join(
                [
                    "file_path string, position long",
                    *(f"{c} string" for c in value_columns),
                ]
            ),
        )

    @functools.cached_property
    def _notes(self) -> DataFrame:
        """Split stats: a row per column with its min/max long integers, and a null-name row for overlong records."""
        read_splits = functools.partial(_read_splits, self._open, self._null_markers)
        splits_df = self._pieces.repartition(self._tasks)
        return materialize(
            splits_df.mapInArrow(
                lambda batches: itertools.starmap(
                    _compute_split_stats, read_splits(batches)
                ),
                _SPLIT_STATS_SCHEMA,
            )
        )


def _open(system: arrow_fs.FileSystem, root: str, name: str) -> BinaryIO:
    return io.BufferedReader(system.open_input_file(f"{root}/{name}"), 1 << 16)


def _with_quote_states(splits_df: DataFrame, open_file: FileOpener) -> DataFrame:
    """Flag splits that start inside a quoted field by scanning from both states, then propagating state in order."""

    @F.arrow_udf("array<boolean>")
    def scan_end_states(names: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        def scan_split(name: str, start: int, end: int) -> list[bool]:
            with open_file(name) as file:
                return csv_records.scan_quote_states(file, start, end)

        return pa.array(
            map(scan_split, names.to_pylist(), starts.to_pylist(), ends.to_pylist())
        )

    def propagate_quote_state(splits: pa.Table) -> pa.Table:
        splits = splits.sort_by("start")
        states = itertools.accumulate(
            splits["outcomes"].to_pylist()[:-1],
            lambda state, end_states: end_states[state],
            initial=False,
        )
        return splits.drop_columns(["quoted", "outcomes"]).append_column(
            "quoted", pa.array(states)
        )

    scanned_df = splits_df.withColumn(
        "outcomes", scan_end_states("file_path", "start", "end")
    )
    return scanned_df.groupBy("file_path").applyInArrow(
        propagate_quote_state, splits_df.schema.toNullable()
    )


def _read_splits(
    open_file: FileOpener, null_markers: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, pa.Table, list[str]]]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["file_path"]) as file:
            table, overlong_records = csv_records.read_records(
                file, split["start"], split["end"], split["quoted"]
            )
        if null_markers:
            values = [
                pc.if_else(pc.is_in(column, pa.array(null_markers)), None, column)
                for column in table.columns
            ]
            table = pa.table(values, table.column_names)
        yield split, table, overlong_records


def _compute_split_stats(
    piece: dict, table: pa.Table, surplus: list[str]
) -> pa.RecordBatch:
    stats = [{"position": -1, "texts": surplus}]
    for position, (name, values) in enumerate(zip(table.column_names, table.columns)):
        # Check a few rows first to short-circuit on most non-integer columns.
        is_integer = (
            not values.null_count and _all_digits(values[:8]) and _all_digits(values)
        )
        long_values = (
            values.filter(
                pc.greater(pc.binary_length(values), _MAX_SAFE_LONG_DIGITS)
            ).to_pylist()
            if is_integer
            else []
        )
        min_max = (
            [min(long_values, key=Decimal), max(long_values, key=Decimal)]
            if long_values
            else []
        )
        stats.append(
            {"position": position, "name": name, "digits": is_integer, "texts": min_max}
        )
    metadata = {"file_path": piece["file_path"], "records": len(table)}
    return pa.RecordBatch.from_pylist(
        [metadata | row for row in stats], _SPLIT_STATS_ARROW_SCHEMA
    )


def _all_digits(values: pa.ChunkedArray) -> bool:
    return pc.all(
        pc.match_substring_regex(values, r"\A[+-]?[0-9]+\z"), min_count=0
    ).as_py()
