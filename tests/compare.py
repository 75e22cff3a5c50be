"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, Row

from tests.datasets import SCHEMAS


def collect_dicts(result) -> list[dict]:
    rows = result.collect() if isinstance(result, DataFrame) else result
    return [row.asDict() if isinstance(row, Row) else row for row in rows]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.select(*(columns or "*")).collect()),
        key=lambda row: list(map(_sort_key, row)),
    )


def _sort_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same columns and rows, in any order. Floats are compared within `tolerance`."""
    actual, expected = collect_dicts(actual), collect_dicts(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: [_sort_key(row[name]) for name in columns])
            for rows in (actual, expected)
        ),
        strict=True,
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = SCHEMAS
) -> list[dict]:
    """Run a DuckDB statement with the dataset's tables as views."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row, strict=True)) for row in cursor.fetchall()]
