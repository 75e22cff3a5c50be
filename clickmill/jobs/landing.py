"""Ingest historical CSV files as raw tables with arbitrary schemas or as typed feed snapshots."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.feeds import ROW_NO, Feed
from clickmill.functions.flags import as_flag
from clickmill.functions.parsing import parse_as, parse_day
from clickmill.operators.profile import profile_columns
from clickmill.operators.reshape import literal_frame, union_all
from clickmill.runtime import run_concurrently
from clickmill.sources.csv_folder import CsvFolder
from clickmill.sources.warehouse import Warehouse, raw_table_name

_SUMMARY_SCHEMA = (
    "table_name string, column_name string, data_type string, "
    "row_count bigint, null_count bigint, distinct_count bigint"
)


def land_csv_folder(
    warehouse: Warehouse,
    folder: str,
    null_markers: Sequence[str] = (),
    infer_types: bool = True,
) -> dict[str, DataFrame]:
    """Overwrite one raw table per file stem with the folder's CSV files and return the tables by name.

    With `infer_types`, a column is `bigint` if its values are integers across the entire table. All other columns
    are strings. Only empty fields are read as null, unless `null_markers` lists additional values such as "NA".
    Records with more fields than their header are written to the quarantine table `surplus_csv_records`.
    """
    source = CsvFolder(warehouse.spark, folder, null_markers=null_markers)
    schemas = {
        stem: cols if infer_types else dict.fromkeys(cols, False)
        for stem, cols in source.columns().items()
    }
    if not schemas:
        return {}
    *raw_dfs, _ = run_concurrently(
        warehouse.spark,
        *(
            partial(_overwrite_raw_table, warehouse, source, stem, columns)
            for stem, columns in schemas.items()
        ),
        lambda: warehouse.quarantine("surplus_csv_records").replace(source.surplus()),
    )
    return dict(zip(map(raw_table_name, schemas), raw_dfs, strict=True))


def profile_landed_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the data type, row count, null count and distinct non-null count of each landed column."""
    summaries = [literal_frame(spark, _SUMMARY_SCHEMA)]
    for name, df in tables.items():
        headers = F.lit([field.metadata["header"] for field in df.schema])
        summary = profile_columns(df).select(
            F.lit(name).alias("table_name"),
            F.element_at(headers, F.col("position")).alias("column_name"),
            "data_type",
            "row_count",
            "null_count",
            (F.col("distinct_count") - as_flag(F.col("null_count") > 0)).alias(
                "distinct_count"
            ),
        )
        summaries.append(summary)
    return union_all(summaries)


def read_csv_feed(
    warehouse: Warehouse, folder: str, feed: Feed, null_markers: Sequence[str] = ()
) -> DataFrame:
    """Read a feed's CSV files with its raw schema, adding a `row_no` that orders records by file name and line.

    Unparseable numbers become null, and their records are left for the cleaning step to handle. Records with
    more fields than their header are written to the quarantine table `surplus_csv_<feed>`.
    """
    source = CsvFolder(warehouse.spark, folder, f"{feed.file_stem}.", null_markers)
    warehouse.quarantine(f"surplus_csv_{feed.name}").replace(source.surplus())
    typed_columns = [
        parse_as(F.col(f"c{index}"), field.dataType)
        for index, field in enumerate(feed.raw)
    ]
    records = source.records(feed.file_stem, feed.raw.names)
    return records.select(F.struct("file_path", "position"), *typed_columns).toDF(
        ROW_NO, *feed.raw.names
    )


def snapshot_csv_feed(warehouse: Warehouse, folder: str, feed: Feed) -> DataFrame:
    """Write a feed's CSV records, with their file path and a parsed date, to the snapshot `typed_<feed>`."""
    df = read_csv_feed(warehouse, folder, feed).select(
        f"{ROW_NO}.file_path", *feed.raw.names
    )
    return warehouse.snapshot(f"typed_{feed.name}").replace(
        df.withColumn(feed.date, parse_day(F.col(feed.date)))
    )


def _overwrite_raw_table(
    warehouse: Warehouse, source: CsvFolder, stem: str, columns: Mapping[str, bool]
) -> DataFrame:
    """Overwrite a raw table. `columns` maps each header to whether it is an integer column."""
    names = _sanitize_column_names(list(columns))
    typed_columns = [
        F.col(f"c{index}")
        .cast("bigint" if is_integer else "string")
        .alias(names[index], metadata={"header": header})
        for index, (header, is_integer) in enumerate(columns.items())
    ]
    return warehouse.raw(stem).replace(
        source.records(stem, list(columns)).select(typed_columns)
    )


def _sanitize_column_names(headers: Sequence[str]) -> list[str]:
    """Append underscores to empty or duplicate names, ignoring case: Spark rejects names that differ only in case."""
    used_names, names = {""}, []
    for header in headers:
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names
