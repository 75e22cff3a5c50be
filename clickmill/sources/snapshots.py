"""Read Parquet snapshots of a raw feed for the historical load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from clickmill.feeds import ROW_NO, Feed
from clickmill.functions.parsing import missing_to_null


def read_raw_snapshot(
    spark: SparkSession, path: str, feed: Feed, date_format: str | None = None
) -> DataFrame:
    """Read a snapshot with the feed's raw schema and its input order as `row_no`.

    Cleaning keeps the first row per session, but DataFrames have no inherent order. A snapshot
    without a `row_no` column is therefore ordered by file path, then by row index. Dates stored
    as timestamps, or as strings in `date_format`, are normalized to yyyy-MM-dd.
    """
    df = spark.read.parquet(path)
    sort_key = (
        F.col(ROW_NO)
        if ROW_NO in df.columns
        else F.struct("_metadata.file_path", "_metadata.row_index")
    )
    columns = {
        field.name: missing_to_null(df.schema[field.name]).try_cast(field.dataType)
        for field in feed.raw
    }
    if isinstance(df.schema[feed.date].dataType, TimestampType | TimestampNTZType):
        columns[feed.date] = F.to_date(feed.date).cast("string")
    elif date_format:
        raw_date = columns[feed.date]
        columns[feed.date] = F.coalesce(
            F.try_to_date(raw_date, date_format).cast("string"), raw_date
        )
    return df.select(sort_key, *columns.values()).toDF(ROW_NO, *columns)
