"""A dataset directory containing the input tables for the built-in plans, each stored as `<name>.parquet`.

* `hits_raw`, `sessions_raw`: raw historical data, with the input order in `row_no`.
* `hits_new`, `sessions_new`: raw incremental data, with `row_no` and `delivery_date`.
* `stored_hits`, `stored_sessions`: cleaned tables produced by previous loads.
* `csv_files`, `drop_files`: archives of the CSV directory and the JSON inbox.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from clickmill.feeds import DELIVERY_DATE, FEEDS, ROW_NO, Feed, Tables
from clickmill.sources import archive, files

# Approximate micro-batch size when a stream processes a backlog.
BYTES_PER_MICRO_BATCH = 256 * 1024**3

_ROW_NO = StructField(ROW_NO, LongType())
_DELIVERY = StructField(DELIVERY_DATE, DateType())
_FILE_PATH = StructField("file_path", StringType())
_BODY = StructField("body", StringType())


@dataclass(frozen=True)
class Dataset:
    """Reads the tables with explicit schemas to avoid triggering schema inference jobs."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return a table's path, which may be a single Parquet file or a directory."""
        return f"{self.path}/{name}.parquet"

    def _read(self, name: str, *fields: StructField) -> DataFrame:
        return self.spark.read.schema(StructType(list(fields))).parquet(
            self.location(name)
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw historical data."""
        return self._read(f"{feed.name}_raw", _ROW_NO, *feed.raw)

    def new(self, feed: Feed) -> DataFrame:
        """Read a feed's raw incremental data."""
        return self._read(f"{feed.name}_new", _ROW_NO, _DELIVERY, *feed.raw)

    def stored(self, feed: Feed) -> DataFrame:
        """Read a feed's cleaned table."""
        return self._read(f"stored_{feed.name}", *feed.clean)

    def history(self) -> Tables:
        """Read the raw historical data for both feeds."""
        return Tables(*map(self.raw, FEEDS))

    def increments(self) -> Tables:
        """Read the raw incremental data for both feeds."""
        return Tables(*map(self.new, FEEDS))

    def store(self) -> Tables:
        """Read both cleaned tables."""
        return Tables(*map(self.stored, FEEDS))

    def store_locations(self) -> list[str]:
        """Return the paths of both cleaned tables."""
        return [self.location(f"stored_{feed.name}") for feed in FEEDS]

    def visits(self) -> DataFrame:
        """Return stored hits joined to their sessions."""
        return self.store().joined()

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's incremental data, including both existing and newly added files."""
        name = f"{feed.name}_new"
        # The file source requires a directory or a glob, so use a glob for single-file tables.
        source = self.location(
            name if files.is_folder(self.spark, self.location(name)) else f"{{{name}}}"
        )
        reader = self.spark.readStream.schema(
            StructType([_ROW_NO, _DELIVERY, *feed.raw])
        )
        return reader.options(
            maxBytesPerTrigger=BYTES_PER_MICRO_BATCH, **files.NO_FILE_IS_TOO_OLD
        ).parquet(source)

    def streams(self) -> Tables:
        """Stream the incremental data for both feeds."""
        return Tables(*map(self.stream, FEEDS))

    def drop_files(self) -> DataFrame:
        """Read the JSON inbox archive, one row per file."""
        return self._read("drop_files", _FILE_PATH, _DELIVERY, _BODY)

    def restore_drops(self, parent: str, prefix: str = "") -> str:
        """Restore the drop files whose paths start with `prefix` to `<parent>/inbox`, partitioned by delivery date."""
        path = F.concat(
            F.lit(f"{DELIVERY_DATE}="),
            F.col(DELIVERY_DATE).cast("string"),
            F.lit("/"),
            "file_path",
        )
        matching_df = self.drop_files().where(F.col("file_path").startswith(prefix))
        return archive.restore(
            matching_df.withColumn("file_path", path), f"{parent}/inbox"
        )

    def restore_csv(self, parent: str, prefix: str = "") -> str:
        """Restore the CSV files whose paths start with `prefix` to `<parent>/csv`."""
        matching_df = self._read("csv_files", _FILE_PATH, _BODY).where(
            F.col("file_path").startswith(prefix)
        )
        return archive.restore(matching_df, f"{parent}/csv")
