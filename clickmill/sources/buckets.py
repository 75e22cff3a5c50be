"""Parquet directories bucketed by session ID, so that joins on that key avoid a shuffle.

Spark only supports bucketing through its catalog, so a directory is temporarily registered as an
external table while it is written or opened. The bucket count is encoded in the directory name,
which keeps the warehouse a plain directory that needs no metastore.
"""

import contextlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.feeds import SESSION_KEY
from clickmill.runtime import input_bytes
from clickmill.sources import files

BUCKET_BYTES_SETTING = "spark.clickmill.bucketBytes"
_DEFAULT_BUCKET_BYTES = 512 * 1024 * 1024

# Tables below the minimum are cheap to shuffle. The maximum stays under Spark's bucket limit.
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 65_536


def choose_bucket_count(*dfs: DataFrame) -> int | None:
    """Return a shared bucket count for joined tables, based on the largest input, or None if all are too small."""
    bytes_per_bucket = int(
        dfs[0].sparkSession.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
    )
    bucket_count = max(input_bytes(df) or 0 for df in dfs) // bytes_per_bucket
    return min(bucket_count, _MOST_BUCKETS) if bucket_count >= _FEWEST_BUCKETS else None


def bucket_suffix(bucket_count: int | None) -> str:
    """Return the directory name suffix from which `read` parses the bucket count."""
    return f"-{bucket_count}-buckets" if bucket_count else ""


def write(df: DataFrame, folder: str, bucket_count: int | None) -> None:
    """Write a new directory with one sorted file per bucket, or unbucketed Parquet if no bucket count is given."""
    if not bucket_count:
        df.write.parquet(folder)
        return
    writer = (
        df.repartition(bucket_count, SESSION_KEY)
        .write.bucketBy(bucket_count, SESSION_KEY)
        .sortBy(SESSION_KEY)
    )
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(df.sparkSession, folder)
        )


def read(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, as a bucketed table if its name contains a bucket count."""
    bucket_match = re.search(r"-([0-9]+)-buckets[^/]*\Z", folder)
    if not bucket_match:
        return spark.read.schema(schema).parquet(folder)
    bucket_spec = f"CLUSTERED BY ({SESSION_KEY}) SORTED BY ({SESSION_KEY}) INTO {bucket_match[1]} BUCKETS"
    with _temp_catalog_table(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :folder"
        spark.sql(statement, {"folder": files.qualify_path(spark, folder)})
        return spark.table(table_name)


@contextlib.contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"clickmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
