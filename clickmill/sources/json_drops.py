"""Read JSON drop files of the form `{"<date>": [record, ...], ...}`, which deliver new hits and sessions.

A drop file is valid or malformed as a whole, so each task processes one file at a time and parallelism
comes from the number of files. Each file is parsed once, in the JVM. Records are parsed as maps, because
only a map distinguishes a missing key from a null value.

Files are stored either in the inbox root or in `delivery_date=yyyy-MM-dd` partition directories. Files
in the root use their modification date as the delivery date. Listing is separate from reading, so a job
can skip previously seen files without opening them.
"""

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.feeds import DELIVERY_DATE, FEEDS, Feed
from clickmill.functions.parsing import parse_as
from clickmill.sources import files, listing

DIGEST = "file_digest"
RECORD_ORDER = ("file_path", "record_no")
# Columns that identify a drop file without reading its contents.
FILE_IDENTITY = (
    StructType()
    .add("file_path", "string")
    .add(DELIVERY_DATE, "date")
    .add("size", "long")
)

_DELIVERY_FOLDER_PATTERN = rf"{DELIVERY_DATE}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Spark reformats floats, NaN and Infinity when reading them as strings. Match the next such value outside any
# string literal, so that it can be quoted to preserve its original text.
_FLOAT_LITERAL_PATTERN = r"NaN|-?Infinity|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)"
_NEXT_FLOAT_LITERAL_PATTERN = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+(?:{_FLOAT_LITERAL_PATTERN})))*+:\s*+)({_FLOAT_LITERAL_PATTERN})'


class BrokenDropError(ValueError):
    """Raised when a drop file is not a JSON object whose values are lists of records."""


def _name_pattern(*feeds: Feed) -> str:
    stems = "|".join(re.escape(feed.file_stem) for feed in feeds)
    return rf"(?:{stems})_new[^/]*\.json\z"


def feed_from_path(path: Column) -> Column:
    """Return the feed name for a relative file path, or null if no feed matches."""
    return F.coalesce(
        *(F.when(path.rlike(rf"\A{_name_pattern(feed)}"), feed.name) for feed in FEEDS)
    )


def _filter_drop_files(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Filter an inbox listing by `path` to the given feeds' drop files and derive their delivery dates."""
    prefix_pattern = rf"\A(?:{_DELIVERY_FOLDER_PATTERN}/)?"
    return files_df.where(
        F.col("path").rlike(prefix_pattern + _name_pattern(*feeds))
    ).select(
        F.substring_index("path", "/", -1).alias("file_path"),
        F.coalesce(
            F.regexp_extract("path", prefix_pattern, 1).try_cast("date"),
            F.to_date("modified"),
        ).alias(DELIVERY_DATE),
        "size",
        "path",
    )


def list_drops(
    spark: SparkSession, inbox: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """List the feeds' drop files with their `FILE_IDENTITY` columns and inbox-relative `path`."""
    return _filter_drop_files(
        listing.list_files(spark, inbox, _DELIVERY_FOLDER_PATTERN), feeds
    )


def stream_drops(spark: SparkSession, inbox: str, **options: str | int) -> DataFrame:
    """Stream the listing of an inbox's non-empty drop files. `options` are passed to Spark's file source."""
    reader = spark.readStream.options(**files.NO_FILE_IS_TOO_OLD | options)
    files_df = reader.load(
        inbox,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter="*.json",
        recursiveFileLookup=True,
    )
    entries_df = files_df.select(
        files.relative_file_path(spark, inbox), "length", "modificationTime"
    )
    return _filter_drop_files(entries_df.toDF("path", "size", "modified"), FEEDS)


def read_bodies(files_df: DataFrame, inbox: str) -> DataFrame:
    """Read the drop files in a materialized listing, returning `file_path`, `delivery_date` and `body`."""
    spark = files_df.sparkSession
    fs, root = files.resolve_arrow_path(spark, inbox)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with fs.open_input_file(f"{root}/{path}") as file:
                    yield batch.slice(index, 1).drop_columns("path").append_column(
                        "body", pa.array([file.read()])
                    )

    n_tasks = listing.choose_task_count(
        spark, *files_df.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    )
    repartitioned_df = files_df.select("file_path", DELIVERY_DATE, "path").repartition(
        n_tasks
    )
    return repartitioned_df.mapInArrow(
        read_files, f"file_path string, {DELIVERY_DATE} date, body binary"
    ).withColumn("body", F.expr("string(body)"))


def parse_files(files_df: DataFrame) -> DataFrame:
    """Add `feed` and `lists` columns. `lists` holds the record lists in file order, or null for a malformed file."""
    # The parser stops after the first JSON value, so wrap the body in an array followed by a sentinel. The body is one
    # complete value only if the sentinel is the second element. Its key is random, so no body can collide with it.
    sentinel_key = f"k{uuid.uuid4().hex}"
    body = F.regexp_replace("body", _NEXT_FLOAT_LITERAL_PATTERN, '$1"$2"')
    envelope = F.from_json(
        F.when(
            F.isnotnull("feed"),
            F.concat(
                F.lit(f'{{"{sentinel_key}":['),
                body,
                F.lit(f',{{"{sentinel_key}":[]}}]}}'),
            ),
        ),
        f"{sentinel_key} array<map<string, array<map<string, string>>>>, unparsed string",
        {"columnNameOfCorruptRecord": "unparsed", "allowSingleQuotes": "false"},
    )
    values = F.col(f"_envelope.{sentinel_key}")
    record_lists = F.map_values(F.get(values, 0))
    has_only_records = F.forall(
        record_lists,
        lambda records: records.isNotNull() & F.forall(records, F.isnotnull),
    )
    is_valid = (
        F.map_contains_key(F.get(values, 1), sentinel_key)
        & F.isnull("_envelope.unparsed")
        & has_only_records
    )
    return (
        files_df.withColumn("feed", feed_from_path(F.col("file_path")))
        .withColumn("_envelope", envelope)
        .withColumn("lists", F.when(is_valid, record_lists))
        .drop("_envelope")
    )


def deduplicate_keys(record: Column) -> Column:
    """Deduplicate a record's keys, keeping the last value for each."""
    keys = F.reverse(F.map_keys(record))
    values = F.reverse(F.map_values(record))
    distinct_keys = F.array_distinct(keys)
    last_values = F.transform(
        distinct_keys,
        lambda key: F.element_at(values, F.array_position(keys, key).cast("int")),
    )
    return F.when(
        F.size(distinct_keys) < F.size(record),
        F.map_from_arrays(distinct_keys, last_values),
    ).otherwise(record)


def required_keys() -> Column:
    """Return the required record keys for the row's `feed`."""
    return F.coalesce(
        *(F.when(F.col("feed") == feed.name, F.lit(feed.raw.names)) for feed in FEEDS)
    )


def is_accepted(record: Column) -> Column:
    """Return whether a record has all required keys. Null values and extra keys are allowed."""
    return F.size(F.array_except(required_keys(), F.map_keys(record))) == 0


def field_text(record: Column, key: Column) -> Column:
    """Return a record's field as a string, or null if it is missing, null or NaN."""
    value = F.try_element_at(record, key)
    return F.when(value != "NaN", value)


def _file_digest() -> Column:
    """Hash a file's name and contents. A copy redelivered under a new name counts as a different file."""
    return F.xxhash64("file_path", "body").alias(DIGEST)


def truncate_at_empty_list(record_lists: Column) -> Column:
    """Return a file's record lists up to and including the first empty one."""
    first_empty = F.array_position(F.transform(record_lists, F.size), 0).cast("int")
    return F.when(first_empty > 0, F.slice(record_lists, 1, first_empty)).otherwise(
        record_lists
    )


def unpack(files_df: DataFrame, stop_at_empty: bool = False) -> DataFrame:
    """Return one row per accepted record or malformed file, to be split by `accepted_records` and `broken_files`.

    With `stop_at_empty`, each file is truncated at its first date with no records. Materialize the result
    so that downstream operations do not read and parse the files again.
    """
    record_lists = (
        truncate_at_empty_list(F.col("lists")) if stop_at_empty else F.col("lists")
    )
    metadata_columns = ["file_path", DELIVERY_DATE, "feed"]
    df = parse_files(files_df).select(
        *metadata_columns,
        _file_digest(),
        F.when(F.isnull("lists"), F.col("body")).alias("body"),
        F.flatten(record_lists).alias("records"),
    )
    df = df.select(
        *metadata_columns,
        DIGEST,
        "body",
        F.posexplode_outer("records").alias("position", "record"),
    )
    # The explode below stops the optimizer from re-evaluating the key deduplication for every field.
    field_values = F.transform(
        required_keys(), lambda key: field_text(F.col("record"), key)
    )
    return (
        df.where(F.isnotnull("body") | is_accepted(F.col("record")))
        .withColumn("record", F.explode(F.array(deduplicate_keys(F.col("record")))))
        .withColumn("texts", field_values)
        .select(
            *metadata_columns,
            DIGEST,
            "body",
            F.expr("position + 1 AS record_no"),
            *map(_typed_record, FEEDS),
        )
    )


def _typed_record(feed: Feed) -> Column:
    """Parse `texts` into a struct with the feed's raw schema. Rows from the other feed yield null."""
    values = [
        parse_as(F.expr(f"get(texts, {index})"), field.dataType)
        for index, field in enumerate(feed.raw)
    ]
    return F.when(F.col("feed") == feed.name, F.struct(*values).cast(feed.raw)).alias(
        feed.name
    )


def accepted_records(unpacked_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's records with their raw columns, input position, delivery date and file digest."""
    records_df = unpacked_df.where(
        (F.col("feed") == feed.name) & F.isnotnull("record_no")
    )
    return records_df.select(*RECORD_ORDER, f"{feed.name}.*", DELIVERY_DATE, DIGEST)


def broken_files(unpacked_df: DataFrame) -> DataFrame:
    """Return the malformed files with their full contents."""
    return unpacked_df.where(F.isnotnull("body")).select(
        "file_path", DELIVERY_DATE, "feed", DIGEST, "body"
    )


def as_broken(files_df: DataFrame) -> DataFrame:
    """Project files already known to be malformed to the `broken_files` schema, without parsing them."""
    return files_df.select(
        "file_path",
        DELIVERY_DATE,
        feed_from_path(F.col("file_path")).alias("feed"),
        _file_digest(),
        "body",
    )
