"""Pre-load audits of JSON drops. The input has one row per file, with `file_path`, `delivery_date` and `body`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.feeds import DELIVERY_DATE
from clickmill.operators.joins import lookup_join
from clickmill.operators.reshape import union_all
from clickmill.runtime import materialize
from clickmill.sources import json_drops


def audit_files(drop_files: DataFrame) -> DataFrame:
    """Report each file's status (ignored, broken or ok) and how many of its records a load would skip."""
    record_lists = F.col("lists")
    status = (
        F.when(F.isnull("feed"), "ignored")
        .when(record_lists.isNull(), "broken")
        .otherwise("ok")
    )
    record_counts = json_drops.parse_files(drop_files).select(
        "file_path",
        "feed",
        status.alias("status"),
        F.array_size(F.flatten(record_lists)).cast("bigint").alias("records"),
        F.array_size(F.filter(F.flatten(record_lists), json_drops.is_accepted))
        .cast("bigint")
        .alias("accepted"),
        F.array_size(F.flatten(json_drops.truncate_at_empty_list(record_lists))).alias(
            "early"
        ),
    )
    return record_counts.withColumns(
        {
            "skipped": F.expr("records - accepted"),
            "after_empty_list": F.expr("records - early"),
        }
    ).drop("early")


def audit_key_drift(drop_files: DataFrame) -> DataFrame:
    """Count how often each required or unexpected key is present, absent or null, per feed and delivery."""
    delivery_keys = ["feed", DELIVERY_DATE]
    records = (
        json_drops.parse_files(drop_files)
        .select(*delivery_keys, F.explode_outer(F.flatten("lists")).alias("record"))
        .where(F.isnotnull("record"))
        .withColumn("record", json_drops.deduplicate_keys(F.col("record")))
    )
    # Also count every record under a null key to get the delivery total in the same pass.
    record_keys = F.array_append(
        F.array_distinct(F.map_keys("record")), F.lit(None).cast("string")
    )
    counts = materialize(
        records.select(
            *delivery_keys, "record", F.explode(record_keys).alias("key_name")
        )
        .groupBy(*delivery_keys, "key_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(
                json_drops.field_text(F.col("record"), F.col("key_name")).isNull()
            ).alias("null_values"),
        )
    )
    totals = counts.where(F.isnull("key_name")).select(
        *delivery_keys, F.col("present").alias("records")
    )
    expected_keys = totals.select(
        *delivery_keys, F.explode(json_drops.required_keys()).alias("key_name")
    )
    key_counts = (
        union_all([counts.where(F.isnotnull("key_name")), expected_keys])
        .fillna(0)
        .groupBy(*delivery_keys, "key_name")
        .agg(
            F.sum("present").alias("present"), F.sum("null_values").alias("null_values")
        )
    )
    return lookup_join(key_counts, totals, delivery_keys).select(
        *delivery_keys,
        "key_name",
        F.array_contains(json_drops.required_keys(), F.col("key_name")).alias(
            "is_required"
        ),
        "present",
        (F.col("records") - F.col("present")).alias("absent"),
        "null_values",
    )
