"""Size-aware broadcast joins, and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.runtime import is_small, materialize

# A salted join counts rows in _SLOTS hash buckets, and gives a bucket one salt per 1/_SHARES of all rows.
_SLOTS = 1 << 16
_SHARES = 1 << 12


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` selects from small materialized tables; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if is_small(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed table to a materialized lookup with one row per key.

    A small lookup is broadcast to avoid shuffling the large table. Otherwise the join is salted.
    """
    if is_small(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that spreads each hot key of `df` across tasks in proportion to its row count.

    Only lookup rows that share a hash bucket with a hot key are replicated. The salt hashes the row and
    its partition id, so even duplicate rows are spread, and a retried task assigns the same salts.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))
    counts = materialize(
        df.groupBy(bucket.alias("_slot")).agg(F.count("*").alias("_rows"))
    )
    shares = F.ceil(F.col("_rows") / counts.agg(F.sum("_rows")).scalar() * _SHARES)
    # Fewer than _SHARES buckets can hold more than 1/_SHARES of the rows, which bounds the broadcast size.
    hot_buckets = F.broadcast(
        counts.select("_slot", F.least("_rows", shares).alias("_salts")).where(
            "_salts > 1"
        )
    )

    num_salts = F.coalesce("_salts", F.lit(1))
    left, right = (
        side.withColumn("_slot", bucket).join(hot_buckets, "_slot", "left")
        for side in (df, lookup)
    )
    left = left.select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), num_salts).alias(
            "_salt"
        )
    )
    right = right.select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")
