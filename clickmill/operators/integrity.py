"""Key constraints for the store: session ids are non-null and unique, and every session has a hit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.feeds import FEEDS, HITS, SESSION_KEY, SESSIONS, Tables
from clickmill.operators.reshape import union_labelled


class KeyViolationError(ValueError):
    """Raised when rows about to be stored violate a key constraint."""


def drop_orphan_sessions(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the sessions that have a matching hit."""
    return sessions.join(hits.select(SESSION_KEY), SESSION_KEY, "left_semi")


def find_key_violations(
    tables: Tables, stored_hits: DataFrame | None = None
) -> DataFrame:
    """List null keys, duplicate keys and orphan sessions, with a row count for each.

    A session with a match in `stored_hits` is not an orphan. All constraints are checked against one
    set of per-id counts, which is partially aggregated before the shuffle.
    """
    sources = (
        tables._asdict()
        if stored_hits is None
        else {**tables._asdict(), "stored": stored_hits}
    )
    ids = union_labelled(
        "source", {name: df.select(SESSION_KEY) for name, df in sources.items()}
    )
    counts = ids.groupBy(SESSION_KEY).agg(
        *(
            F.count_if(F.col("source") == name).alias(name)
            for name in (HITS.name, SESSIONS.name, "stored")
        )
    )

    has_key = F.isnotnull(SESSION_KEY)
    checks = [(feed, "null_key", ~has_key & (F.col(feed.name) > 0)) for feed in FEEDS]
    checks += [
        (feed, "duplicate_key", has_key & (F.col(feed.name) > 1)) for feed in FEEDS
    ]
    checks += [
        (SESSIONS, "orphan", has_key & (F.col(HITS.name) + F.col("stored") == 0))
    ]
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(feed.name).alias("feed"),
                F.lit(violation).alias("violation"),
                F.col(SESSION_KEY),
                F.col(feed.name).alias("row_count"),
            ),
        )
        for feed, violation, is_violated in checks
    ]
    return counts.select(F.inline(F.array(*violations))).where(F.isnotnull("feed"))


def validate_keys(tables: Tables, stored_hits: DataFrame | None = None) -> None:
    """Raise `KeyViolationError`, with a few examples, if the tables violate a key constraint."""
    examples = find_key_violations(tables, stored_hits).take(5)
    if examples:
        details = "; ".join(
            f"{row.violation} {row[SESSION_KEY]!r} in {row.feed}" for row in examples
        )
        raise KeyViolationError(f"Key check failed: {details}")
