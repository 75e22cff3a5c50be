"""Clean raw rows into one complete, flagged row per session.

Both feeds follow the same steps. An imputation lookup is fitted on all rows (median hit times, or
operating systems by device). Rows are then parsed, imputed and flagged. Incomplete rows are dropped,
and the rest are deduplicated by session.

Arguments shared by these functions:

* `order`: the columns that define the order of the raw rows.
* `per`: columns that split the input into batches, which are cleaned independently in a single pass.
* `columns`: the cleaned columns, of either feed, that the caller needs. Others are pruned before the shuffle.
* `rules`: the keywords, media, date formats and OS rule to apply.
* `fillers`: the imputation lookups for both feeds, if already fitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.feeds import (
    HITS,
    SESSION_KEY,
    ROW_NO,
    SESSIONS,
    DEFAULT_RULES,
    Feed,
    Rules,
    Tables,
)
from clickmill.functions.flags import conversion_flag, organic_flag, valid_os
from clickmill.functions.parsing import parse_day
from clickmill.operators.dedup import keep_first
from clickmill.operators.imputation import fill_with_medians, build_first_value_lookup
from clickmill.operators.joins import lookup_join
from clickmill.operators.medians import Rollup, group_medians
from clickmill.runtime import for_both, materialize

CATEGORY = "event_category"
DEVICE = ("device_category", "device_brand")
INPUT_ORDER = (ROW_NO,)


def fit_medians(
    hits: DataFrame, per: Sequence[str] = (), rollup: Rollup | None = None
) -> DataFrame:
    """Compute the median hit time per event category, and also across batches if `rollup` is given."""
    return group_medians(hits, [*per, CATEGORY], "hit_time", rollup)


def placeholder_medians(hits: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Use each category's minimum hit time as its median, for callers that only need to know one exists."""
    non_null_hits = hits.dropna(subset=[CATEGORY, "hit_time"])
    return materialize(
        non_null_hits.groupBy(*per, CATEGORY).agg(F.min("hit_time").alias("median"))
    )


def fit_os_lookup(
    sessions: DataFrame, order: Sequence[str] = INPUT_ORDER, per: Sequence[str] = ()
) -> DataFrame:
    """Build a lookup of the first valid operating system for each device category and brand."""
    return build_first_value_lookup(
        sessions, [*per, *DEVICE], order, "device_os_y", valid_os()
    )


def fit_fillers(raw: Tables, order: Sequence[str] = INPUT_ORDER) -> Tables:
    """Fit the medians for hits and the OS lookup for sessions. Neither depends on the cleaning rules."""
    return for_both(
        raw,
        lambda df, feed: fit_medians(df) if feed is HITS else fit_os_lookup(df, order),
    )


def prepare_hits(
    hits: DataFrame,
    medians: DataFrame,
    per: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Parse the date, impute the hit time and flag conversions, keeping every row."""
    derived = {
        HITS.date: _parse_feed_date(HITS, rules),
        HITS.flag: conversion_flag(keywords=rules.keywords),
    }
    return fill_with_medians(hits, medians, [*per, CATEGORY], "hit_time").withColumns(
        derived
    )


def prepare_sessions(
    sessions: DataFrame,
    os_lookup: DataFrame,
    per: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Parse the date, look up the operating system and flag organic traffic, keeping every row.

    `device_os_y` comes from the lookup even if the row reports a different OS, so each device maps to
    a single OS. With `only_missing_os`, a row's own valid OS is kept.
    """
    derived = {
        SESSIONS.date: _parse_feed_date(SESSIONS, rules),
        SESSIONS.flag: organic_flag(media=rules.media),
    }
    if rules.only_missing_os:
        derived["device_os_y"] = F.coalesce(valid_os(), "device_os_y")
    return lookup_join(sessions, os_lookup, [*per, *DEVICE]).withColumns(derived)


def is_complete(feed: Feed) -> Column:
    """Check whether every cleaned column of a prepared row is non-null. Empty strings are allowed."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in feed.clean.names))


def has_invalid_date(feed: Feed, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a raw row has a non-null date that fails to parse in every allowed format."""
    return F.isnotnull(feed.date) & _parse_feed_date(feed, rules).isNull()


def _parse_feed_date(feed: Feed, rules: Rules) -> Column:
    return parse_day(F.col(feed.date), rules.date_formats)


def deduplicate_by_session(
    prepared_df: DataFrame,
    feed: Feed,
    order: Sequence[str] = INPUT_ORDER,
    per: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each session's first complete row. For hits, conversions take precedence."""
    sort_order = [-F.col(feed.flag), *order] if feed is HITS else order
    output_columns = (
        feed.clean.names
        if columns is None
        else [name for name in prepared_df.columns if name in columns]
    )
    return keep_first(
        prepared_df.where(is_complete(feed)),
        [*per, SESSION_KEY],
        sort_order,
        output_columns,
    )


def clean_hits(
    hits: DataFrame,
    order: Sequence[str] = INPUT_ORDER,
    per: Sequence[str] = (),
    *,
    medians: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean raw hits into one row per session. Medians are fitted on `hits` unless provided."""
    if medians is None:
        medians = (
            fit_medians(hits, per)
            if columns is None or "hit_time" in columns
            else placeholder_medians(hits, per)
        )
    return deduplicate_by_session(
        prepare_hits(hits, medians, per, rules), HITS, order, per, columns
    )


def clean_sessions(
    sessions: DataFrame,
    order: Sequence[str] = INPUT_ORDER,
    per: Sequence[str] = (),
    *,
    os_lookup: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean raw sessions into one row per session. The OS lookup is fitted on `sessions` unless provided."""
    if os_lookup is None:
        os_lookup = fit_os_lookup(sessions, order, per)
    return deduplicate_by_session(
        prepare_sessions(sessions, os_lookup, per, rules), SESSIONS, order, per, columns
    )


def clean(
    raw: DataFrame,
    feed: Feed,
    order: Sequence[str] = INPUT_ORDER,
    per: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
    fillers: Tables | None = None,
) -> DataFrame:
    """Clean either feed. The imputation lookup is fitted on `raw` unless `fillers` is provided."""
    medians, os_lookup = fillers or (None, None)
    if feed is HITS:
        return clean_hits(
            raw, order, per, medians=medians, columns=columns, rules=rules
        )
    return clean_sessions(
        raw, order, per, os_lookup=os_lookup, columns=columns, rules=rules
    )


def clean_batch(
    raw: Tables,
    order: Sequence[str] = INPUT_ORDER,
    per: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
    fillers: Tables | None = None,
) -> Tables:
    """Clean both feeds concurrently and materialize them, since a merge reads them several times."""
    return for_both(
        raw,
        lambda df, feed: materialize(
            clean(df, feed, order, per, columns, rules, fillers)
        ),
    )
