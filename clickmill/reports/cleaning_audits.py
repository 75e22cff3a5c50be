"""Audits of the cleaning rules: dropped rows, overwritten values and missed conversions."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.feeds import (
    CONVERSION_ACTIONS,
    FEEDS,
    HITS,
    SESSION_KEY,
    ROW_NO,
    SESSIONS,
    Feed,
    Tables,
)
from clickmill.functions.flags import contains_any, conversion_flag, valid_os
from clickmill.functions.measures import total
from clickmill.operators import cleaning, merge
from clickmill.operators.imputation import build_first_value_lookup
from clickmill.operators.integrity import drop_orphan_sessions
from clickmill.operators.joins import lookup_join
from clickmill.operators.medians import Rollup
from clickmill.operators.reshape import union_all, union_feeds
from clickmill.runtime import materialize, run_concurrently

# Values of `is_new`: history, increments, and both combined.
_OLD, _NEW, _BOTH = range(3)


def _join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _fit_imputers(raw: Tables) -> list[DataFrame]:
    """Fit the imputation lookups that determine which rows are complete."""
    return run_concurrently(
        raw.hits.sparkSession,
        lambda: cleaning.placeholder_medians(raw.hits),
        lambda: cleaning.fit_os_lookup(raw.sessions),
    )


def find_rejected_rows(raw: Tables) -> Tables:
    """Return the full raw rows that a history load rejects, with `reason` and `missing_columns`.

    The reason is `incomplete`, `superseded` by another row of the session, or `orphan`. Rows are
    matched to the retained rows on the unique `row_no`, so a hot session id cannot skew the join.
    """
    medians, os_lookup = _fit_imputers(raw)
    hits, sessions = (df.withColumn("_raw", F.struct("*")) for df in raw)
    hits = cleaning.prepare_hits(hits, medians)
    sessions = cleaning.prepare_sessions(sessions, os_lookup)

    deduped_hits = materialize(
        cleaning.deduplicate_by_session(hits, HITS, columns=[ROW_NO])
    ).withColumn("_has_hit", F.lit(True))
    deduped_sessions = cleaning.deduplicate_by_session(
        sessions, SESSIONS, columns=[ROW_NO]
    ).join(deduped_hits.drop(ROW_NO), SESSION_KEY, "left")
    return Tables(
        _find_feed_rejects(hits, deduped_hits, HITS),
        _find_feed_rejects(sessions, deduped_sessions, SESSIONS),
    )


def _find_feed_rejects(
    prepared: DataFrame, deduped: DataFrame, feed: Feed
) -> DataFrame:
    """Return the raw rows that are absent from `deduped` or have no matching hit.

    Full rows dominate the cost, so they are shuffled once, without their cleaned values, and never sorted.
    The join key is a block of 64 row numbers, with each row's status stored in bitmasks. This keeps the build side
    of the hash join small and adjacent rows together, which compresses far better than scattered rows.
    """
    block = F.shiftright(ROW_NO, 6).alias("_block")
    row_bit = F.expr(f"shiftleft(1L, int({ROW_NO} & 63))")
    status_masks = deduped.groupBy(block).agg(
        F.bit_or(row_bit).alias("_kept"),
        F.bit_or(F.when(F.isnull("_has_hit"), row_bit)).alias("_orphans"),
    )
    is_retained, is_orphan = (
        F.col(mask_col).bitwiseAND(row_bit) != 0 for mask_col in ("_kept", "_orphans")
    )
    missing_columns = F.when(
        ~cleaning.is_complete(feed),
        _join_matching_names({name: F.isnull(name) for name in feed.clean.names}),
    )
    reason = (
        F.when(F.isnotnull("_missing"), "incomplete")
        .when(is_orphan, "orphan")
        .otherwise("superseded")
    )
    raw_columns = prepared.select("_raw.*").columns
    return (
        prepared.select(block, "_raw.*", missing_columns.alias("_missing"))
        .join(status_masks.hint("shuffle_hash"), "_block", "left")
        .where(is_orphan | ~is_retained.eqNullSafe(True))
        .select(
            *raw_columns,
            reason.alias("reason"),
            F.col("_missing").alias("missing_columns"),
        )
    )


def find_lost_conversions(raw: Tables) -> DataFrame:
    """Return sessions that convert in the raw hits but are never reported as converted, with the reason."""
    medians, os_lookup = _fit_imputers(raw)
    converted_sessions = (
        cleaning.prepare_hits(
            raw.hits.where(F.isnotnull(SESSION_KEY) & (conversion_flag() == 1)), medians
        )
        .groupBy(SESSION_KEY)
        .agg(
            F.count("*").alias("converting_hits"),
            F.bool_or(cleaning.is_complete(HITS)).alias("hit_kept"),
        )
    )
    session_completeness = (
        cleaning.prepare_sessions(raw.sessions, os_lookup)
        .groupBy(SESSION_KEY)
        .agg(F.bool_or(cleaning.is_complete(SESSIONS)).alias("session_kept"))
    )
    reason = (
        F.when(~F.col("hit_kept"), "hit_dropped")
        .when(F.isnull("session_kept"), "no_session")
        .when(~F.col("session_kept"), "session_dropped")
    )
    return (
        converted_sessions.join(session_completeness, SESSION_KEY, "left")
        .select(SESSION_KEY, "converting_hits", reason.alias("reason"))
        .dropna()
    )


def audit_action_matches(
    hits: DataFrame, keywords: Sequence[str] = CONVERSION_ACTIONS
) -> DataFrame:
    """Report how each event action matches the conversion keywords and how many sessions convert only through it."""
    action = F.col("event_action")
    target = conversion_flag(keywords=keywords)
    hits = hits.where(action.isNotNull())
    action_counts = hits.groupBy(action).agg(
        F.count("*").alias("hits"), F.count_distinct(SESSION_KEY).alias("sessions")
    )
    sole_action_counts = (
        hits.where(F.isnotnull(SESSION_KEY) & (target == 1))
        .groupBy(SESSION_KEY)
        .agg(F.min(action).alias("lowest"), F.max(action).alias("highest"))
        .where("lowest = highest")
        .groupBy(F.col("lowest").alias("event_action"))
        .agg(F.count("*").alias("sole_sessions"))
    )
    match_kind = (
        F.when(action.isin(list(keywords)), "exact")
        .when(target == 1, "contains")
        .when(
            contains_any(
                F.translate(action, ascii_uppercase, ascii_lowercase), keywords
            ),
            "case_only",
        )
        .otherwise("none")
    )
    return (
        action_counts.join(sole_action_counts, "event_action", "left")
        .select(
            action,
            match_kind.alias("match_kind"),
            target.alias("target"),
            "hits",
            "sessions",
            "sole_sessions",
        )
        .fillna({"sole_sessions": 0})
    )


def audit_os_assignments(sessions: DataFrame) -> DataFrame:
    """Report the OS that cleaning assigns to each device, with counts of imputed and overwritten rows."""
    os_counts = (
        sessions.dropna(subset=list(cleaning.DEVICE))
        .groupBy(*cleaning.DEVICE, valid_os().alias("os"))
        .agg(F.count("*").alias("rows"), F.min(ROW_NO).alias("first_row"))
    )
    first_valid_row, valid_rows = (
        F.when(F.isnotnull("os"), F.col(name)) for name in ("first_row", "rows")
    )
    return os_counts.groupBy(*cleaning.DEVICE).agg(
        F.min_by("os", first_valid_row).alias("device_os_y"),
        F.count("os").alias("candidates"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - total(valid_rows)).alias("missing_rows"),
        F.coalesce(
            F.sum(valid_rows) - F.min_by("rows", first_valid_row), F.lit(0)
        ).alias("overwritten_rows"),
    )


def find_rebuild_drift(history: Tables, increments: Tables) -> DataFrame:
    """Return the rows that differ between an incrementally loaded store and a full rebuild.

    Drift occurs because an increment is imputed from its own rows only, and because the upsert is promote-only.
    """
    combined = Tables(
        *(
            union_all(
                df.withColumn("is_new", F.lit(is_new))
                for is_new, df in enumerate(feed_dfs)
            )
            for feed_dfs in zip(history, increments, strict=True)
        )
    )
    spark = history.hits.sparkSession
    history_imputers, increment_imputers, combined_imputers = (
        _fit_separate_and_combined_imputers(combined)
    )
    hit_columns = [*HITS.clean.names, ROW_NO, "imputed"]
    history_hits, batch = run_concurrently(
        spark,
        lambda: materialize(
            cleaning.clean(
                history.hits, HITS, columns=hit_columns, fillers=history_imputers
            )
        ),
        lambda: cleaning.clean_batch(increments, fillers=increment_imputers),
    )

    def build_incrementally() -> list[DataFrame]:
        cleaned = Tables(
            history_hits.select(HITS.clean.names),
            cleaning.clean(history.sessions, SESSIONS, fillers=history_imputers),
        )
        loaded = Tables(
            cleaned.hits, materialize(_drop_orphan_sessions(cleaned).sessions)
        )
        return run_concurrently(
            spark,
            lambda: merge.promote_upsert(loaded.hits, batch.hits, HITS),
            lambda: merge.promote_upsert_sessions(loaded, batch),
        )

    def rebuild() -> Tables:
        order_by = ["is_new", ROW_NO]
        candidate_hits = _select_candidate_hits(
            combined.hits, history_hits, history_imputers.hits, combined_imputers.hits
        )
        hits = materialize(
            cleaning.clean(candidate_hits, HITS, order_by, fillers=combined_imputers)
        )
        # No need to materialize sessions: they are read once, by joins on the key that cleaning partitioned them by.
        return _drop_orphan_sessions(
            Tables(
                hits,
                cleaning.clean(
                    combined.sessions, SESSIONS, order_by, fillers=combined_imputers
                ),
            )
        )

    incremental, rebuilt = run_concurrently(spark, build_incrementally, rebuild)
    diffs = (
        _diff_tables(*diff_args, "only_incremental", "only_rebuilt")
        for diff_args in zip(incremental, rebuilt, FEEDS)
    )
    return union_feeds(diff.drop("a", "b") for diff in diffs)


def diff_stores(old: Tables, new: Tables) -> DataFrame:
    """Return the rows added, removed or changed between two stores, with their flags, new date and new OS."""
    return union_feeds(
        _diff_tables(before, after, feed, "removed", "added")
        .withColumns(
            {"old_flag": F.col(f"a.{feed.flag}"), "new_flag": F.col(f"b.{feed.flag}")}
        )
        .withColumn("new_date", F.col(f"b.{feed.date}"))
        .withColumn(
            "new_os", F.col("b.device_os_y") if feed is SESSIONS else F.lit(None)
        )
        .drop("a", "b")
        for before, after, feed in zip(old, new, FEEDS)
    )


def _fit_separate_and_combined_imputers(
    combined: Tables,
) -> tuple[Tables, Tables, Tables]:
    """Fit imputers for the history, the increments and both combined, sharing the same scans."""
    medians, os_lookups = run_concurrently(
        combined.hits.sparkSession,
        lambda: cleaning.fit_medians(
            combined.hits, ["is_new"], Rollup("is_new", _BOTH)
        ),
        lambda: cleaning.fit_os_lookup(combined.sessions, per=["is_new"]),
    )

    def select_imputers(is_new: int) -> Tables:
        return Tables(
            *(
                df.where(F.col("is_new") == is_new).drop("is_new")
                for df in (medians, os_lookups)
            )
        )

    combined_os_lookup = build_first_value_lookup(
        os_lookups, cleaning.DEVICE, ["is_new"], "device_os_y", F.col("device_os_y")
    )
    return (
        select_imputers(_OLD),
        select_imputers(_NEW),
        Tables(select_imputers(_BOTH).hits, combined_os_lookup),
    )


def _select_candidate_hits(
    hits: DataFrame,
    retained_hits: DataFrame,
    old_medians: DataFrame,
    new_medians: DataFrame,
) -> DataFrame:
    """Select the raw `hits` that could survive deduplication in a rebuild, given the history's `retained_hits`.

    Medians affect deduplication only by making rows complete. A previously rejected historical hit is therefore
    excluded unless its category has gained a median or any category has lost one.
    """
    old_categories, new_categories = (
        df.where("median IS NOT NULL").select(cleaning.CATEGORY)
        for df in (old_medians, new_medians)
    )
    median_coverage = old_categories.withColumn("had", F.lit(True)).join(
        new_categories.withColumn("has", F.lit(True)), cleaning.CATEGORY, "full"
    )
    changed_categories = materialize(
        median_coverage.where("had IS NULL OR has IS NULL")
    )

    raw_exprs = {
        HITS.date: F.col(HITS.date).cast("string"),
        "hit_time": F.when(~F.col("imputed"), F.col("hit_time")),
    }
    retained_hits = (
        retained_hits.withColumns(raw_exprs)
        .withColumn("is_new", F.lit(_OLD))
        .drop("imputed", HITS.flag)
    )
    candidate_hits = union_all([retained_hits, hits.where(F.col("is_new") == _NEW)])
    if changed_categories.isEmpty():
        return candidate_hits
    # A category loses its median when the middle values are -inf and +inf. Any hit may then replace a retained one.
    if not changed_categories.where("has IS NULL").isEmpty():
        return hits
    history_hits = hits.where(F.col("is_new") == _OLD)
    gained_categories = changed_categories.select(cleaning.CATEGORY)
    return union_all(
        [
            candidate_hits,
            lookup_join(history_hits, gained_categories, [cleaning.CATEGORY], "inner"),
        ]
    )


def _drop_orphan_sessions(cleaned: Tables) -> Tables:
    return Tables(cleaned.hits, drop_orphan_sessions(cleaned.sessions, cleaned.hits))


def _diff_tables(
    left: DataFrame,
    right: DataFrame,
    feed: Feed,
    left_only_label: str,
    right_only_label: str,
) -> DataFrame:
    """Return the keys whose left (`a`) and right (`b`) rows differ, with the `difference` type and `changed_columns`."""
    columns = [name for name in feed.clean.names if name != SESSION_KEY]
    joined = left.select(SESSION_KEY, F.struct(*columns).alias("a")).join(
        right.select(SESSION_KEY, F.struct(*columns).alias("b")), SESSION_KEY, "full"
    )
    a, b = F.col("a"), F.col("b")
    difference = (
        F.when(b.isNull(), left_only_label)
        .when(a.isNull(), right_only_label)
        .otherwise("changed")
    )
    changed_columns = F.when(
        a != b, _join_matching_names({name: a[name] != b[name] for name in columns})
    )
    return joined.where(~a.eqNullSafe(b)).withColumns(
        {"difference": difference, "changed_columns": changed_columns}
    )
