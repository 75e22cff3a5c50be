"""URL filtering with allow and block rules on host and path, implemented as sort-merge range joins.

With its labels reversed, as in `com.example.www.`, a host has each of its parent domains as a prefix. A domain is
therefore a range of sorted hosts, and within a domain a path prefix is a range of sorted paths. One join matches each
location to its enclosing domains that have rules, and a second finds the rules of those domains that match its path.
The rules stay in a DataFrame throughout, so there can be any number of them, even for a single host.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.intervals import join_prefixes

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This character cannot occur in a host or a path.
_SEPARATOR = "#"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's URL, the best matching `rule` and the `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule takes precedence, then the one with the longer host, then `block`. Hosts are
    compared case-insensitively for A-Z and otherwise verbatim, including any port. If no rule matches, `rule` is null
    and the verdict is `default`.

    A URL that is null or has no `://` gets an empty host and path. A null rule path is treated as empty; a rule
    without a host or with an unknown verdict is ignored. Rows are never dropped or duplicated, even if either input
    contains duplicates, and either input may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    location = {"host": _lower(host), "path": path}
    distinct_locations = frames.save(
        pages.select(*frames.alias_columns(location)).distinct()
    )
    normalized_rules = frames.save(_normalize_rules(rules))

    domains = normalized_rules.select(F.col("domain").alias("prefix")).distinct()
    domain_matches = join_prefixes(
        distinct_locations.withColumn(
            "key", _build_key(_reverse_host(F.col("host")), "path")
        ),
        domains,
    )
    # Append the host so that join keys stay distinct even when many hosts share a path.
    probes = frames.save(
        domain_matches.select(
            "host", "path", _build_key("prefix", "path", "host").alias("key")
        )
    )
    rule_matches = join_prefixes(probes, normalized_rules.select("prefix"))

    # A prefix is always two characters longer than its rule, so ordering by prefix length orders by rule length.
    precedence = F.struct(F.length("prefix"), F.instr("prefix", _SEPARATOR))
    best_matches = rule_matches.groupBy("host", "path").agg(
        F.max_by("prefix", precedence).alias("prefix")
    )
    verdicts = frames.save(
        best_matches.join(normalized_rules, "prefix").select(
            "host", "path", "rule", "verdict"
        )
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        return location | {
            "rule": matched["rule"],
            "verdict": F.coalesce(matched["verdict"], F.lit(default)),
        }

    return frames.add_lookup_columns(pages, verdicts, location, build_output_columns)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per distinct valid rule, with its reversed `domain` and its `prefix` join key."""
    host = _lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.where(
        (host != "")
        & F.col("verdict").isin(*VERDICTS)
        & ~F.concat(host, path).contains(_SEPARATOR)
    )
    keys = {
        "domain": _reverse_host(host),
        "prefix": _build_key(_reverse_host(host), path),
        "rule": F.concat(host, path),
    }
    return valid_rules.groupBy(*frames.alias_columns(keys)).agg(
        F.max("verdict").alias("verdict")
    )


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _build_key(*parts: Column | str) -> Column:
    return F.concat_ws(_SEPARATOR, *parts)
