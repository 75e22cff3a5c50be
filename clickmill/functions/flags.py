"""Row-level expressions for conversions, organic traffic, page paths and operating systems."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.feeds import CONVERSION_ACTIONS, ORGANIC_MEDIA, UNKNOWN_OS


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords (case-sensitive)."""
    return text.rlike("|".join(map(re.escape, keywords))) if keywords else F.lit(False)


def conversion_flag(
    action_col: str = "event_action", keywords: Sequence[str] = CONVERSION_ACTIONS
) -> Column:
    """Flag actions that contain a conversion keyword, so prefixed and suffixed variants also match."""
    return as_flag(contains_any(F.col(action_col), keywords))


def organic_flag(
    medium_col: str = "utm_medium", media: Sequence[str] = ORGANIC_MEDIA
) -> Column:
    """Flag rows whose medium exactly matches one of the organic media."""
    return as_flag(F.col(medium_col).isin(list(media)))


def valid_os(os_col: str = "device_os") -> Column:
    """Return the operating system, or null if the tracker could not detect it."""
    return F.when(F.col(os_col) != UNKNOWN_OS, F.col(os_col))


def strip_query_string(path_col: str = "hit_page_path") -> Column:
    """Remove the query string from a URL."""
    return F.substring_index(path_col, "?", 1)
