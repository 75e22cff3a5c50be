"""Schemas, flag constants and cleaning rules for the hits and sessions feeds."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

SESSION_KEY = "session_id"
ROW_NO = "row_no"
DELIVERY_DATE = "delivery_date"

# Event actions that mark a conversion.
CONVERSION_ACTIONS = (
    "sub_car_claim_click",
    "sub_car_claim_submit_click",
    "sub_open_dialog_click",
    "sub_custom_question_submit_click",
    "sub_call_number_click",
    "sub_callback_submit_click",
    "sub_submit_success",
    "sub_car_request_submit_click",
)

# Values of utm_medium that mean unpaid traffic.
ORGANIC_MEDIA = ("organic", "referral", "(none)")

# Placeholder the tracker sends when it cannot detect the operating system.
UNKNOWN_OS = "(not set)"


@dataclass(frozen=True)
class Rules:
    """Site-specific cleaning configuration. Every load into a store must use the same rules.

    * `keywords`: a hit is a conversion if its action contains one of these.
    * `media`: a session is organic if its medium is one of these.
    * `date_formats`: Spark date patterns accepted in addition to yyyy-MM-dd, tried in order.
    * `only_missing_os`: keep a session's operating system if it is known, instead of imputing it from the device.
    """

    keywords: Sequence[str] = CONVERSION_ACTIONS
    media: Sequence[str] = ORGANIC_MEDIA
    date_formats: Sequence[str] = ()
    only_missing_os: bool = False


DEFAULT_RULES = Rules()

_TEXT = StringType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_DATE = DateType()


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """Per-feed metadata that lets hits and sessions share the same load and merge logic."""

    name: str
    file_stem: str
    date: str
    flag: str
    raw: StructType
    clean: StructType


HITS = Feed(
    name="hits",
    file_stem="ga_hits",
    date="hit_date",
    flag="target",
    raw=_schema(
        session_id=_TEXT,
        hit_date=_TEXT,
        hit_time=_DOUBLE,
        hit_number=_INT,
        hit_type=_TEXT,
        hit_referer=_TEXT,
        hit_page_path=_TEXT,
        event_category=_TEXT,
        event_action=_TEXT,
        event_label=_TEXT,
        event_value=_TEXT,
    ),
    clean=_schema(
        session_id=_TEXT,
        hit_date=_DATE,
        hit_time=_DOUBLE,
        hit_number=_INT,
        hit_page_path=_TEXT,
        event_category=_TEXT,
        event_action=_TEXT,
        target=_INT,
    ),
)

SESSIONS = Feed(
    name="sessions",
    file_stem="ga_sessions",
    date="visit_date",
    flag="organic_traff",
    raw=_schema(
        session_id=_TEXT,
        client_id=_TEXT,
        visit_date=_TEXT,
        visit_time=_TEXT,
        visit_number=_INT,
        utm_source=_TEXT,
        utm_medium=_TEXT,
        utm_campaign=_TEXT,
        utm_adcontent=_TEXT,
        utm_keyword=_TEXT,
        device_category=_TEXT,
        device_os=_TEXT,
        device_brand=_TEXT,
        device_model=_TEXT,
        device_screen_resolution=_TEXT,
        device_browser=_TEXT,
        geo_country=_TEXT,
        geo_city=_TEXT,
    ),
    clean=_schema(
        session_id=_TEXT,
        client_id=_TEXT,
        visit_date=_DATE,
        visit_time=_TEXT,
        visit_number=_INT,
        utm_source=_TEXT,
        utm_medium=_TEXT,
        utm_campaign=_TEXT,
        utm_adcontent=_TEXT,
        device_category=_TEXT,
        device_brand=_TEXT,
        device_screen_resolution=_TEXT,
        device_browser=_TEXT,
        geo_country=_TEXT,
        geo_city=_TEXT,
        device_os_y=_TEXT,
        organic_traff=_INT,
    ),
)

# Hits come first: they are the parent table that sessions reference.
FEEDS = (HITS, SESSIONS)


class Tables(NamedTuple):
    """One DataFrame per feed, in the order of `FEEDS`."""

    hits: DataFrame
    sessions: DataFrame

    def by_feed(self) -> list[tuple[Feed, DataFrame]]:
        """Return (feed, DataFrame) pairs."""
        return list(zip(FEEDS, self, strict=True))

    def where(self, condition: Column) -> "Tables":
        """Filter both feeds by the same condition."""
        return Tables(self.hits.where(condition), self.sessions.where(condition))

    def joined(self, how: str = "inner") -> DataFrame:
        """Join cleaned hits to their sessions. All reports are based on the inner join."""
        return self.hits.join(self.sessions, SESSION_KEY, how)
