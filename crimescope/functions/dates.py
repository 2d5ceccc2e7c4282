"""Dates and times: parsing report dates, localizing UTC observations, rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Los_Angeles"

SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_date(text: Column | str) -> Column:
    """Trimmed ``M/d/yyyy`` or ``yyyy-MM-dd`` text -> date; anything else, or an impossible date, NULL."""
    t = F.trim(_c(text))
    return (
        F.when(t.rlike(SLASH_DATE), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    )


def parse_us_date(text: Column | str) -> Column:
    """Text written exactly ``MM/dd/yyyy`` -> date, NULL when unreadable."""
    t = _c(text)
    return F.when(t.rlike(US_DATE), F.try_to_date(t, "MM/dd/yyyy"))


def to_local_time(text: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` UTC text (any suffix ignored) -> local wall-clock timestamp_ntz.

    The conversion names both zones, so it does not depend on the session time zone.
    """
    utc = F.left(_c(text), F.lit(19)).try_cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def hhmm_text(ts: Column | str) -> Column:
    """Timestamp -> four-digit ``HHMM`` text such as ``0730``."""
    t = _c(ts)
    return F.lpad((F.hour(t) * 100 + F.minute(t)).cast("string"), 4, "0")


def date_and_hhmm(ts: Column | str) -> Column:
    """Timestamp -> struct<date date, hhmm string>, the local date and its four-digit HHMM text."""
    t = _c(ts)
    return F.struct(F.to_date(t).alias("date"), hhmm_text(t).alias("hhmm"))


def format_date(d: Column | str) -> Column:
    """Date -> ``yyyy-MM-dd`` text."""
    return F.date_format(_c(d), "yyyy-MM-dd")
