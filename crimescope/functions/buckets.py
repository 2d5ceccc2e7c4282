"""Time-of-day buckets as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven time-of-day labels, in clock order.
BUCKETS = ["before dawn", "early morning", "morning rush", "late morning", "afternoon", "evening rush", "night"]

# Lower HHMM bound of each label above; the last label ends at 2359 inclusive.
BUCKET_STARTS = [0, 600, 730, 900, 1200, 1630, 1900]
LAST_HHMM = 2359


def time_bucket(hhmm: Column | str) -> Column:
    """HHMM integer -> label.  Minutes are not checked; values outside 0..2359 give NULL."""
    value = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    expr = F.when(value.isNull() | (value < 0) | (value > LAST_HHMM), F.lit(None).cast("string"))
    for start, end, label in zip(BUCKET_STARTS, BUCKET_STARTS[1:] + [LAST_HHMM + 1], BUCKETS):
        expr = expr.when(value < end, F.lit(label))
    return expr


def clock_bucket(hour: Column | str, minute: Column | str, legacy: bool = False) -> Column:
    """A request's local clock -> label.

    The default uses the boundaries of stored incidents on ``hour * 100 + minute``, with hour 24
    read as night.  ``legacy=True`` applies the legacy request rule instead, whose 07:30 and
    16:30 fall one bucket earlier and whose hour 0 has no label.
    """
    h = F.col(hour) if isinstance(hour, str) else hour
    m = F.col(minute) if isinstance(minute, str) else minute
    if not legacy:
        return F.when(h == 24, F.lit("night")).otherwise(time_bucket(h * 100 + m))
    return (
        F.when(h.between(1, 5), F.lit("before dawn"))
        .when((h == 6) | ((h == 7) & (m <= 30)), F.lit("early morning"))
        .when(((h == 7) & (m > 30)) | (h == 8), F.lit("morning rush"))
        .when(h.between(9, 11), F.lit("late morning"))
        .when(h.between(12, 15) | ((h == 16) & (m <= 30)), F.lit("afternoon"))
        .when(((h == 16) & (m > 30)) | h.between(17, 18), F.lit("evening rush"))
        .when(h.between(19, 24), F.lit("night"))
    )


def is_clock_time(hhmm: Column | str) -> Column:
    """Whether a number such as 730 or 2359 is a time of day; NULL for NULL."""
    value = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return value.between(0, 2359) & (value % 100 < 60)
