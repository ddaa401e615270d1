"""Feed date parsing.

Posts carry dates such as ``Mon Mar 02 10:00:05 +0000 2026``.  Any UTC offset
is accepted and the instant is stored as a UTC ``TimestampType``.  The weekday
is checked by shape and then skipped, because Spark's ``EEE`` pattern cannot
be used for parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_DATE_PATTERN = "MMM d HH:mm:ss Z yyyy"
_WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "


def feed_timestamp(text: Column | str) -> Column:
    """Parse a feed date to a UTC timestamp; null when absent or unparseable."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(F.substring(c, 5, 64), F.lit(FEED_DATE_PATTERN))
    return F.when(F.regexp_like(c, F.lit(_WEEKDAY)), parsed)


def bad_feed_date(text: Column | str) -> Column:
    """True when a date is present but is not a feed date (false when absent)."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & feed_timestamp(c).isNull()


_MINUTE = 60_000_000
_HOUR = 3_600_000_000
_DAY = 86_400_000_000


def _floor_micros(ts: Column, step: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(step))


def utc_minute(ts: Column | str) -> Column:
    """Start of the UTC minute of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_micros(c, _MINUTE))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_micros(c, _HOUR))


def utc_midnight(ts: Column | str) -> Column:
    """Start of the UTC day of a timestamp, as a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_micros(c, _DAY))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date((_floor_micros(c, _DAY) / F.lit(_DAY)).cast("int"))
