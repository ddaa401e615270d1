"""Event-time windows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
          "hour": 3_600_000_000, "day": 86_400_000_000, "week": 604_800_000_000}


def duration_micros(text: str) -> int:
    """``'1 minute'``, ``'5 minutes'``, ``'1 hour'`` ... as microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported duration {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def window_start(ts: Column, duration: str) -> Column:
    """Start of the tumbling window of ``ts`` (aligned to the epoch)."""
    step = duration_micros(duration)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def assign_window(df: DataFrame, time_col: str = "created_at", duration: str = "1 minute",
                  out: str = "window") -> DataFrame:
    """Add the tumbling window ``struct<start, end>`` of ``time_col``.

    Windows are ``[start, end)``: ``10:00:59`` and ``10:01:00`` land in
    different windows.  A stateless projection; a null time gives a null
    window and the row is kept.
    """
    start = window_start(F.col(time_col), duration)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(duration_micros(duration)))
    return df.withColumn(out, F.when(F.col(time_col).isNotNull(),
                                     F.struct(start.alias("start"), end.alias("end"))))
