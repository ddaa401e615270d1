"""Projection, defaults, timestamps and output shaping for post records."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import bad_feed_date, feed_timestamp
from feedlens.schemas import SCORED_COLUMNS, timestamp_paths

POST_COUNTERS = ("quote_count", "reply_count", "retweet_count", "favorite_count")
USER_COUNTERS = ("followers_count", "friends_count", "favourites_count", "statuses_count")


def _project(value: Column, fields: list[dict[str, Any]]) -> list[Column]:
    cols = []
    for field in fields:
        name = field["name"]
        child = value[name]
        if "fields" in field:
            inner = F.struct(*_project(child, field["fields"]))
            cols.append(F.when(child.isNotNull(), inner).alias(name))
        elif str(field["type"]).lower() == "timestamp":
            cols.append(feed_timestamp(child).alias(name))
        else:
            cols.append(child.cast(_cast_name(field["type"])).alias(name))
    return cols


def _cast_name(type_name: str) -> str:
    return {"INTEGER": "bigint", "INT64": "bigint", "FLOAT64": "double", "FLOAT": "double",
            "BOOLEAN": "boolean", "BOOL": "boolean"}.get(str(type_name).upper(), "string")


def project_schema(df: DataFrame, parsed: str, fields: list[dict[str, Any]],
                   keep: list[str] | None = None) -> DataFrame:
    """Keep exactly the fields a field list names, in its order.

    A missing key gives null and a missing record a null record (not a
    record of nulls).  TIMESTAMP leaves are converted from feed dates.
    ``keep`` lists extra columns of ``df`` to carry along.
    """
    p = F.col(parsed)
    return df.select(*(keep or []), *_project(p, fields))


def unparseable_dates(parsed: str, fields: list[dict[str, Any]]) -> Column:
    """True when any TIMESTAMP leaf is present but not a feed date."""
    cond = F.lit(False)
    for path in timestamp_paths(fields):
        c = F.col(parsed)
        for name in path:
            c = c[name]
        cond = cond | bad_feed_date(c)
    return cond


def normalize_timestamps(df: DataFrame, parsed: str, fields: list[dict[str, Any]]) -> DataFrame:
    """Drop rows whose TIMESTAMP fields hold a date that is present but not a
    feed date; :func:`project_schema` then converts the rest to UTC."""
    return df.where(~unparseable_dates(parsed, fields))


def format_timestamp_text(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS`` text of its UTC wall clock,
    whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing or null counters become 0 and a missing ``verified`` false."""
    out = df
    for c in POST_COUNTERS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    user = F.col("user")
    for c in USER_COUNTERS:
        user = user.withField(c, F.coalesce(F.col("user")[c], F.lit(0).cast("bigint")))
    user = user.withField("verified", F.coalesce(F.col("user")["verified"], F.lit(False)))
    return out.withColumn("user", F.when(F.col("user").isNotNull(), user))


def to_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded toward minus infinity."""
    micros = F.unix_micros(ts)
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    return (whole / F.lit(1_000_000)).cast("bigint")


def shape_rows(df: DataFrame) -> DataFrame:
    """Select the scored table's twelve columns in table order."""
    return df.select(*SCORED_COLUMNS)
