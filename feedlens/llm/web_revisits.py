"""Resolving "not modified" captures of web archives.

A crawler that is told that a page has not changed stores a revisit: headers
without a body.  Each revisit is joined to the latest earlier full response of
the same canonical URL.  If the validators (``etag``, ``last-modified``) that
both carry agree, it gets that response's body and headers, with those headers
renewed that a "not modified" answer may renew.

One URL can hold a third of all captures.  Its history is therefore cut into
slices of time: a window orders the captures within a slice, and what earlier
slices end with comes from one row for each slice.  Bodies take no part in this;
they move once, to the revisits that use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600
VALIDATORS = ("etag", "last-modified")
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified")


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.``, no scheme, default port or fragment, and no slash at the end of a path without a query."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"^([^?]*?)/+$", "$1"))


def latest_responses(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``record_id, response_id`` for each revisit; null if no earlier full response is known.

    Captures at the same moment follow each other by ``record_id``.  Captures
    without a URL or a time have no history.
    """
    place = F.struct("captured_at", "record_id")
    light = captures.where("url is not null and captured_at is not null").select(
        "record_id", "captured_at", "is_revisit", canonical_url(F.col("url")).alias("page"),
        F.floor(F.unix_timestamp("captured_at") / slice_seconds).alias("slice"), F.when(~F.col("is_revisit"), place).alias("full"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = light.groupBy("page", "slice").agg(F.max("full").alias("full")).select(
        "page", "slice", F.last("full", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("page", "slice").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    return (light.withColumn("near", F.last("full", ignorenulls=True).over(within)).where("is_revisit")
            .join(carried, ["page", "slice"], "left")
            .select("record_id", F.coalesce("near.record_id", "carried.record_id").alias("response_id")))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that then agree, the first in order of the original counts."""
    named = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.transform(named, lambda e: F.lower(e["key"]))
    first = F.filter(named, lambda e, i: F.array_position(names, F.lower(e["key"])) == i + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(F.lower(e["key"]), e["value"])))


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every revisit with what it stands for: ``record_id, response_id, status, headers, body``.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``,
    ``is_revisit``, ``headers`` and ``body``.  The status is ``resolved``,
    ``changed`` (a validator differs), ``unverified`` (no validator in common)
    or ``missing`` (no earlier response); only the first has a body, the others
    keep their own headers.
    """
    flagged = captures.withColumn("is_revisit", F.coalesce("is_revisit", F.lit(False)))
    own = flagged.where("is_revisit").select("record_id", _lower_keys(F.col("headers")).alias("own"))
    full = flagged.where("not is_revisit").select(F.col("record_id").alias("response_id"), _lower_keys(F.col("headers")).alias("full"), "body")
    joined = own.join(latest_responses(flagged, slice_seconds), "record_id", "left").join(full, "response_id", "left")
    agrees = F.array_compact(F.array(*[F.col("own")[v] == F.col("full")[v] for v in VALIDATORS]))
    status = (F.when(F.col("response_id").isNull(), "missing").when(F.size(agrees) == 0, "unverified")
              .when(F.array_contains(agrees, False), "changed").otherwise("resolved"))
    renewed = F.map_filter("own", lambda k, v: k.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("full", lambda k, v: ~F.map_contains_key(renewed, k)), renewed)
    return joined.withColumn("status", status).select(
        "record_id", "response_id", "status", F.when(F.col("status") == "resolved", merged).otherwise(F.col("own")).alias("headers"),
        F.when(F.col("status") == "resolved", F.col("body")).alias("body"))
