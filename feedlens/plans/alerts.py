"""Alerts from the raw feed: silent stretches and keywords in sudden demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_hour
from feedlens.plans.feed_reports import keyword_hourly_volume
from feedlens.sources import tables

SILENCE_SECONDS = 300


def silences(lines: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Stretches of more than ``seconds`` between two arrivals with none between them.

    Time is cut into slices of that length.  Arrivals within one slice are never
    far enough apart, so only the first and last of each slice matter.  One task
    then looks at one row a slice: 105,120 a year for five minutes, however busy
    the feed is.
    """
    micros, step = F.unix_micros("received_at"), seconds * 1_000_000
    last = F.max(F.struct("received_at", "line_id"))
    slices = (lines.groupBy(((micros - F.pmod(micros, F.lit(step))) / step).cast("long").alias("slice"))
              .agg(F.min("received_at").alias("silent_until"), last.alias("last")))
    before = F.lag("last").over(Window.orderBy("slice"))
    length = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return (slices.withColumn("before", before)
            .select(F.col("before.received_at").alias("silent_from"), "silent_until", F.col("before.line_id").alias("last_line_id"))
            .where(length > step)
            .select("silent_from", "silent_until", (length / 1_000_000.0).alias("seconds"), "last_line_id"))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than five minutes in which the feed delivered nothing at all."""
    return silences(tables.feed_lines(spark, tables_dir))


def bursts(hourly: DataFrame, first_hour, least: int = 10, times: float = 3.0, hours: int = 24) -> DataFrame:
    """Hours in which a keyword has at least ``least`` posts and more than ``times`` its baseline.

    ``hourly`` holds ``hour_start, keyword, n_posts`` for hours with posts.  The
    baseline is the mean over the ``hours`` before, empty ones included; hours
    without that many since ``first_hour`` are left out.
    """
    number = F.unix_seconds("hour_start") / 3600
    day_before = Window.partitionBy("keyword").orderBy("hour").rangeBetween(-hours, -1)
    counted = (hourly.withColumn("hour", number.cast("long"))
               .withColumn("baseline", F.coalesce(F.sum("n_posts").over(day_before), F.lit(0)) / F.lit(float(hours))))
    complete = F.col("hour_start") >= F.lit(first_hour) + F.make_dt_interval(hours=F.lit(hours))
    return (counted.where(complete & (F.col("n_posts") >= least) & (F.col("n_posts") > times * F.col("baseline")))
            .select("hour_start", "keyword", "n_posts", "baseline"))


def keyword_burst_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a tracked keyword is talked about far more than over the day before."""
    first = tables.feed_lines(spark, tables_dir).agg(utc_hour(F.min("received_at"))).first()[0]
    return bursts(keyword_hourly_volume(spark, tables_dir), first)
