"""Bringing stored posts up to date: present sentiment, present counters.

Both jobs write the new contents whole before the table switches to them, and
change nothing when they run again on the same input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import feed_timestamp
from feedlens.functions.jsontext import is_object, top_level_keys
from feedlens.functions.text import whole_number
from feedlens.operators.parse import line_kind
from feedlens.operators.scoring import Lexicon, neutral_on_failure, score_sentiment
from feedlens.operators.staging import compute_once
from feedlens.plans.common import load_lexicon
from feedlens.schemas import FEED_POST_SCHEMA, JSON_OPTIONS, counters_as_text, prune_schema
from feedlens.sources import tables
from feedlens.sources.messages import utf8_text
from feedlens.sources.sinks import replace_table

COUNTERS = ("retweet_count", "favorite_count", "reply_count", "quote_count")
SIGHTED_POST_SCHEMA = counters_as_text(prune_schema(FEED_POST_SCHEMA, [
    "created_at", "id_str", *COUNTERS, "retweeted_status", "quoted_status"]))


def rescore(spark: SparkSession, table: str, lexicon: Lexicon, versions_dir: str) -> DataFrame:
    """Score all rows of ``table`` anew from their long text, ``{0, 0}`` without one."""
    rows = score_sentiment(spark.table(table), F.col("extended_tweet")["full_text"], lexicon)
    replace_table(spark, table, neutral_on_failure(rows), versions_dir)
    return spark.table(table)


def sightings(texts: DataFrame) -> DataFrame:
    """The latest counters known of each post: ``id_str, seen`` (its time and the counters).

    ``texts`` has raw JSON in ``value``.  A post is seen when it comes itself and when
    another retweets or quotes it; the time is that of the post that came.  Sightings
    that lack a counter don't count.  Of several at one time the greatest counters hold.
    """
    def inner(raw: Column) -> Column:
        return F.when(is_object(raw), F.from_json(raw, SIGHTED_POST_SCHEMA, JSON_OPTIONS))

    p = F.col("post")
    outer = compute_once(texts, keys=top_level_keys("value"), post=F.from_json("value", SIGHTED_POST_SCHEMA, JSON_OPTIONS))
    outer = compute_once(outer.where(line_kind(F.col("value"), F.col("keys")) == "post"), counted_at=feed_timestamp(p["created_at"]))
    within = compute_once(outer.where(F.col("counted_at").isNotNull()).select("counted_at", "post"),
                          _rt=inner(p["retweeted_status"]), _qt=inner(p["quoted_status"]))
    within = compute_once(within, _rt_qt=inner(F.col("_rt")["quoted_status"]))
    each = within.select("counted_at", F.explode(F.array("post", "_rt", "_qt", "_rt_qt")).alias("s"))
    s = F.col("s")
    # Blank text spells no number here.
    seen = each.select(s["id_str"].alias("id_str"), "counted_at", *[
        F.when(F.regexp_like(s[c], F.lit("[0-9]")), whole_number(s[c])).alias(c) for c in COUNTERS]).dropna()
    return seen.groupBy("id_str").agg(F.max(F.struct("counted_at", *COUNTERS)).alias("seen"))


def refresh_counters(spark: SparkSession, table: str, seen: DataFrame, versions_dir: str) -> DataFrame:
    """Give the rows of ``table`` the counters of their post's latest sighting and its time, ``counted_at``.

    The column is added if the table lacks it.  Counters that an earlier run took from
    a later sighting stay, so runs may come in any order and need only new input.
    """
    if "counted_at" not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (counted_at TIMESTAMP)")
    rows = spark.table(table)
    # Rows without an identity stay out of the join, where they would all meet in one task.
    known = rows.where(F.col("id_str").isNotNull()).join(seen, "id_str", "left")
    stored = F.when(F.col("counted_at").isNotNull(), F.struct("counted_at", *COUNTERS))
    latest = compute_once(known, _latest=F.greatest("seen", stored))
    fresh = latest.select(*[F.coalesce(F.col("_latest")[c], F.col(c)).alias(c) if c in ("counted_at", *COUNTERS) else F.col(c)
                            for c in rows.columns])
    replace_table(spark, table, fresh.unionByName(rows.where(F.col("id_str").isNull())), versions_dir)
    return spark.table(table)


def rescore_table(spark: SparkSession, tables_dir: str, table: str, versions_dir: str) -> DataFrame:
    """Score ``table`` anew with the present lexicon."""
    return rescore(spark, table, load_lexicon(spark, tables_dir), versions_dir)


def refresh_table_counters(spark: SparkSession, tables_dir: str, table: str, versions_dir: str) -> DataFrame:
    """Refresh the counters of ``table`` from the feed and the topic."""
    texts = tables.feed_lines(spark, tables_dir).select(F.col("data").alias("value")).unionByName(
        tables.topic_messages(spark, tables_dir).select(utf8_text("payload").alias("value")))
    return refresh_counters(spark, table, sightings(texts), versions_dir)
