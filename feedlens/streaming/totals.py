"""Dashboard totals that follow a scored table without counting it again.

Stored are counts and sums per minute, hour and day, for all posts (null keyword)
and for each tracked keyword.  They add up, so new rows are summarised alone and
then added to what is stored, however late they come.  The view that readers use
names the last batch of each stream it includes: a batch that is repeated after a
failure is passed over, and readers always find whole totals.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_hour, utc_midnight, utc_minute
from feedlens.operators.keywords import KeywordSet, keywords_in_text
from feedlens.sources.sinks import show_version, shown_batches
from feedlens.streaming.runner import run_until_caught_up

COUNTS = ("n_posts", "n_positive", "n_negative", "n_neutral")
SUMS = ("n_score", "sum_score", "n_magnitude", "sum_magnitude")


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("level", "window_start", "keyword").agg(*[F.sum(c).alias(c) for c in COUNTS + SUMS])


def totals_of(scored: DataFrame, keywords: KeywordSet) -> DataFrame:
    """Counts and sums of scored rows per level, window and keyword.

    Rows are reduced to minutes first; hours and days come from those.
    """
    text = F.coalesce(F.col("extended_tweet")["full_text"], F.col("text"))
    rows = keywords_in_text(scored.where(F.col("created_at").isNotNull()).select("created_at", "text", "extended_tweet", "sentiment"),
                            text, keywords)
    score, magnitude = F.col("sentiment")["score"], F.col("sentiment")["magnitude"]
    all_and_each = F.concat(F.array(F.lit(None).cast("string")), F.col("matched"))
    minutes = (rows.select(utc_minute("created_at").alias("minute"), "sentiment", F.explode(all_and_each).alias("keyword"))
               .groupBy("minute", "keyword")
               .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(score > 0).alias("n_positive"),
                    F.count_if(score < 0).alias("n_negative"), F.count_if(score == 0).alias("n_neutral"),
                    F.count(score).alias("n_score"), F.sum(score).alias("sum_score"),
                    F.count(magnitude).alias("n_magnitude"), F.sum(magnitude).alias("sum_magnitude")))
    levels = F.inline(F.array(*[F.struct(F.lit(name).alias("level"), start.alias("window_start")) for name, start in (
        ("minute", F.col("minute")), ("hour", utc_hour("minute")), ("day", utc_midnight("minute")))]))
    return _added_up(minutes.select("keyword", *COUNTS, *SUMS, levels))


def create_totals(scored: DataFrame, keywords: KeywordSet, view: str, versions_dir: str) -> None:
    """Store the totals of an existing scored table and let ``view`` show them."""
    show_version(scored.sparkSession, view, totals_of(scored, keywords), versions_dir)


def add_batch(rows: DataFrame, keywords: KeywordSet, view: str, versions_dir: str, stream: str, batch_id: int) -> None:
    """Add the rows of one micro-batch to the stored totals, once only."""
    spark = rows.sparkSession
    included = shown_batches(spark, view)
    if included.get(stream, -1) >= batch_id:
        return
    together = _added_up(spark.table(view).unionByName(totals_of(rows, keywords)))
    show_version(spark, view, together, versions_dir, included | {stream: batch_id})


def start_totals(rows: DataFrame, keywords: KeywordSet, view: str, versions_dir: str, checkpoint: str, interval: str | None = None):
    """Add streamed scored rows to the totals that ``view`` shows (see :func:`create_totals`)."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, keywords, view, versions_dir, stream, batch_id)

    return run_until_caught_up(rows.writeStream.foreachBatch(add), checkpoint, interval)


def read_totals(spark: SparkSession, view: str) -> DataFrame:
    """The stored totals with averages in place of sums."""
    return spark.table(view).select("level", "window_start", "keyword", *COUNTS, *[
        F.try_divide(f"sum_{c}", f"n_{c}").alias(f"avg_{c}") for c in ("score", "magnitude")])
