"""Upkeep of the scored table: deleted posts, unusable rows, repeats, storage by day.

The table is a live one (:mod:`feedlens.sources.live_tables`), so scoring streams
go on appending to it while upkeep runs, and readers see each run's result as a
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_day
from feedlens.operators.scoring import Lexicon
from feedlens.plans.common import log, report_metrics
from feedlens.plans.jobs import typed_job
from feedlens.plans.maintenance import one_per_identity
from feedlens.schemas import SCORED_COLUMNS
from feedlens.sources import live_tables
from feedlens.streaming.runner import run_until_caught_up
from feedlens.workspace import materialize


def with_day(rows: DataFrame) -> DataFrame:
    """Scored rows with ``day``, the UTC date of the post."""
    return rows.select(*SCORED_COLUMNS, utc_day("created_at").alias("day"))


def create_scored(spark: SparkSession, table: str, folder: str, rows: DataFrame) -> None:
    """Create live table ``table`` of scored rows, stored by day."""
    live_tables.create(spark, table, folder, with_day(rows), "day")


def unusable(rows: DataFrame) -> Column:
    """Why a scored row can't be used; null for one that can."""
    score, magnitude = rows["sentiment"]["score"], rows["sentiment"]["magnitude"]
    return (F.when(rows["id_str"].isNull(), "no identity")
            .when(score.isNull() | F.isnan(score) | (F.abs(score) > 1), "score outside [-1, 1]")
            .when(magnitude.isNull() | F.isnan(magnitude) | (magnitude < 0), "magnitude missing or below 0"))


def maintain(spark: SparkSession, table: str, deleted: DataFrame) -> dict[str, int]:
    """One upkeep run on live table ``table``; returns how many rows each step removed.

    First go the posts in ``deleted`` (distinct ``id_str``), then unusable rows,
    which are set aside with a ``reason`` (:func:`quarantine`), then all but the
    latest row of each post.  A second run finds nothing to do.
    """
    seen = {k: Observation(k) for k in ("read", "bad", "bad_left", "good_left", "kept")}
    n = F.count(F.lit(1)).alias("n")

    def clean(present: DataFrame, folder: str) -> DataFrame:
        # Kept, since both joins need them and they may come from parsing a whole feed.
        gone = materialize(deleted, f"{folder}/deleted")
        tagged = present.withColumn("reason", unusable(present))
        bad = tagged.where("reason is not null").observe(seen["bad"], n)
        named = bad.where("id_str is not null").join(gone, "id_str", "left_anti").select(*bad.columns)
        # Rows without an identity stay out of the join, where all would meet in one task.
        (named.unionByName(tagged.where("id_str is null")).observe(seen["bad_left"], n)
         .write.parquet(f"{folder}/quarantine"))
        good = tagged.observe(seen["read"], n).where("reason is null").join(gone, "id_str", "left_anti")
        latest = one_per_identity(good.observe(seen["good_left"], n), F.struct("created_at"))
        return with_day(latest).observe(seen["kept"], n)

    live_tables.rewrite(spark, table, clean)
    found = {k: report_metrics(o, "upkeep").get("n", 0) for k, o in seen.items()}
    removed = {"deleted": found["read"] - found["good_left"] - found["bad_left"], "set_aside": found["bad_left"],
               "repeated": found["good_left"] - found["kept"]}
    log.info("upkeep of %s removed %s", table, removed)
    return removed


def quarantine(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows that all upkeep runs of ``table`` set aside, each with its ``reason``; None before the first run."""
    return live_tables.beside(spark, table, "quarantine")


def start_scoring(spark: SparkSession, messages: DataFrame, lexicon: Lexicon, table: str, checkpoint: str,
                  deleted: DataFrame | None = None, upkeep_every: int = 0, interval: str | None = None):
    """Typed scoring of a message stream appended to live table ``table``.

    With ``upkeep_every`` the stream itself runs upkeep after each so many
    micro-batches, from ``deleted``.  Any other job may run it at any time.
    """
    append = live_tables.stream_appender(spark, table, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        if upkeep_every and (batch_id + 1) % upkeep_every == 0:
            maintain(spark, table, deleted)

    rows = with_day(typed_job(messages, lexicon, window=None))
    return run_until_caught_up(rows.writeStream.foreachBatch(run), checkpoint, interval)
