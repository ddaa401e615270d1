"""Runnable streaming jobs over the project's tables.

Each function reads a table of ``tables_dir`` as a stream, runs the
streaming job until it has caught up with everything available, and
returns what its sink holds afterwards.  Checkpoints and sinks live in a
fresh folder under the shared work folder, so a run never appends to an
earlier run's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.common import job_table, load_keywords, load_lexicon
from feedlens.plans.maintenance import backfill_missing
from feedlens.plans.jobs import typed_job
from feedlens.schemas import SCORED_SCHEMA
from feedlens.sources import tables
from feedlens.sources.messages import decode_messages, read_text_stream
from feedlens.sources.sinks import create_table
from feedlens.streaming import jobs, totals
from feedlens.streaming.sources import table_stream
from feedlens.workspace import new_run_dir


def ingest_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed selection run continuously: accepted lines go to a ledger and
    their payloads, unchanged, to the topic folder of text files."""
    run = new_run_dir(spark, "ingest_stream")
    lines = table_stream(spark, tables_dir, "feed_lines")
    jobs.start_ingest(lines, load_keywords(spark, tables_dir), f"{run}/ledger", f"{run}/checkpoints/ingest")
    jobs.start_publish(spark, f"{run}/ledger", f"{run}/topic", f"{run}/checkpoints/publish")
    return spark.read.schema(jobs.LEDGER_SCHEMA).parquet(f"{run}/ledger")


def score_posts_schema_driven_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-driven scoring of the topic read as a stream, appended to a
    scored table created on first use."""
    run = new_run_dir(spark, "schema_stream")
    messages = decode_messages(table_stream(spark, tables_dir, "topic_messages"))
    name, location = job_table(spark, "scored_schema_stream")
    jobs.start_schema_scoring(messages, load_lexicon(spark, tables_dir), name, location, f"{run}/checkpoint")
    return spark.table(name)


def score_posts_typed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scoring of the topic read as a stream, appended to an existing
    scored table (provisioned here from the output schema first)."""
    run = new_run_dir(spark, "typed_stream")
    messages = decode_messages(table_stream(spark, tables_dir, "topic_messages"))
    name, location = job_table(spark, "scored_typed_stream")
    create_table(spark, name, location, SCORED_SCHEMA)
    jobs.start_typed_scoring(spark, messages, load_lexicon(spark, tables_dir), name, f"{run}/checkpoint")
    return spark.table(name)


def feed_to_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed system as two streams: feed selection into the topic
    folder, then schema-driven scoring of that folder into the table."""
    run = new_run_dir(spark, "feed_to_table_stream")
    lines = table_stream(spark, tables_dir, "feed_lines")
    jobs.start_ingest(lines, load_keywords(spark, tables_dir), f"{run}/ledger", f"{run}/checkpoints/ingest")
    jobs.start_publish(spark, f"{run}/ledger", f"{run}/topic", f"{run}/checkpoints/publish")
    messages = read_text_stream(spark, f"{run}/topic")
    name, location = job_table(spark, "scored_feed_stream")
    jobs.start_schema_scoring(messages, load_lexicon(spark, tables_dir), name, location,
                              f"{run}/checkpoints/scoring")
    return spark.table(name)


def outcome_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-outcome message totals kept up to date while the topic streams in."""
    run = new_run_dir(spark, "outcome_stream")
    messages = decode_messages(table_stream(spark, tables_dir, "topic_messages"))
    counts, _ = job_table(spark, "outcome_totals")
    jobs.start_outcome_counts(messages, load_keywords(spark, tables_dir), counts, f"{run}/totals", f"{run}/checkpoint")
    return spark.table(counts)


def fill_live_and_backfill(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Complete ``table``, which must exist: append the topic's typed rows as a
    stream, then in batch the archived posts that it still lacks."""
    run = new_run_dir(spark, "fill_stream")
    messages = decode_messages(table_stream(spark, tables_dir, "topic_messages"))
    jobs.start_typed_scoring(spark, messages, load_lexicon(spark, tables_dir), table, f"{run}/checkpoint")
    return backfill_missing(spark, tables_dir, table)


def keep_dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the scored table kept in step as the topic's typed rows stream in."""
    run, keywords = new_run_dir(spark, "dashboard"), load_keywords(spark, tables_dir)
    view, _ = job_table(spark, "dashboard_totals")
    totals.create_totals(tables.scored_posts(spark, tables_dir), keywords, view, f"{run}/totals")
    messages = decode_messages(table_stream(spark, tables_dir, "topic_messages"))
    rows = typed_job(messages, load_lexicon(spark, tables_dir), window=None)
    totals.start_totals(rows, keywords, view, f"{run}/totals", f"{run}/checkpoint")
    return totals.read_totals(spark, view)


def sentiment_by_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-minute sentiment of the typed job's rows, each window
    appended once when a ten-minute watermark closes it; at the end of the
    replay the still-open windows are closed from the same stored rows."""
    run = new_run_dir(spark, "minute_stream")
    lexicon = load_lexicon(spark, tables_dir)
    messages = decode_messages(table_stream(spark, tables_dir, "topic_messages"))
    scored, summary = f"{run}/scored", f"{run}/summary"
    jobs.start_scored_times(messages, lexicon, scored, f"{run}/checkpoints/scored")
    rows = spark.read.parquet(scored)
    jobs.start_row_summary(spark.readStream.schema(rows.schema).parquet(scored), summary, f"{run}/checkpoints/summary")
    jobs.close_open_windows(spark, rows, summary)
    return jobs.read_minute_summary(spark, summary)
