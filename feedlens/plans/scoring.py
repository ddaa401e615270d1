"""Runnable scoring jobs over the project's tables.

Each function reads its inputs from ``tables_dir``, runs one of the jobs in
:mod:`feedlens.plans.jobs`, writes what the deployed job writes (the topic
folder, the scored table) under the shared work folder, and returns the
rows it wrote, read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.common import job_table, load_keywords, load_lexicon, log, report_metrics
from feedlens.plans.jobs import archive_job, ingest_job, schema_job, typed_job
from feedlens.schemas import SCORED_SCHEMA, SCORED_TABLE_FIELDS, load_field_list
from feedlens.sources import tables
from feedlens.sources.messages import decode_messages
from feedlens.sources.sinks import append_existing, append_or_create, create_table, publish_raw
from feedlens.workspace import new_run_dir


def ingest_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select on-topic English posts with long text from the raw feed and
    republish each payload unchanged to a topic folder of text files.

    The accepted lines are written once, with their ids, to a Parquet ledger
    beside the topic; the topic files are then written from the ledger, so
    the feed is parsed a single time.  Returns the ledger ``(line_id,
    value)``; the numbers of accepted and rejected lines are logged.
    """
    lines = tables.feed_lines(spark, tables_dir)
    seen, kept = Observation("ingest_lines"), Observation("ingest_accepted")
    accepted = ingest_job(lines, load_keywords(spark, tables_dir), observation=seen)
    run = new_run_dir(spark, "ingest_feed_batch")
    accepted.observe(kept, F.count(F.lit(1)).alias("accepted")).write.mode("errorifexists").parquet(f"{run}/ledger")
    ledger = spark.read.parquet(f"{run}/ledger")
    publish_raw(ledger, f"{run}/topic")
    total = report_metrics(seen, "ingest_feed_batch").get("lines", 0)
    n_accepted = report_metrics(kept, "ingest_feed_batch").get("accepted", 0)
    log.info("ingest_feed_batch: accepted %d, rejected %d", n_accepted, total - n_accepted)
    return ledger


def read_field_list(spark: SparkSession, path: str) -> list:
    """A run-time field list (JSON array of ``{name, type, fields?}``) read
    from a file on any storage Spark can read."""
    return load_field_list(spark.read.text(path, wholetext=True).first()[0])


def score_posts_schema_driven(spark: SparkSession, tables_dir: str, schema_file: str | None = None) -> DataFrame:
    """Schema-driven scoring of the topic into a scored table created on
    first use; malformed payloads are counted and dropped.

    ``schema_file`` holds the field list to parse and project with; by
    default the scored table's own layout is used.
    """
    fields = read_field_list(spark, schema_file) if schema_file else SCORED_TABLE_FIELDS
    messages = decode_messages(tables.topic_messages(spark, tables_dir))
    seen = Observation("schema_job")
    rows = schema_job(messages, load_lexicon(spark, tables_dir), fields, observation=seen)
    name, location = job_table(spark, "scored_schema")
    append_or_create(rows, name, location)
    report_metrics(seen, "score_posts_schema_driven")
    return spark.table(name)


def score_posts_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scoring of the topic, appended to a scored table that must
    exist (it is provisioned here from the output schema first)."""
    messages = decode_messages(tables.topic_messages(spark, tables_dir))
    seen = Observation("typed_job")
    rows = typed_job(messages, load_lexicon(spark, tables_dir), observation=seen)
    name, location = job_table(spark, "scored_typed")
    create_table(spark, name, location, SCORED_SCHEMA)
    append_existing(rows, name)
    report_metrics(seen, "score_posts_typed")
    return spark.table(name)


def backfill_feed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the archived raw feed with the schema-driven rules (no keyword,
    language or extended-text gate), creating the table if missing."""
    seen = Observation("backfill")
    rows = archive_job(tables.feed_lines(spark, tables_dir), load_lexicon(spark, tables_dir), seen)
    name, location = job_table(spark, "scored_backfill")
    append_or_create(rows, name, location)
    report_metrics(seen, "backfill_feed_archive")
    return spark.table(name)


def _publish_selection(spark: SparkSession, tables_dir: str, label: str) -> str:
    lines = tables.feed_lines(spark, tables_dir)
    accepted = ingest_job(lines, load_keywords(spark, tables_dir))
    topic = f"{new_run_dir(spark, label)}/topic"
    publish_raw(accepted, topic)
    return topic


def feed_to_table_schema_driven(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest selection into a topic folder, then schema-driven scoring of
    that folder into the scored table: the deployed system end to end."""
    topic = _publish_selection(spark, tables_dir, "feed_to_table_schema_driven")
    messages = spark.read.text(topic)
    rows = schema_job(messages, load_lexicon(spark, tables_dir), SCORED_TABLE_FIELDS)
    name, location = job_table(spark, "scored_feed_schema")
    append_or_create(rows, name, location)
    return spark.table(name)


def feed_to_table_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest selection into a topic folder, then the typed job into an
    existing scored table."""
    topic = _publish_selection(spark, tables_dir, "feed_to_table_typed")
    messages = spark.read.text(topic)
    rows = typed_job(messages, load_lexicon(spark, tables_dir))
    name, location = job_table(spark, "scored_feed_typed")
    create_table(spark, name, location, SCORED_SCHEMA)
    append_existing(rows, name)
    return spark.table(name)
