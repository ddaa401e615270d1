"""The streaming jobs: ingest, scoring, loss accounting and live summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.aggregate import sentiment_measures
from feedlens.operators.keywords import KeywordSet
from feedlens.operators.scoring import Lexicon
from feedlens.plans.jobs import ingest_job, schema_job, typed_job
from feedlens.plans.topic_reports import PROCESSING_OUTCOMES, tag_outcomes
from feedlens.schemas import SCORED_COLUMNS, SCORED_TABLE_FIELDS
from feedlens.sources.sinks import TableMissingError, batch_appender, create_table, show_version
from feedlens.streaming.runner import run_until_caught_up

LEDGER_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])


# ----------------------------------------------------------------- ingest

def start_ingest(lines: DataFrame, keywords: KeywordSet, ledger: str, checkpoint: str,
                 languages: Sequence[str] = ("en",), interval: str | None = None):
    """Accepted feed lines ``(line_id, value)`` into a Parquet ledger folder.

    The file sink records each committed micro-batch in its log, so readers
    of the ledger (and a restarted query) see every accepted line once.
    """
    accepted = ingest_job(lines, keywords, languages, observation="ingest_lines").observe(
        "ingest_accepted", F.count(F.lit(1)).alias("accepted"))
    writer = accepted.writeStream.format("parquet").option("path", ledger)
    return run_until_caught_up(writer, checkpoint, interval)


def start_publish(spark: SparkSession, ledger: str, topic: str, checkpoint: str, interval: str | None = None):
    """Republish ledger payloads unchanged to the topic folder of text files."""
    payloads = spark.readStream.schema(LEDGER_SCHEMA).parquet(ledger).select("value")
    writer = payloads.writeStream.format("text").option("path", topic)
    return run_until_caught_up(writer, checkpoint, interval)


# ----------------------------------------------------------------- scoring

def start_schema_scoring(messages: DataFrame, lexicon: Lexicon, table: str, location: str, checkpoint: str,
                         text_col: str = "value", interval: str | None = None):
    """Schema-driven scoring appended to ``table`` (created at ``location``
    on first use); malformed payloads are counted in the query progress."""
    rows = schema_job(messages, lexicon, SCORED_TABLE_FIELDS, text_col=text_col, observation="schema_messages")
    rows = rows.observe("schema_rows", F.count(F.lit(1)).alias("rows"))
    rows = rows.select(*SCORED_COLUMNS)
    spark = rows.sparkSession
    create_table(spark, table, location, rows.schema)
    writer = rows.writeStream.foreachBatch(batch_appender(spark, table, checkpoint))
    return run_until_caught_up(writer, checkpoint, interval)


def start_typed_scoring(spark: SparkSession, messages: DataFrame, lexicon: Lexicon, table: str,
                        checkpoint: str, text_col: str = "value", interval: str | None = None):
    """Typed scoring appended to an existing ``table``; never creates it."""
    if not spark.catalog.tableExists(table):
        raise TableMissingError(f"table {table} does not exist; this job never creates it")
    rows = typed_job(messages, lexicon, text_col=text_col, observation="typed_messages")
    writer = rows.select(*SCORED_COLUMNS).writeStream.foreachBatch(batch_appender(spark, table, checkpoint))
    return run_until_caught_up(writer, checkpoint, interval)


# ----------------------------------------------------------------- loss accounting

def outcome_totals(messages: DataFrame, keywords: KeywordSet) -> DataFrame:
    """Running per-outcome totals of decoded messages (one wide row)."""
    tagged = tag_outcomes(messages, keywords)
    return tagged.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in PROCESSING_OUTCOMES])


def stacked_totals(wide: DataFrame) -> DataFrame:
    parts = ", ".join(f"'{o}', `{o}`" for o in PROCESSING_OUTCOMES)
    return wide.selectExpr(f"stack({len(PROCESSING_OUTCOMES)}, {parts}) as (outcome, n)")


def start_outcome_counts(messages: DataFrame, keywords: KeywordSet, totals: str, versions_dir: str, checkpoint: str,
                         interval: str | None = None):
    """Keep per-outcome totals up to date as batches arrive; the view ``totals`` shows them.

    The totals live in the query's state (so they survive restarts); each
    micro-batch writes the current figures to a folder of its own and then
    switches the view to it, so readers always find whole totals and a replayed
    batch is harmless.
    """
    def write_totals(batch: DataFrame, batch_id: int) -> None:
        show_version(batch.sparkSession, totals, stacked_totals(batch).coalesce(1), versions_dir)

    writer = outcome_totals(messages, keywords).writeStream.outputMode("complete").foreachBatch(write_totals)
    return run_until_caught_up(writer, checkpoint, interval)


# ----------------------------------------------------------------- live summaries

def minute_summary(rows: DataFrame, watermark: str = "10 minutes", duration: str = "1 minute") -> DataFrame:
    """Per-window post count and sentiment mix under an event-time watermark."""
    s = F.col("sentiment")
    grouped = (rows.withWatermark("created_at", watermark)
               .groupBy(F.window("created_at", duration).alias("w"))
               .agg(*sentiment_measures(s["score"], s["magnitude"])))
    return grouped.select(F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"),
                          "n_posts", "n_positive", "n_negative", "n_neutral", "avg_score", "avg_magnitude")


def start_minute_summary(messages: DataFrame, lexicon: Lexicon, summary_path: str, checkpoint: str,
                         watermark: str = "10 minutes", text_col: str = "value", interval: str | None = None):
    """Typed rows summarised per one-minute window; each window is appended
    once, when the watermark passes its end, and never revised.

    The stream writes ``<summary_path>/emitted`` through the file sink; read
    the summary with :func:`read_minute_summary`.
    """
    return start_row_summary(typed_job(messages, lexicon, text_col=text_col, window=None), summary_path, checkpoint,
                             watermark, interval)


def start_scored_times(messages: DataFrame, lexicon: Lexicon, path: str, checkpoint: str, text_col: str = "value",
                       interval: str | None = None):
    """Time and sentiment of each typed row into a Parquet folder, for
    summaries that read them more than once."""
    rows = typed_job(messages, lexicon, text_col=text_col, window=None).select("created_at", "sentiment")
    return run_until_caught_up(rows.writeStream.format("parquet").option("path", path), checkpoint, interval)


def start_row_summary(rows: DataFrame, summary_path: str, checkpoint: str, watermark: str = "10 minutes",
                      interval: str | None = None):
    """:func:`start_minute_summary` for rows that are already scored."""
    writer = minute_summary(rows, watermark).writeStream.outputMode("append").format("parquet") \
        .option("path", f"{summary_path}/emitted")
    return run_until_caught_up(writer, checkpoint, interval)


def close_open_windows(spark: SparkSession, rows: DataFrame, summary_path: str) -> None:
    """At the end of a bounded replay, add the windows the watermark has not
    closed yet.

    ``rows`` are the summarised rows read as a batch.  Windows already
    emitted are left as they are; the rest are computed from all rows and
    written to ``<summary_path>/closed`` (a folder of its own, because
    readers of a file-sink folder only see the files its log committed).
    """
    emitted = spark.read.parquet(f"{summary_path}/emitted").select("window_start")
    batch = minute_summary_batch(rows)
    batch.join(emitted, "window_start", "left_anti").write.mode("overwrite").parquet(f"{summary_path}/closed")


def read_minute_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The per-minute summary: windows the stream emitted plus those closed
    at the end of a bounded replay."""
    emitted = spark.read.parquet(f"{summary_path}/emitted")
    try:
        closed = spark.read.schema(emitted.schema).parquet(f"{summary_path}/closed")
    except Exception:
        return emitted
    return emitted.unionByName(closed)


def minute_summary_batch(rows: DataFrame, duration: str = "1 minute") -> DataFrame:
    s = F.col("sentiment")
    grouped = rows.groupBy(F.window("created_at", duration).alias("w")).agg(
        *sentiment_measures(s["score"], s["magnitude"]))
    return grouped.select(F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"),
                          "n_posts", "n_positive", "n_negative", "n_neutral", "avg_score", "avg_magnitude")
