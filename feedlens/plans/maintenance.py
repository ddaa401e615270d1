"""Keeping the scored table right: appends, merges, deduplication, purges.

Every function takes the name of the scored table (a catalog table) and
rewrites or appends to it.  Rewrites go through
:func:`feedlens.sources.sinks.replace_table`, which writes the new contents
completely before the table is repointed, so readers never see a half
table and a failed run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.parse import parse_lines
from feedlens.plans.common import load_lexicon
from feedlens.plans.jobs import archive_job, schema_job, typed_job
from feedlens.schemas import SCORED_COLUMNS, SCORED_TABLE_FIELDS
from feedlens.sources import tables
from feedlens.sources.messages import decode_messages
from feedlens.sources.sinks import append_existing, append_or_create, replace_table


def _row() -> Column:
    return F.struct(*SCORED_COLUMNS)


def one_per_identity(rows: DataFrame, prefer: Column | None = None) -> DataFrame:
    """One row per non-null ``id_str``; rows with a null ``id_str`` pass as they are.

    Within an identity the row with the greatest ``prefer`` value wins
    (whole-row order breaks ties, so reruns choose the same row).  This is
    a grouped aggregate with map-side partial aggregation, so an identity
    repeated a great many times is collapsed before the shuffle.
    """
    prefer = prefer if prefer is not None else F.lit(0)
    keyed = rows.where(F.col("id_str").isNotNull())
    best = keyed.groupBy("id_str").agg(F.max(F.struct(prefer.alias("_p"), _row().alias("_r"))).alias("_best"))
    chosen = best.select("_best._r.*")
    return chosen.unionByName(rows.where(F.col("id_str").isNull()).select(*SCORED_COLUMNS))


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``id_str`` is not in ``ids``; those with a null one stay out of the
    join, where they would all meet in one task."""
    known = rows.where(F.col("id_str").isNotNull()).join(ids, "id_str", "left_anti")
    return known.select(*SCORED_COLUMNS).unionByName(rows.where(F.col("id_str").isNull()).select(*SCORED_COLUMNS))


def merged_by_identity(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows whose identity the source does not hold, plus the source
    reduced to one row per identity (null identities kept as they are)."""
    incoming = one_per_identity(source.select(*SCORED_COLUMNS))
    ids = source.where(F.col("id_str").isNotNull()).select("id_str").distinct()
    kept = without_ids(target, ids)
    return kept.unionByName(incoming)


def upsert_scored(spark: SparkSession, table: str, source: DataFrame, versions_dir: str) -> DataFrame:
    """Merge ``source`` into ``table`` by ``id_str``, replacing earlier rows
    of the same post.  Running it twice with the same source gives the same
    table."""
    replace_table(spark, table, merged_by_identity(spark.table(table), source), versions_dir)
    return spark.table(table)


def dedupe_scored(spark: SparkSession, table: str, versions_dir: str) -> DataFrame:
    """Rewrite ``table`` with one row per post identity, keeping the row with
    the latest ``created_at`` (null lowest)."""
    created = F.col("created_at")
    prefer = F.struct(created.isNotNull().alias("_known"), created.alias("_t"))
    replace_table(spark, table, one_per_identity(spark.table(table), prefer), versions_dir)
    return spark.table(table)


def deleted_ids(lines: DataFrame) -> DataFrame:
    """Distinct post ids named by delete notices in raw feed lines."""
    notices = parse_lines(lines, fields=["delete"]).where(F.col("kind") == "delete")
    return (notices.select(F.col("post")["delete"]["status"]["id_str"].alias("id_str"))
            .where(F.col("id_str").isNotNull()).distinct())


def purge_deleted(spark: SparkSession, table: str, deleted: DataFrame, versions_dir: str) -> DataFrame:
    """Rewrite ``table`` without the posts in ``deleted`` (exact ``id_str``
    match; rows with a null ``id_str`` stay)."""
    replace_table(spark, table, without_ids(spark.table(table), deleted.select("id_str")), versions_dir)
    return spark.table(table)


# ----------------------------------------------------------------- jobs on a named table

def typed_rows_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = decode_messages(tables.topic_messages(spark, tables_dir))
    return typed_job(messages, load_lexicon(spark, tables_dir), window=None)


def schema_rows_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = decode_messages(tables.topic_messages(spark, tables_dir))
    return schema_job(messages, load_lexicon(spark, tables_dir), SCORED_TABLE_FIELDS)


def append_typed_scores(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Append the typed job's rows for the topic to ``table``, which must exist."""
    append_existing(typed_rows_from_topic(spark, tables_dir), table)
    return spark.table(table)


def append_schema_scores(spark: SparkSession, tables_dir: str, table: str, location: str) -> DataFrame:
    """Append the schema-driven job's rows for the topic to ``table``,
    creating it at ``location`` with the output schema if missing."""
    append_or_create(schema_rows_from_topic(spark, tables_dir), table, location)
    return spark.table(table)


def upsert_topic_scores(spark: SparkSession, tables_dir: str, table: str, versions_dir: str) -> DataFrame:
    """Merge the typed job's rows for the topic into ``table`` by ``id_str``."""
    return upsert_scored(spark, table, typed_rows_from_topic(spark, tables_dir), versions_dir)


def backfill_missing(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Append to ``table`` the archived feed posts that it lacks.

    Identities are compared as exact text.  Of several lines with one identity
    the first is taken; posts without an identity are all taken.
    """
    rows = archive_job(tables.feed_lines(spark, tables_dir), load_lexicon(spark, tables_dir), keep=["line_id"])
    # A line without an identity is its own key, so that such lines don't meet in one task.
    key = [F.coalesce("id_str", F.lit("")).alias("_post"),
           F.when(F.col("id_str").isNull(), F.col("line_id").cast("string")).otherwise("").alias("_line")]
    stored = spark.table(table).where(F.col("id_str").isNotNull()).select(F.col("id_str").alias("_post"), F.lit("").alias("_line"))
    missing = rows.select("*", *key).join(stored, ["_post", "_line"], "left_anti")
    first = missing.groupBy("_post", "_line").agg(F.min_by(_row(), "line_id").alias("_first")).select("_first.*")
    append_existing(first, table)
    return spark.table(table)


def purge_feed_deletes(spark: SparkSession, tables_dir: str, table: str, versions_dir: str) -> DataFrame:
    """Remove from ``table`` every post a feed delete notice names."""
    return purge_deleted(spark, table, deleted_ids(tables.feed_lines(spark, tables_dir)), versions_dir)


# Expected-result SQL (DuckDB, tables registered under their names): the scored
# table after purging the posts named by feed delete notices.
PURGE_DELETED_POSTS_SQL = """
WITH deleted AS (
  SELECT DISTINCT json_extract_string(data, '$.delete.status.id_str') AS id_str FROM feed_lines
  WHERE json_valid(data) AND json_type(data) = 'OBJECT' AND list_contains(json_keys(data), 'delete'))
SELECT * FROM scored_posts s
WHERE s.id_str IS NULL OR s.id_str NOT IN (SELECT id_str FROM deleted WHERE id_str IS NOT NULL)
"""
