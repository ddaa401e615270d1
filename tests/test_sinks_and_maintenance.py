"""Sinks and table maintenance: round trips, guards and idempotence."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.plans import maintenance
from feedlens.schemas import SCORED_COLUMNS, SCORED_SCHEMA
from feedlens.sources import tables
from feedlens.sources.sinks import (TableMissingError, append_existing, append_or_create, create_table, flatten,
                                    read_archive, replace_table)
from tests.conftest import data_dir
from tests.helpers import bag


def _scratch():
    return tempfile.mkdtemp(prefix="feedlens-sink-")


def _seed(spark, folder, name):
    loc = os.path.join(_scratch(), "t")
    tables.scored_posts(spark, folder).write.option("path", loc).saveAsTable(name)
    return os.path.join(os.path.dirname(loc), "versions")


def test_append_existing_refuses_a_missing_table(spark):
    df = tables.scored_posts(spark, data_dir("odd"))
    with pytest.raises(TableMissingError):
        append_existing(df, "no_such_scored_table")
    assert not spark.catalog.tableExists("no_such_scored_table")


def test_append_or_create_creates_with_the_output_schema(spark):
    df = tables.scored_posts(spark, data_dir("odd"))
    name = "created_by_append"
    append_or_create(df, name, os.path.join(_scratch(), "t"))
    append_or_create(df, name, os.path.join(_scratch(), "unused"))
    assert spark.table(name).schema == SCORED_SCHEMA
    assert spark.table(name).count() == 2 * df.count()


def test_create_then_append_keeps_table_order(spark):
    name = "ordered_table"
    create_table(spark, name, os.path.join(_scratch(), "t"))
    df = tables.scored_posts(spark, data_dir("odd"))
    append_existing(df.select(*reversed(SCORED_COLUMNS)), name)
    assert bag(spark.table(name).collect()) == bag(df.collect())


def test_upsert_is_idempotent_and_replaces_by_identity(spark):
    folder = data_dir("odd")
    name = "upsert_target"
    versions = _seed(spark, folder, name)
    once = bag(maintenance.upsert_topic_scores(spark, folder, name, versions).collect())
    twice = bag(maintenance.upsert_topic_scores(spark, folder, name, versions).collect())
    assert once == twice
    source = maintenance.typed_rows_from_topic(spark, folder).collect()
    source_ids = {r["id_str"] for r in source if r["id_str"] is not None}
    result = spark.table(name).collect()
    ids = Counter(r["id_str"] for r in result if r["id_str"] in source_ids)
    assert all(n == 1 for n in ids.values()) and set(ids) == source_ids
    old = tables.scored_posts(spark, folder).collect()
    kept = [r for r in old if r["id_str"] is None or r["id_str"] not in source_ids]
    assert bag(kept) <= bag(result)


def test_dedupe_keeps_latest_row_per_identity(spark):
    folder = data_dir("odd")
    name = "dedupe_target"
    versions = _seed(spark, folder, name)
    out = maintenance.dedupe_scored(spark, name, versions).collect()
    old = tables.scored_posts(spark, folder).collect()
    ids = Counter(r["id_str"] for r in out if r["id_str"] is not None)
    assert set(ids.values()) == {1} and set(ids) == {r["id_str"] for r in old if r["id_str"] is not None}
    latest = {}
    for r in old:
        if r["id_str"] is not None:
            key = (r["created_at"] is not None, r["created_at"] or 0)
            latest[r["id_str"]] = max(latest.get(r["id_str"], key), key, key=lambda k: (k[0], str(k[1])))
    for r in out:
        if r["id_str"] is not None:
            assert (r["created_at"] is not None) == latest[r["id_str"]][0]
    assert Counter(r["id_str"] is None for r in out)[True] == Counter(r["id_str"] is None for r in old)[True]


def test_replace_table_failure_leaves_table_unchanged(spark):
    folder = data_dir("odd")
    name = "replace_target"
    versions = _seed(spark, folder, name)
    before = bag(spark.table(name).collect())
    bad = spark.table(name).withColumn("id", F.expr("raise_error('boom')").cast("bigint"))
    with pytest.raises(Exception):
        replace_table(spark, name, bad, versions)
    assert bag(spark.table(name).collect()) == before


def test_purge_removes_deleted_posts(spark):
    folder = data_dir("odd")
    name = "purge_target"
    versions = _seed(spark, folder, name)
    deleted = {r["id_str"] for r in maintenance.deleted_ids(tables.feed_lines(spark, folder)).collect()}
    out = maintenance.purge_feed_deletes(spark, folder, name, versions).collect()
    old = tables.scored_posts(spark, folder).collect()
    assert bag(out) == bag([r for r in old if r["id_str"] is None or r["id_str"] not in deleted])


def test_read_archive_matches_written_schema(spark):
    path = os.path.join(_scratch(), "archive")
    from feedlens.sources.sinks import archive_by_day

    archive_by_day(tables.scored_posts(spark, data_dir("odd")), path)
    assert read_archive(spark, path).columns == SCORED_COLUMNS + ["day"]


def test_bucketed_table_keeps_buckets_and_merges_without_shuffling_it(spark):
    from feedlens.sources.sinks import table_buckets

    folder = data_dir("odd")
    name = "bucketed_target"
    root = _scratch()
    create_table(spark, name, os.path.join(root, "t"), buckets=4)
    append_existing(tables.scored_posts(spark, folder), name)
    assert table_buckets(spark, name) == (4, ["id_str"])
    before = bag(spark.table(name).collect())
    maintenance.dedupe_scored(spark, name, os.path.join(root, "versions"))
    assert table_buckets(spark, name) == (4, ["id_str"])
    after = spark.table(name).collect()
    assert bag(after) <= before
    ids = spark.createDataFrame([("x",)], "id_str string")
    joined = spark.table(name).join(ids.repartition(3), "id_str", "left_anti")
    joined.createOrReplaceTempView("bucketed_merge")
    with_no_broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM bucketed_merge").collect()[0][0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_no_broadcast)
    tree = plan.split("\n\n")[0]
    # Only the small side is exchanged; the bucketed table is scanned in place.
    assert tree.count("Exchange") >= 1
    scan_branch = tree.split("SortMergeJoin")[1].split("Exchange")[0]
    assert "Scan parquet spark_catalog.default.bucketed_target" in scan_branch
