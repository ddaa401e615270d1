"""Upkeep of a table that goes on growing; all rows are made up for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.operators.scoring import Lexicon
from feedlens.plans import maintenance, upkeep
from feedlens.plans.jobs import typed_job
from feedlens.schemas import SCORED_COLUMNS
from feedlens.sources import live_tables, tables
from feedlens.sources.messages import decode_messages
from feedlens.streaming.sources import table_stream
from tests import pymodel as pm
from tests.conftest import data_dir
from tests.helpers import bag, plain


def ids(spark, name):
    return sorted(r.id for r in spark.table(name).collect())


def test_batches_and_rewrites_meet_without_loss_or_repeats(spark, tmp_path):
    live_tables.create(spark, "live_numbers", str(tmp_path), spark.range(3))
    live_tables.append(spark.range(10, 12), "live_numbers", "s", 0)

    def arrives_meanwhile(rows, folder):
        live_tables.append(spark.range(20, 22), "live_numbers", "s", 1)
        return rows.where("id <> 1")

    live_tables.rewrite(spark, "live_numbers", arrives_meanwhile)
    assert ids(spark, "live_numbers") == [0, 2, 10, 11, 20, 21]
    # Both batches again: the first is part of the new version, the second still an arrival.
    live_tables.append(spark.range(10, 12), "live_numbers", "s", 0)
    live_tables.append(spark.range(20, 22), "live_numbers", "s", 1)
    live_tables.append(spark.range(30, 31), "live_numbers")
    assert ids(spark, "live_numbers") == [0, 2, 10, 11, 20, 21, 30]
    with pytest.raises(Exception):
        live_tables.rewrite(spark, "live_numbers", lambda rows, folder: rows.select(F.expr("raise_error('made to fail')").cast("long").alias("id")))
    live_tables.rewrite(spark, "live_numbers", lambda rows, folder: rows)
    assert ids(spark, "live_numbers") == [0, 2, 10, 11, 20, 21, 30]


def expected(rows, deleted):
    """Posts that stay, with their latest time, and rows set aside, by the rules in plain Python."""
    alive = [r for r in rows if r["id_str"] not in deleted]
    ok = lambda x, low, high: x is not None and low <= x <= high
    good = [r for r in alive if r["id_str"] is not None and ok(r["sentiment"]["score"], -1, 1)
            and ok(r["sentiment"]["magnitude"], 0, float("inf"))]
    latest = {}
    for r in good:
        key = (r["created_at"] is not None, pm.naive(r["created_at"]))
        if r["id_str"] not in latest or key > latest[r["id_str"]]:
            latest[r["id_str"]] = key
    return {k: v[1] for k, v in latest.items()}, len(alive) - len(good), len(rows) - len(alive), len(good) - len(latest)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_run_cleans_the_table_and_a_second_changes_nothing(spark, tmp_path, scale):
    folder, name = data_dir(scale), "kept_clean_" + scale.replace(".", "_")
    old = tables.scored_posts(spark, folder)
    bad = F.struct(F.lit(float("nan")).alias("score"), F.lit(1.0).alias("magnitude"))
    old = old.unionByName(old.limit(5).withColumn("sentiment", bad)).unionByName(old.limit(3).withColumn("id_str", F.lit(None).cast("string")))
    old = spark.createDataFrame(old.collect(), old.schema)
    deleted = maintenance.deleted_ids(tables.feed_lines(spark, folder))
    upkeep.create_scored(spark, name, str(tmp_path), old)
    assert spark.table(name).count() == old.count()
    removed = upkeep.maintain(spark, name, deleted)
    rows = spark.table(name).collect()
    latest, aside, n_deleted, repeated = expected(old.collect(), {r.id_str for r in deleted.collect()})
    assert {r.id_str: pm.naive(r.created_at) for r in rows} == latest and len(rows) == len(latest)
    assert all(r.day == (r.created_at and pm.naive(r.created_at).date()) for r in rows)
    assert set(map(plain, spark.table(name).drop("day").collect())) <= set(map(plain, old.collect()))
    assert removed == {"deleted": n_deleted, "set_aside": aside, "repeated": repeated}
    assert upkeep.quarantine(spark, name).count() == aside
    assert upkeep.maintain(spark, name, deleted) == {"deleted": 0, "set_aside": 0, "repeated": 0}
    assert bag(spark.table(name).collect()) == bag(rows) and upkeep.quarantine(spark, name).count() == aside
    day = next(r.day for r in rows if r.day)
    spark.table(name).where(F.col("day") == F.lit(day)).createOrReplaceTempView("one_kept_day")
    assert "PartitionFilters: [isnotnull(day" in spark.sql("EXPLAIN SELECT * FROM one_kept_day").collect()[0][0]


def test_delete_notices_are_read_once_a_run(spark, tmp_path):
    old = tables.scored_posts(spark, data_dir("sf0.01"))
    bad = old.limit(3).withColumn("sentiment", F.struct(F.lit(2.0).alias("score"), F.lit(1.0).alias("magnitude")))
    upkeep.create_scored(spark, "kept_reading_once", str(tmp_path), old.unionByName(bad))
    reads = spark.sparkContext.accumulator(0)

    def read(id_str):
        reads.add(1)
        return id_str

    some = spark.createDataFrame([(old.where("id_str is not null").first().id_str,)], "id_str string")
    upkeep.maintain(spark, "kept_reading_once", some.select(F.udf(read)("id_str").alias("id_str")))
    assert reads.value == 1


def test_upkeep_runs_while_the_stream_appends(spark, tmp_path):
    folder = data_dir("sf0.01")
    old, lexicon = tables.scored_posts(spark, folder), Lexicon.from_table(tables.lexicon(spark, folder))
    deleted = maintenance.deleted_ids(tables.feed_lines(spark, folder))
    upkeep.create_scored(spark, "kept_under_stream", f"{tmp_path}/table", old)
    parts = tables.topic_messages(spark, folder).randomSplit([1.0] * 4, 5)
    for half in (parts[:2], parts[2:]):
        for part in half:
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        messages = decode_messages(table_stream(spark, f"{tmp_path}/topic", "topic_messages", 1, "*.parquet"))
        upkeep.start_scoring(spark, messages, lexicon, "kept_under_stream", f"{tmp_path}/checkpoint", deleted, 2)
    upkeep.maintain(spark, "kept_under_stream", deleted)
    new = typed_job(decode_messages(tables.topic_messages(spark, folder)), lexicon, window=None).select(*SCORED_COLUMNS)
    latest, aside, _, _ = expected(old.collect() + new.collect(), {r.id_str for r in deleted.collect()})
    rows = spark.table("kept_under_stream").collect()
    assert Counter({r.id_str: 1 for r in rows}) == Counter(r.id_str for r in rows)
    assert {r.id_str: pm.naive(r.created_at) for r in rows} == latest
    assert upkeep.quarantine(spark, "kept_under_stream").count() == aside
    assert len(os.listdir(f"{tmp_path}/checkpoint/commits")) >= 4
