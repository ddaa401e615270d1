"""Rules that odd input used to slip past; all texts and hosts are made up for the tests."""

from pyspark.sql import functions as F

from feedlens.functions.jsontext import top_level_keys
from feedlens.plans.feed_reports import _host
from feedlens.streaming.sources import table_stream


def test_only_whole_json_objects_have_keys(spark):
    cases = {'{"a":1} tail': None, "{'a':1}": None, '{"a":1}{"b":2}': None, '{"a":1},{"b":2}': None, '{"a":1}] tail': None, '{"a":1': None,
             "[1]": None, "null": None, "": None, '{"a":"it\'s"}': ["a"], ' {"a":{"b":[1]},"c":null} \n': ["a", "c"], "{}": []}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", top_level_keys("t").alias("k")).collect()
    assert {r.t: r.k for r in rows} == cases


def test_hosts_of_unusual_urls(spark):
    cases = {"https://my_host.example/a b|c": "my_host.example", "http://user:pw@Bücher.example:8080?q=1": "bücher.example",
             "https://x.example": "x.example", "no url": "", "mailto:a@b.example": ""}
    rows = spark.createDataFrame([(u,) for u in cases], "u string").select("u", _host(F.col("u")).alias("h")).collect()
    assert {r.u: r.h for r in rows} == cases


def test_streams_read_single_files_and_folders(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/topic_messages.parquet")
    for k, folder in enumerate((sf001, str(tmp_path))):
        stream = table_stream(spark, folder, "topic_messages", files_per_trigger=1)
        query = (stream.writeStream.format("memory").queryName(f"read_{k}").trigger(availableNow=True)
                 .option("checkpointLocation", f"{tmp_path}/checkpoint-{k}").start())
        query.awaitTermination()
        assert spark.table(f"read_{k}").count() == table.count()


def test_blanks_after_an_object_do_not_matter(spark):
    cases = ['{"a": 1}' + " " * 50, '{"a": 1}' + "\r\n\t " * 20, '{"a": 1}' + " " * 50 + "x"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(cases)], "i int, t string").select("i", top_level_keys("t").alias("k")).collect()
    assert {r.i: r.k for r in rows} == {0: ["a"], 1: ["a"], 2: None}
