"""Keyword matching and lexicon scoring at any size of their lists, and the
user-model hook."""

from collections import Counter

from pyspark.sql import functions as F

from feedlens.operators.keywords import KeywordSet, keywords_in_text, track_keywords
from feedlens.operators.parse import feed_posts
from feedlens.operators.scoring import Lexicon, LexiconModel, score_sentiment, score_with_model
from feedlens.sources import tables
from tests.conftest import data_dir
from tests.helpers import bag


def test_long_unused_lists_change_no_result(spark):
    """Thousands of words and keywords that no post has: same rows, no shuffle."""
    folder = data_dir("sf0.01")
    posts = feed_posts(tables.feed_lines(spark, folder))
    terms, words = tables.tracked_terms(spark, folder), tables.lexicon(spark, folder)
    more_terms = terms.select("phrase", "active").unionByName(
        spark.range(2100).select(F.concat(F.lit("unused"), "id").alias("phrase"), F.lit(True).alias("active")))
    more_words = words.select("word", "weight").unionByName(
        spark.range(6000).select(F.concat(F.lit("unused"), "id").alias("word"), F.lit(3).alias("weight")))
    text = F.col("post")["extended_tweet"]["full_text"]
    results = []
    for t, w in [(terms, words), (more_terms, more_words)]:
        tracked = track_keywords(posts, KeywordSet.from_terms(t), keep_unmatched=True)
        scored = score_sentiment(tracked, text, Lexicon.from_table(w), hits_col="n")
        assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
        results.append(bag(scored.select("line_id", "matched", "sentiment", "n").collect()))
    assert results[0] == results[1]


def test_keywords_match_as_sets_of_tokens(spark):
    terms = spark.createDataFrame([("New York", True), ("york", True), ("new new", True), ("old", False), ("#", True)],
                                  "phrase string, active boolean")
    texts = spark.createDataFrame([("York is new",), ("york york",), ("New!",), ("old",), ("",), (None,)], "text string")
    rows = keywords_in_text(texts, F.col("text"), KeywordSet.from_terms(terms)).collect()
    assert {r.text: r.matched for r in rows} == {
        "York is new": ["new new", "new york", "york"], "york york": ["york"], "New!": ["new new"],
        "old": [], "": [], None: []}


class FlakyModel:
    """A model that fails on one particular text (made up for the test)."""

    def __init__(self):
        self.calls = 0

    def __call__(self, texts):
        if any(t == "explode" for t in texts):
            raise RuntimeError("model failure")
        return [(0.5, 1.0) if t is not None else None for t in texts]


def test_user_model_nulls_only_failing_rows(spark):
    df = spark.createDataFrame([("fine",), ("explode",), (None,), ("also fine",)], "text string").repartition(2)
    rows = score_with_model(df, F.col("text"), FlakyModel).collect()
    got = {r.text: r.sentiment for r in rows}
    assert tuple(got["fine"]) == (0.5, 1.0) and tuple(got["also fine"]) == (0.5, 1.0)
    assert got["explode"] is None and got[None] is None


def test_model_is_built_once_per_task(spark):
    df = spark.range(0, 1000, numPartitions=4).select(F.col("id").cast("string").alias("text"))

    def factory():
        import random

        token = random.random()
        return lambda texts: [(token, 0.0) for _ in texts]

    out = score_with_model(df, F.col("text"), factory).select("sentiment").collect()
    assert len(out) == 1000
    # One model per task: rows of a task share its token, so at most one token per partition.
    assert len({r.sentiment.score for r in out}) <= 4


def test_python_lexicon_model_agrees_with_spark_scorer(spark):
    folder = data_dir("odd")
    lexicon = Lexicon.from_table(tables.lexicon(spark, folder))
    posts = feed_posts(tables.feed_lines(spark, folder)).select(
        F.col("post")["extended_tweet"]["full_text"].alias("text"))
    spark_scores = score_sentiment(posts, F.col("text"), lexicon).collect()
    model = LexiconModel(lexicon.as_dict())
    py = model([r.text for r in spark_scores])
    for r, p in zip(spark_scores, py):
        if p is None:
            assert r.sentiment is None
        else:
            assert abs(r.sentiment.score - p[0]) < 1e-12 and abs(r.sentiment.magnitude - p[1]) < 1e-12
    assert Counter(x is None for x in py)[False] > 0


def test_named_operators_of_the_inventory(spark):
    import os
    import tempfile

    from feedlens.operators.aggregate import sentiment_by_window
    from feedlens.operators.parse import parse_dynamic
    from feedlens.operators.records import format_timestamp_text
    from feedlens.sources.sinks import publish_raw

    # Made-up documents: one good, one broken.
    df = spark.createDataFrame([('{"a": {"b": 5}}',), ('{"a": ',)], "value string")
    assert parse_dynamic(df).count() == 1
    assert parse_dynamic(df, on_error="null").count() == 2
    got = parse_dynamic(df).select(F.try_variant_get("doc", "$.a.b", "int").alias("b")).first()["b"]
    assert got == 5

    scored = tables.scored_posts(spark, data_dir("odd"))
    by_day = sentiment_by_window(scored, "1 day").collect()
    assert sum(r.n_posts for r in by_day) == scored.where(F.col("created_at").isNotNull()).count()

    out = os.path.join(tempfile.mkdtemp(), "topic")
    publish_raw(spark.range(1200).select(F.col("id").cast("string").alias("value")).coalesce(1), out, max_per_file=500)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 3

    ts = spark.createDataFrame([("2026-03-02 10:00:05",)], "s string").select(F.to_timestamp("s").alias("t"))
    assert ts.select(format_timestamp_text(F.col("t"))).first()[0] == "2026-03-02 10:00:05"


def test_kafka_records_map_to_the_message_envelope(spark):
    from datetime import datetime

    from feedlens.sources.messages import kafka_envelope

    # Made-up Kafka records with the connector's column layout.
    records = spark.createDataFrame(
        [("topic-a", 3, 17, datetime(2026, 3, 2, 10, 0), b'{"a": 1}', [("origin", b"ingest")]),
         ("topic-a", 3, 18, datetime(2026, 3, 2, 10, 1), None, None)],
        "topic string, partition int, offset long, timestamp timestamp, value binary, "
        "headers array<struct<key:string,value:binary>>")
    rows = kafka_envelope(records).collect()
    assert rows[0].message_id == "topic-a/3/17" and rows[0].payload == bytearray(b'{"a": 1}')
    assert [tuple(a) for a in rows[0].attributes] == [("origin", "ingest")]
    assert rows[1].payload == bytearray(b"") and rows[1].attributes == []
