"""Physical plans: one JSON parse per message, no shuffle in the jobs, no
Python in lexicon scoring, one model evaluation per row, pruned scans and
partial top-k."""

import re

from pyspark.sql import functions as F

from feedlens.operators.keywords import KeywordSet
from feedlens.operators.scoring import Lexicon, LexiconModel, drop_on_failure, score_with_model
from feedlens.plans import feed_reports
from feedlens.plans.jobs import ingest_job, schema_job, typed_job
from feedlens.sources import tables
from feedlens.sources.messages import decode_messages
from tests.conftest import data_dir


def plan_of(spark, df):
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect()[0][0]


def tree_of(plan):
    return plan.split("\n\n")[0]


def raw(spark, name):
    return tables.read_table(spark, data_dir("odd"), name)


def test_typed_job_parses_once_without_shuffle_or_python(spark):
    lexicon = Lexicon.from_table(raw(spark, "lexicon"))
    plan = plan_of(spark, typed_job(decode_messages(raw(spark, "topic_messages")), lexicon))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in tree_of(plan)
    assert "EvalPython" not in plan


def test_schema_job_parses_once_without_shuffle_or_python(spark):
    lexicon = Lexicon.from_table(raw(spark, "lexicon"))
    plan = plan_of(spark, schema_job(decode_messages(raw(spark, "topic_messages")), lexicon))
    assert plan.count("from_json(") == 1
    assert plan.count("jsonObjectKeys(") == 1
    assert "Exchange" not in tree_of(plan)
    assert "EvalPython" not in plan


def test_ingest_parses_each_document_once_without_shuffle(spark):
    keywords = KeywordSet.from_terms(raw(spark, "tracked_terms"))
    plan = plan_of(spark, ingest_job(raw(spark, "feed_lines"), keywords))
    # The line itself, and the two embedded posts it may carry.
    assert plan.count("from_json(") == 3
    assert plan.count("jsonObjectKeys(") == 1
    assert "Exchange" not in tree_of(plan)
    assert re.search(r"ReadSchema: struct<line_id:bigint,data:string>", plan)


def test_model_runs_once_per_row_even_when_filtered(spark):
    df = raw(spark, "scored_posts").select(F.col("extended_tweet")["full_text"].alias("text"))
    scored = drop_on_failure(score_with_model(df, F.col("text"), lambda: LexiconModel({"good": 3})))
    plan = plan_of(spark, scored)
    assert tree_of(plan).count("ArrowEvalPython") == 1


def test_top_k_limits_before_the_shuffle(spark):
    plan = tree_of(plan_of(spark, feed_reports.top_accounts_daily(spark, data_dir("odd"))))
    assert plan.count("WindowGroupLimit") == 2
    below = plan.split("Exchange")[1]
    assert "WindowGroupLimit" in plan.split("Exchange")[0] and "WindowGroupLimit" in below


def test_report_scans_read_only_needed_columns(spark):
    plan = plan_of(spark, feed_reports.language_mix_daily(spark, data_dir("odd")))
    assert re.search(r"ReadSchema: struct<received_at:timestamp,data:string>", plan)
