"""The three jobs against a plain-Python model of their rules."""

import pyarrow.parquet as pq
import pytest

from feedlens.operators.keywords import KeywordSet
from feedlens.operators.scoring import Lexicon
from feedlens.plans.jobs import ingest_job, schema_job, typed_job
from feedlens.sources import tables
from feedlens.sources.messages import decode_messages
from tests import pymodel
from tests.conftest import data_dir
from tests.helpers import diff

SCALES = ["sf0.01", "odd"]


def _lexicon(folder):
    t = pq.read_table(f"{folder}/lexicon.parquet").to_pylist()
    return {r["word"]: r["weight"] for r in t}


def _terms(folder):
    t = pq.read_table(f"{folder}/tracked_terms.parquet").to_pylist()
    return [(r["phrase"], r["active"]) for r in t]


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_matches_model(spark, scale):
    folder = data_dir(scale)
    kws = pymodel.keywords(_terms(folder))
    expected = []
    for r in pq.read_table(f"{folder}/feed_lines.parquet").to_pylist():
        obj = pymodel.load_object(r["data"])
        if pymodel.ingest_accepts(obj, kws):
            expected.append((r["line_id"], r["data"]))
    keywords = KeywordSet.from_terms(tables.tracked_terms(spark, folder))
    assert keywords.names == kws
    got = ingest_job(tables.feed_lines(spark, folder), keywords).collect()
    missing, extra = diff(expected, got)
    assert not missing and not extra


def _messages(folder):
    out = []
    for r in pq.read_table(f"{folder}/topic_messages.parquet").to_pylist():
        out.append(pymodel.load_object(r["payload"].decode("utf-8", "replace")))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_schema_job_matches_model(spark, scale):
    folder = data_dir(scale)
    lex = _lexicon(folder)
    expected = [row for obj in _messages(folder) if obj is not None
                for row in [pymodel.schema_row(obj, lex)] if row is not None]
    msgs = decode_messages(tables.topic_messages(spark, folder))
    got = schema_job(msgs, Lexicon.from_table(tables.lexicon(spark, folder))).collect()
    missing, extra = diff(expected, got)
    assert not missing and not extra, (missing, extra)


@pytest.mark.parametrize("scale", SCALES)
def test_typed_job_matches_model(spark, scale):
    folder = data_dir(scale)
    lex = _lexicon(folder)
    expected = [row for obj in _messages(folder)
                for row in [pymodel.typed_row(obj, lex)] if row is not None]
    msgs = decode_messages(tables.topic_messages(spark, folder))
    got = typed_job(msgs, Lexicon.from_table(tables.lexicon(spark, folder)), window=None).collect()
    missing, extra = diff(expected, got)
    assert not missing and not extra, (missing, extra)


def test_schema_job_takes_its_field_list_at_run_time(spark, tmp_path):
    import json

    from feedlens.plans.scoring import score_posts_schema_driven
    from feedlens.schemas import SCORED_TABLE_FIELDS

    folder = data_dir("odd")
    narrow = [f for f in SCORED_TABLE_FIELDS if f["name"] in ("created_at", "id_str", "sentiment", "user")]
    narrow = [dict(f, fields=[g for g in f["fields"] if g["name"] in ("id", "created_at")]) if f["name"] == "user"
              else f for f in narrow]
    path = tmp_path / "fields.json"
    path.write_text(json.dumps(narrow))
    out = score_posts_schema_driven(spark, folder, str(path))
    assert out.columns == ["created_at", "id_str", "sentiment", "user"]
    assert [f.name for f in out.schema["user"].dataType.fields] == ["id", "created_at"]
    full = score_posts_schema_driven(spark, folder)
    assert out.count() == full.count()


def test_ingest_batch_writes_ledger_and_topic(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    from feedlens.plans.scoring import ingest_feed_batch

    folder = data_dir("sf0.01")
    ledger = ingest_feed_batch(spark, folder)
    paths = {f.rsplit("/", 2)[0] for f in ledger.inputFiles()}
    assert len(paths) == 1
    topic = spark.read.text(paths.pop() + "/topic")
    assert Counter(r.value for r in topic.collect()) == Counter(r.value for r in ledger.collect())
    sizes = topic.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in sizes) <= 500
