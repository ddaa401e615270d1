"""Threads, cascades, moods per keyword and tables brought up to date, against plain-Python versions."""

import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.operators.keywords import KeywordSet
from feedlens.operators.scoring import Lexicon, score_toward_keywords
from feedlens.plans import feed_reports, refresh, streams
from feedlens.plans.maintenance import typed_rows_from_topic
from feedlens.schemas import SCORED_COLUMNS
from feedlens.sources import tables
from feedlens.sources.sinks import append_existing, create_table, shown_batches
from feedlens.streaming import totals
from tests import pymodel as pm
from tests.conftest import data_dir
from tests.helpers import bag, diff

SCALES = ["sf0.01", "odd"]


def check(expected, df):
    missing, extra = diff(expected, df.collect())
    assert not missing and not extra


def first_posts(folder):
    """The first line of each post with an identity."""
    out = {}
    for r, o in sorted(pm.feed_posts(folder), key=lambda x: x[0]["line_id"]):
        if o.get("id_str") is not None:
            out.setdefault(o["id_str"], o)
    return out


def lexicon_of(folder):
    out = {}
    for r in pm.read_rows(folder, "lexicon"):
        if r["word"] is not None and r["weight"] is not None:
            word = r["word"].strip().lower()
            out[word] = max(out.get(word, -99), r["weight"])
    return out


def keywords_of(folder):
    return pm.keywords([(r["phrase"], r["active"]) for r in pm.read_rows(folder, "tracked_terms")])


def toward(text, kws, lex):
    t, out = pm.toks(text), {}
    named = [k for k in kws if set(k.split()) <= set(t)]
    own = {k: [] for k in named}
    for i, tok in enumerate(t):
        if tok in lex and named:
            away = {k: min(abs(i - j) for j, x in enumerate(t) if x in k.split()) for k in named}
            for k in named:
                if away[k] == min(away.values()):
                    own[k].append(-lex[tok] if i and t[i - 1] in pm.NEGATORS else lex[tok])
    for k, w in own.items():
        out[k] = (len(w), sum(w) / (5 * len(w)) if w else 0.0, sum(map(abs, w)) / 5)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_sentiment_toward_keywords(spark, scale):
    folder = data_dir(scale)
    kws, lex = keywords_of(folder), lexicon_of(folder)
    expected = [(r["line_id"], o.get("id_str"), k, *v) for r, o in pm.feed_posts(folder) if isinstance(pm.full_text(o), str)
                for k, v in toward(pm.full_text(o), kws, lex).items()]
    assert expected
    check(expected, feed_reports.sentiment_toward_keywords(spark, folder))


def test_words_speak_of_the_nearest_keyword(spark):
    # Posts made up for this test.
    texts = ["Aurora is great, but never good and bad vaultix", "aurora good vaultix", "good", "aurora vaultix", "", None, "red good door red aurora"]
    kws, lex = ("aurora", "red door", "vaultix"), {"great": 4, "good": 3, "bad": -2}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "keyword_id int, text string")
    got = score_toward_keywords(df, F.col("text"), KeywordSet(kws), Lexicon(tuple(lex.items())))
    check([(i, t, k, *v) for i, t in enumerate(texts) if t for k, v in toward(t, kws, lex).items()], got)


def counted_anew(spark, folder):
    rows = tables.scored_posts(spark, folder).unionByName(typed_rows_from_topic(spark, folder).select(*SCORED_COLUMNS)).collect()
    kws, found = keywords_of(folder), defaultdict(list)
    for r in rows:
        r = r.asDict(True)
        if r["created_at"] is not None:
            have, at = set(pm.toks(pm.best_text(r) or "")), r["created_at"]
            for k in [None, *(k for k in kws if set(k.split()) <= have)]:
                for level, start in (("minute", pm.minute(at)), ("hour", pm.hour(at)), ("day", pm.hour(at).replace(hour=0))):
                    found[level, start, k].append(r["sentiment"])
    return [(*key, len(s), sum(x["score"] > 0 for x in s), sum(x["score"] < 0 for x in s), sum(x["score"] == 0 for x in s),
             sum(x["score"] for x in s) / len(s), sum(x["magnitude"] for x in s) / len(s)) for key, s in found.items()]


def test_dashboard_totals_equal_a_new_count(spark):
    check(counted_anew(spark, data_dir("sf0.01")), streams.keep_dashboard_totals(spark, data_dir("sf0.01")))


def test_repeated_batches_count_once(spark, tmp_path):
    folder, view = data_dir("odd"), "totals_once"
    scored, kws = tables.scored_posts(spark, folder), KeywordSet(tuple(keywords_of(folder)))
    totals.create_totals(scored.limit(0), kws, view, str(tmp_path))
    for batch in (0, 1, 1, 0, 2):
        totals.add_batch(scored, kws, view, str(tmp_path), "stream", batch)
    totals.add_batch(scored, kws, view, str(tmp_path), "other", 0)
    got = totals.read_totals(spark, view).where("level = 'day' AND keyword IS NULL").agg(F.sum("n_posts")).first()[0]
    assert got == 4 * scored.where("created_at IS NOT NULL").count() and shown_batches(spark, view) == {"stream": 2, "other": 0}


def stored(spark, folder, name):
    place = tempfile.mkdtemp(prefix="feedlens-refresh-")
    create_table(spark, name, f"{place}/table", buckets=4)
    append_existing(tables.scored_posts(spark, folder), name)
    return f"{place}/versions"


@pytest.mark.parametrize("scale", SCALES)
def test_rescoring(spark, scale):
    folder, name = data_dir(scale), f"rescored_{scale.replace('.', '')}"
    versions, lex = stored(spark, folder, name), lexicon_of(folder)
    expected = []
    for r in tables.scored_posts(spark, folder).collect():
        row = r.asDict()
        s = pm.lexicon_score(r.extended_tweet.full_text if r.extended_tweet else None, lex) or (0.0, 0.0)
        expected.append(tuple((s[0], s[1]) if c == "sentiment" else row[c] for c in SCORED_COLUMNS))
    for _ in range(2):
        check(expected, refresh.rescore_table(spark, folder, name, versions))


def spelled(v):
    if isinstance(v, bool) or v is None:
        return None
    return v if isinstance(v, int) else int(v) if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v, re.ASCII) else None


@pytest.mark.parametrize("scale", SCALES)
def test_refreshed_counters(spark, scale):
    folder, name = data_dir(scale), f"refreshed_{scale.replace('.', '')}"
    outer = [o for _, o in pm.feed_posts(folder)]
    outer += [o for o in (pm.load_object(r["payload"].decode("utf-8", "replace")) for r in pm.read_rows(folder, "topic_messages")) if pm.is_post(o)]
    seen = {}
    for o in outer:
        at = pm.feed_date(o.get("created_at"))
        rt = o.get("retweeted_status")
        for s in (o, rt, o.get("quoted_status"), rt.get("quoted_status") if isinstance(rt, dict) else None) if at else ():
            if isinstance(s, dict) and s.get("id_str") is not None:
                found = (at, *(spelled(s.get(c)) for c in refresh.COUNTERS))
                if None not in found:
                    seen[s["id_str"]] = max(found, seen.get(s["id_str"], found))
    assert seen
    expected = []
    for r in tables.scored_posts(spark, folder).collect():
        latest = dict(zip(("counted_at", *refresh.COUNTERS), seen.get(r.id_str, ())))
        expected.append((*(latest.get(c, r[c]) for c in SCORED_COLUMNS), latest.get("counted_at")))
    versions = stored(spark, folder, name)
    for _ in range(2):
        check(expected, refresh.refresh_table_counters(spark, folder, name, versions))
