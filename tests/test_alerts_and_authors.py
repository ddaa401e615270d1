"""Alerts, author influence and suggestions against plain-Python versions of their definitions."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from feedlens.plans import alerts, authors, feed_reports, learning, maintenance, streams
from feedlens.schemas import SCORED_COLUMNS, SCORED_SCHEMA
from feedlens.sources import tables
from feedlens.sources.sinks import append_existing, create_table
from tests import pymodel as pm
from tests.conftest import data_dir
from tests.helpers import bag, diff

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_feed_outages(spark, scale):
    rows = pm.read_rows(data_dir(scale), "feed_lines")
    last = {}
    for r in rows:
        last[r["received_at"]] = max(r["line_id"], last.get(r["received_at"], r["line_id"]))
    times = sorted(last)
    expected = [(a, b, (b - a).total_seconds(), last[a]) for a, b in zip(times, times[1:]) if b - a > timedelta(minutes=5)]
    missing, extra = diff(expected, alerts.feed_outages(spark, data_dir(scale)).collect())
    assert not missing and not extra


def test_silence_edges(spark):
    at = datetime(2026, 3, 2, 23, 58)
    lines = [(1, at), (5, at), (2, at + timedelta(minutes=5)), (3, at + timedelta(minutes=10, microseconds=1)), (4, at + timedelta(days=2))]
    got = alerts.silences(spark.createDataFrame(lines, "line_id long, received_at timestamp")).orderBy("silent_from").collect()
    assert [(r.seconds, r.last_line_id) for r in got] == [(300.000001, 2), (2 * 86400 - 600.000001, 3)]
    assert alerts.silences(spark.createDataFrame([], "line_id long, received_at timestamp")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_keyword_burst_hours(spark, scale):
    folder = data_dir(scale)
    kws = pm.keywords([(r["phrase"], r["active"]) for r in pm.read_rows(folder, "tracked_terms")])
    posts = defaultdict(set)
    for r, o in pm.feed_posts(folder):
        for k in pm.matched(o, kws):
            posts[pm.hour(r["received_at"]), k].add(o.get("id_str"))
    n = {key: len(ids - {None}) for key, ids in posts.items()}
    first = pm.hour(min(r["received_at"] for r in pm.read_rows(folder, "feed_lines")))
    expected = []
    for (h, k), count in n.items():
        baseline = sum(n.get((h - timedelta(hours=i), k), 0) for i in range(1, 25)) / 24
        if h >= first + timedelta(hours=24) and count >= 10 and count > 3 * baseline:
            expected.append((h, k, count, baseline))
    missing, extra = diff(expected, alerts.keyword_burst_hours(spark, folder).collect())
    assert not missing and not extra


def test_hours_without_matches_lower_the_baseline(spark):
    start = datetime(2026, 3, 2)
    hourly = [(start + timedelta(hours=h), "k", n) for h, n in ((0, 72), (23, 10), (24, 12), (25, 9), (60, 10))]
    df = spark.createDataFrame(hourly, "hour_start timestamp, keyword string, n_posts long")
    got = {r.hour_start: r.baseline for r in alerts.bursts(df, start).collect()}
    # Hour 24 looks back on 82 posts in 24 hours, three times which is 10.25; hour 60 on none.
    assert got == {start + timedelta(hours=24): 82 / 24, start + timedelta(hours=60): 0.0}


def page_rank(links):
    out, nodes = defaultdict(set), {x for link in links for x in link}
    for a, b in links:
        out[a].add(b)
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        idle = sum(rank[a] for a in nodes if not out[a])
        new = dict.fromkeys(nodes, 0.15 / len(nodes) + 0.85 * idle / len(nodes))
        for a, targets in out.items():
            for b in targets:
                new[b] += 0.85 * rank[a] / len(targets)
        rank = new
    return rank


def feed_links(folder):
    links = set()
    for _, o in pm.feed_posts(folder):
        author, answered = pm.user_of(o).get("id"), o.get("in_reply_to_user_id_str")
        targets = [pm.user_of(o[k]).get("id") for k in ("retweeted_status", "quoted_status") if isinstance(o.get(k), dict)]
        if isinstance(answered, str) and re.fullmatch("-?[0-9]+", answered) and abs(int(answered)) < 2**63:
            targets.append(int(answered))
        links |= {(author, t) for t in targets if author is not None and t is not None and t != author}
    return links


@pytest.mark.parametrize("scale", SCALES)
def test_author_influence(spark, scale):
    links = feed_links(data_dir(scale))
    rank, sources = page_rank(links), Counter(b for _, b in links)
    got = {r.user_id: r for r in authors.author_influence_rank(spark, data_dir(scale)).collect()}
    assert set(got) == set(rank)
    assert {a: r.n_sources for a, r in got.items()} == {a: sources[a] for a in rank}
    assert all(r.influence == pytest.approx(rank[a], rel=1e-3) for a, r in got.items())


def test_influence_of_rings_and_of_nobody(spark):
    links = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 4), (6, 7), (7, 6), (1, 8)]
    got = authors.influence(spark.createDataFrame(links, "source long, target long")).collect()
    rank = page_rank(links)
    assert all(r.influence == pytest.approx(rank[r.user_id], rel=1e-3) for r in got) and len(got) == 8
    assert authors.influence(spark.createDataFrame([], "source long, target long")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_suggested_terms(spark, scale):
    folder = data_dir(scale)
    kws = pm.keywords([(r["phrase"], r["active"]) for r in pm.read_rows(folder, "tracked_terms")])
    every, on_topic, users = defaultdict(set), defaultdict(set), defaultdict(set)
    for _, o in pm.feed_posts(folder):
        if o.get("id_str") is None:
            continue
        ext = o["extended_tweet"] if isinstance(o.get("extended_tweet"), dict) else {}
        tags = [h.get("text") for holder in (o.get("entities"), ext.get("entities")) if isinstance(holder, dict)
                for h in holder.get("hashtags") or []]
        for tag in {t.lower().replace("#", "") for t in tags if t} - {""}:
            every[tag].add(o["id_str"])
            if pm.matched(o, kws):
                on_topic[tag].add(o["id_str"])
                users[tag].add(pm.user_of(o).get("id"))
    expected = [(t, len(ids), len(users[t] - {None}), len(ids) / len(every[t])) for t, ids in on_topic.items()
                if not any(set(k.split(" ")) <= set(pm.toks(t)) for k in kws)]
    missing, extra = diff(expected, feed_reports.suggest_tracked_terms(spark, folder).collect())
    assert not missing and not extra
    assert any(not t.isascii() for t, *_ in expected)


@pytest.mark.parametrize("scale", SCALES)
def test_live_rows_and_backfill_share_a_table(spark, scale, tmp_path):
    folder, name = data_dir(scale), "filled_both_ways_" + scale.replace(".", "_")
    old = tables.scored_posts(spark, folder)
    create_table(spark, name, str(tmp_path), SCORED_SCHEMA)
    append_existing(old, name)
    got = bag(streams.fill_live_and_backfill(spark, folder, name).collect())
    live = bag(maintenance.typed_rows_from_topic(spark, folder).select(*SCORED_COLUMNS).collect())
    lex = {r["word"]: r["weight"] for r in pm.read_rows(folder, "lexicon")}
    before = bag(old.collect()) + live
    ids, expected = {r[2] for r in before}, []
    for r, o in sorted(pm.feed_posts(folder), key=lambda x: x[0]["line_id"]):
        row = pm.schema_row(o, lex)
        if row and (row[2] is None or row[2] not in ids):
            ids |= {row[2]} - {None}
            expected.append(row)
    assert got == before + bag(expected) and expected


def test_lexicon_gaps(spark):
    folder = data_dir("sf0.1")
    feed, labels, n = {}, [], Counter()
    for r, o in sorted(pm.feed_posts(folder), key=lambda x: x[0]["line_id"]):
        if o.get("lang") == "en" and o.get("id_str") is not None:
            feed.setdefault(o["id_str"], set(pm.toks(pm.best_text(o) or "")))
    for words in feed.values():
        n.update(words)
    for r in pm.read_rows(folder, "labelled_posts"):
        label = (r["label"] or "").strip().lower()
        if r["lang"] == "en" and r["full_text"] is not None and label in ("positive", "negative"):
            labels.append((label, set(pm.toks(r["full_text"]))))
    P, N = (sum(x == k for x, _ in labels) for k in ("positive", "negative"))
    pos, neg = (Counter(w for x, words in labels if x == k for w in words) for k in ("positive", "negative"))
    expected, lexicon = [], {r["word"] for r in pm.read_rows(folder, "lexicon")}
    for w in set(n) - lexicon:
        cells = (pos[w] + 0.5, P - pos[w] + 0.5, neg[w] + 0.5, N - neg[w] + 0.5)
        lean = math.log(cells[0] / cells[1]) - math.log(cells[2] / cells[3])
        if n[w] >= 0.001 * len(feed) and lean * lean > 9 * sum(1 / c for c in cells):
            expected.append((w, n[w], pos[w], neg[w], lean))
    missing, extra = diff(expected, learning.lexicon_coverage_gaps(spark, folder).collect())
    assert not missing and not extra and expected


def test_learned_model_judges_the_feed(spark):
    folder = data_dir("sf0.1")
    got = {r.id_str: r for r in learning.score_feed_with_learned_model(spark, folder).collect()}
    texts = {}
    for r, o in sorted(pm.feed_posts(folder), key=lambda x: x[0]["line_id"]):
        if o.get("lang") == "en" and o.get("id_str") is not None and pm.full_text(o) is not None and pm.is_original(o):
            texts.setdefault(o["id_str"], pm.full_text(o))
    assert set(got) == set(texts)
    assert all(-1 <= r.score <= 1 and r.predicted in learning.POLARITIES for r in got.values())
    by_text = defaultdict(set)
    for i, t in texts.items():
        by_text[t].add((got[i].predicted, round(got[i].score, 9)))
    assert max(map(len, by_text.values())) == 1
    labels = {r.id_str: r.label for r in learning.majority_labels(tables.sentiment_labels(spark, folder)).collect() if r.id_str in got}
    right = sum(got[i].predicted == label for i, label in labels.items()) / len(labels)
    assert len(labels) >= 100 and right >= 0.55 and right > max(Counter(labels.values()).values()) / len(labels)
