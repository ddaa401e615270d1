"""Feed reports against plain-Python versions of their definitions."""

from collections import Counter, defaultdict

import pytest

from feedlens.plans import feed_reports
from tests import pymodel as pm
from tests.conftest import data_dir
from tests.helpers import diff

SCALES = ["sf0.01", "odd"]


def _kws(folder):
    return pm.keywords([(r["phrase"], r["active"]) for r in pm.read_rows(folder, "tracked_terms")])


def _lex(folder):
    return {r["word"]: r["weight"] for r in pm.read_rows(folder, "lexicon")}


def check(expected, df):
    missing, extra = diff(expected, df.collect())
    assert not missing and not extra, (missing, extra)


@pytest.mark.parametrize("scale", SCALES)
def test_match_tracked_terms(spark, scale):
    f = data_dir(scale)
    kws = _kws(f)
    exp = [(r["line_id"], o.get("id_str"), tuple(m)) for r, o in pm.feed_posts(f)
           for m in [pm.matched(o, kws)] if m]
    check(exp, feed_reports.match_tracked_terms(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_lexicon_sentiment_scores(spark, scale):
    f = data_dir(scale)
    lex = _lex(f)
    exp = []
    for r, o in pm.feed_posts(f):
        s = pm.lexicon_score(pm.full_text(o), lex)
        exp.append((r["line_id"], o.get("id_str")) + ((None, None, None) if s is None else s))
    check(exp, feed_reports.lexicon_sentiment_scores(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_feed_posts(spark, scale):
    f = data_dir(scale)
    exp = [(r["line_id"], r["received_at"], o.get("id"), o.get("id_str"), pm.feed_date(o.get("created_at")),
            pm.user_of(o).get("id"), pm.feed_date(pm.user_of(o).get("created_at")), o.get("lang"), pm.kind(o),
            pm.best_text(o)) for r, o in pm.feed_posts(f)]
    check(exp, feed_reports.flatten_feed_posts(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_extract_embedded_posts(spark, scale):
    f = data_dir(scale)
    exp = []
    for r, o in pm.feed_posts(f):
        rt, qt = o.get("retweeted_status"), o.get("quoted_status")
        rq = rt.get("quoted_status") if isinstance(rt, dict) else None
        for role, e in (("retweeted", rt), ("quoted", qt), ("retweeted_quoted", rq)):
            if isinstance(e, dict) and e:
                exp.append((r["line_id"], role, e.get("id_str"), pm.user_of(e).get("id"),
                            pm.feed_date(e.get("created_at")), pm.best_text(e)))
    check(exp, feed_reports.extract_embedded_posts(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_id_consistency_report(spark, scale):
    f = data_dir(scale)
    exp = []
    for r, o in pm.feed_posts(f):
        i, s = o.get("id"), o.get("id_str")
        if i is None or s is None:
            continue
        digits = isinstance(s, str) and s.isascii() and s.isdigit()
        if digits and int(s) == i:
            continue
        v = int(s) if digits and int(s) < 2 ** 63 else None
        d = i - v if v is not None and -2 ** 63 <= i - v < 2 ** 63 else None
        exp.append((r["line_id"], s, i, d))
    check(exp, feed_reports.id_consistency_report(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_gate_counts(spark, scale):
    f = data_dir(scale)
    kws = _kws(f)
    counts = Counter()
    for r in pm.read_rows(f, "feed_lines"):
        k = pm.line_kind(r["data"])
        if k in ("blank", "malformed"):
            counts[k] += 1
        elif k in ("delete", "limit"):
            counts["notice"] += 1
        else:
            o = pm.load_object(r["data"])
            if not pm.matched(o, kws):
                counts["off_topic"] += 1
            elif o.get("lang") != "en":
                counts["wrong_language"] += 1
            elif "extended_tweet" not in o:
                counts["not_extended"] += 1
            else:
                counts["accepted"] += 1
    exp = [(o, counts[o]) for o in feed_reports.GATE_OUTCOMES]
    check(exp, feed_reports.ingest_gate_counts(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_feed_lines_by_minute_kind(spark, scale):
    f = data_dir(scale)
    agg = defaultdict(lambda: [0, 0])
    for r in pm.read_rows(f, "feed_lines"):
        k = pm.line_kind(r["data"])
        key = (pm.minute(r["received_at"]), k)
        agg[key][0] += 1
        if k == "limit":
            lim = pm.load_object(r["data"]).get("limit")
            t = lim.get("track") if isinstance(lim, dict) else None
            agg[key][1] += t if isinstance(t, int) else 0
    check([(m, k, n, u) for (m, k), (n, u) in agg.items()], feed_reports.feed_lines_by_minute_kind(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_keyword_reports(spark, scale):
    f = data_dir(scale)
    kws = _kws(f)
    vol = defaultdict(lambda: [0, set(), set()])
    authors = defaultdict(set)
    pairs = defaultdict(set)
    for r, o in pm.feed_posts(f):
        m = pm.matched(o, kws)
        uid = pm.user_of(o).get("id")
        for k in m:
            v = vol[(pm.hour(r["received_at"]), k)]
            v[0] += 1
            if o.get("id_str") is not None:
                v[1].add(o.get("id_str"))
            if uid is not None:
                v[2].add(uid)
                authors[(r["received_at"].date(), k)].add(uid)
            else:
                authors[(r["received_at"].date(), k)]
        for i, a in enumerate(m):
            for b in m[i + 1:]:
                s = pairs[(a, b)]
                if o.get("id_str") is not None:
                    s.add(o.get("id_str"))
    check([(h, k, n, len(p), len(a)) for (h, k), (n, p, a) in vol.items()],
          feed_reports.keyword_hourly_volume(spark, f))
    check([(a, b, len(s)) for (a, b), s in pairs.items()], feed_reports.keyword_cooccurrence(spark, f))
    got = {(r.day, r.keyword): r.n_authors for r in
           feed_reports.approx_distinct_authors_by_keyword_day(spark, f).collect()}
    assert set(got) == set(authors)
    for key, s in authors.items():
        assert abs(got[key] - len(s)) <= 0.1 * len(s), (key, got[key], len(s))


def _sentiment_row(group_rows):
    scores = [s for s, _ in group_rows]
    mags = [m for _, m in group_rows]
    return (len(scores), sum(s > 0 for s in scores), sum(s < 0 for s in scores), sum(s == 0 for s in scores),
            sum(scores) / len(scores), sum(mags) / len(mags))


@pytest.mark.parametrize("scale", SCALES)
def test_daily_keyword_sentiment(spark, scale):
    f = data_dir(scale)
    kws, lex = _kws(f), _lex(f)
    groups = defaultdict(list)
    for r, o in pm.feed_posts(f):
        if not pm.ingest_accepts(o, kws):
            continue
        row = pm.schema_row(o, lex)
        if row is None or row[0] is None:
            continue
        for k in pm.matched(o, kws):
            groups[(row[0].date(), k)].append(row[10])
    check([key + _sentiment_row(v) for key, v in groups.items()], feed_reports.daily_keyword_sentiment(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_lexicon_hit_rate_daily(spark, scale):
    f = data_dir(scale)
    lex = _lex(f)
    agg = defaultdict(lambda: [0, 0])
    for r, o in pm.feed_posts(f):
        t = pm.full_text(o)
        if o.get("lang") == "en" and t is not None:
            a = agg[r["received_at"].date()]
            a[0] += 1
            a[1] += pm.lexicon_score(t, lex)[2] > 0
    check([(d, n, h, h / n) for d, (n, h) in agg.items()], feed_reports.lexicon_hit_rate_daily(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_url_domain_counts(spark, scale):
    f = data_dir(scale)
    c = Counter()
    for r, o in pm.feed_posts(f):
        hosts = {h.lower() for h in (pm.host_of(u) for u in pm.urls(o)) if h}
        for h in hosts:
            c[(r["received_at"].date(), h)] += 1
    check([k + (n,) for k, n in c.items()], feed_reports.url_domain_counts(spark, f))


def _top(counts, k, key):
    out = []
    by_group = defaultdict(list)
    for (g, item), n in counts.items():
        by_group[g].append((item, n))
    for g, items in by_group.items():
        items.sort(key=key)
        for rank, (item, n) in enumerate(items[:k], 1):
            out.append((g, rank, item, n))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_top_hashtags_daily(spark, scale):
    f = data_dir(scale)
    c = Counter()
    for r, o in pm.feed_posts(f):
        tags = set()
        for holder in (o.get("entities"), (o.get("extended_tweet") or {}).get("entities")
                       if isinstance(o.get("extended_tweet"), dict) else None):
            if isinstance(holder, dict):
                for h in holder.get("hashtags") or []:
                    if isinstance(h, dict) and isinstance(h.get("text"), str):
                        t = h["text"].lower().replace("#", "")
                        if t:
                            tags.add(t)
        for t in tags:
            c[(r["received_at"].date(), t)] += 1
    exp = _top(c, 10, lambda x: (-x[1], x[0]))
    check(exp, feed_reports.top_hashtags_daily(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_author_reports(spark, scale):
    f = data_dir(scale)
    counts, names, days, first = Counter(), {}, defaultdict(set), {}
    latest, n_posts = {}, Counter()
    for r, o in pm.feed_posts(f):
        u = pm.user_of(o)
        uid = u.get("id")
        if uid is None:
            continue
        d = r["received_at"].date()
        counts[(d, uid)] += 1
        if (d, uid) not in names or names[(d, uid)][0] < r["line_id"]:
            names[(d, uid)] = (r["line_id"], u.get("screen_name"))
        days[d].add(uid)
        first[uid] = min(first.get(uid, r["received_at"]), r["received_at"])
        n_posts[uid] += 1
        k = (r["received_at"], r["line_id"])
        if uid not in latest or latest[uid][0] < k:
            latest[uid] = (k, (u.get("name"), u.get("screen_name"), u.get("verified"), u.get("followers_count"),
                               pm.feed_date(u.get("created_at")), r["received_at"]))
    exp = [(d, rank, uid, names[(d, uid)][1], n) for d, rank, uid, n in _top(counts, 10, lambda x: (-x[1], x[0]))]
    check(exp, feed_reports.top_accounts_daily(spark, f))
    exp = [(d, len(us), sum(first[u].date() == d for u in us)) for d, us in days.items()]
    check(exp, feed_reports.new_authors_daily(spark, f))
    exp = [(uid,) + v + (n_posts[uid],) for uid, (_, v) in latest.items()]
    check(exp, feed_reports.latest_user_profiles(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_language_mix_and_duplicates(spark, scale):
    f = data_dir(scale)
    c, totals = Counter(), Counter()
    by_id = defaultdict(list)
    for r, o in pm.feed_posts(f):
        d = r["received_at"].date()
        c[(d, o.get("lang"))] += 1
        totals[d] += 1
        if o.get("id_str") is not None:
            by_id[o["id_str"]].append(r)
    check([(d, lang, n, n / totals[d]) for (d, lang), n in c.items()], feed_reports.language_mix_daily(spark, f))
    exp = [(i, len(rs), min(x["received_at"] for x in rs), max(x["received_at"] for x in rs),
            len({x["data"] for x in rs}) == 1) for i, rs in by_id.items() if len(rs) >= 2]
    check(exp, feed_reports.duplicate_delivery_report(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_most_retweeted_posts(spark, scale):
    f = data_dir(scale)
    rts, author = defaultdict(set), {}
    for r, o in pm.feed_posts(f):
        rt = o.get("retweeted_status")
        if isinstance(rt, dict) and rt and rt.get("id_str") is not None:
            if o.get("id_str") is not None:
                rts[rt["id_str"]].add(o["id_str"])
            else:
                rts[rt["id_str"]]
            a = pm.user_of(rt).get("id")
            if a is not None:
                author[rt["id_str"]] = max(author.get(rt["id_str"], a), a)
    ranked = sorted(rts.items(), key=lambda x: (-len(x[1]), x[0]))[:20]
    exp = [(i, k, author.get(k), len(v)) for i, (k, v) in enumerate(ranked, 1)]
    check(exp, feed_reports.most_retweeted_posts(spark, f))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_lexicon_label_agreement(spark, scale):
    from feedlens.plans import learning

    f = data_dir(scale)
    lex = _lex(f)
    once = {}
    for r in pm.read_rows(f, "sentiment_labels"):
        once.setdefault(r["label_id"], r)
    votes = defaultdict(Counter)
    for r in once.values():
        label = (r["label"] or "").strip().lower()
        if label in ("positive", "negative", "neutral"):
            votes[r["id_str"]][label] += 1
    texts = {}
    for r, o in pm.feed_posts(f):
        if o.get("id_str") is not None and pm.full_text(o) is not None:
            texts[o["id_str"]] = pm.full_text(o)
    c = Counter()
    for i, v in votes.items():
        top = v.most_common()
        if len(top) > 1 and top[0][1] == top[1][1]:
            continue
        if i not in texts:
            continue
        s = pm.lexicon_score(texts[i], lex)[0]
        c[(top[0][0], "positive" if s > 0 else "negative" if s < 0 else "neutral")] += 1
    check([k + (n,) for k, n in c.items()], learning.lexicon_label_agreement(spark, f))


@pytest.mark.parametrize("scale", SCALES)
def test_keyword_share_of_voice_and_shift(spark, scale):
    f = data_dir(scale)
    kws = _kws(f)
    c, totals = Counter(), Counter()
    for r, o in pm.feed_posts(f):
        for k in pm.matched(o, kws):
            c[(r["received_at"].date(), k)] += 1
            totals[r["received_at"].date()] += 1
    check([(d, k, n, n / totals[d]) for (d, k), n in c.items()], feed_reports.keyword_share_of_voice_daily(spark, f))
    daily = {(r.day, r.keyword): r for r in feed_reports.daily_keyword_sentiment(spark, f).collect()}
    exp = []
    by_kw = defaultdict(list)
    for (d, k), r in daily.items():
        by_kw[k].append((d, r))
    for k, rows in by_kw.items():
        rows.sort(key=lambda x: x[0])
        prev = None
        for d, r in rows:
            exp.append((d, k, r.n_posts, r.avg_score, prev[0] if prev else None,
                        prev[1].avg_score if prev else None,
                        r.avg_score - prev[1].avg_score if prev else None))
            prev = (d, r)
    check(exp, feed_reports.keyword_sentiment_shift(spark, f))
