"""A plain-Python model of the job rules, for checking the Spark plans on
small inputs.  It shares no code with the library: it parses with ``json``
and dates with ``datetime.strptime``."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

import pyarrow.parquet as pq

TOKEN = re.compile("[a-z0-9_]+")
NEGATORS = {"not", "no", "never"}
COUNTERS = ("quote_count", "reply_count", "retweet_count", "favorite_count")
USER_COUNTERS = ("followers_count", "friends_count", "favourites_count", "statuses_count")


def toks(text):
    return TOKEN.findall(text.lower())


def feed_date(value):
    if not isinstance(value, str):
        return None
    try:
        return datetime.strptime(value, "%a %b %d %H:%M:%S %z %Y").astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def load_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_post(obj):
    return obj is not None and "delete" not in obj and "limit" not in obj


def keywords(terms):
    out = set()
    for phrase, active in terms:
        if active:
            k = " ".join(toks(phrase))
            if k:
                out.add(k)
    return sorted(out)


def best_text(post):
    ext = post.get("extended_tweet")
    full = ext.get("full_text") if isinstance(ext, dict) else None
    return full if full is not None else post.get("text")


def urls(post):
    out = []
    for holder in (post.get("entities"), (post.get("extended_tweet") or {}).get("entities")
                   if isinstance(post.get("extended_tweet"), dict) else None):
        if isinstance(holder, dict):
            for u in holder.get("urls") or []:
                if isinstance(u, dict) and u.get("expanded_url") is not None:
                    out.append(u["expanded_url"])
    return out


def match_tokens(post):
    parts = []
    for p in (post, post.get("retweeted_status"), post.get("quoted_status")):
        if isinstance(p, dict):
            t = best_text(p)
            if isinstance(t, str):
                parts.append(t)
            parts.extend(u for u in urls(p) if isinstance(u, str))
    return set(toks(" ".join(parts)))


def matched(post, kws):
    have = match_tokens(post)
    return [k for k in kws if all(t in have for t in k.split(" "))]


def lexicon_score(text, lex):
    if text is None:
        return None
    t = toks(text)
    total = absolute = hits = 0
    for i, tok in enumerate(t):
        if tok in lex:
            w = lex[tok]
            if i > 0 and t[i - 1] in NEGATORS:
                w = -w
            total += w
            absolute += abs(w)
            hits += 1
    if hits == 0:
        return (0.0, 0.0, 0)
    return (total / (5.0 * hits), absolute / 5.0, hits)


def ingest_accepts(obj, kws):
    return (is_post(obj) and obj.get("lang") == "en" and "extended_tweet" in obj
            and bool(matched(obj, kws)))


def is_original(obj):
    rt = obj.get("retweeted_status")
    return (rt is None or rt == {}) and obj.get("in_reply_to_status_id_str") in (None, "") \
        and obj.get("in_reply_to_user_id_str") in (None, "")


def schema_row(obj, lex):
    """The schema-driven job's row for one JSON object, or None."""
    if not is_original(obj):
        return None
    user = obj.get("user")
    if obj.get("created_at") is not None and feed_date(obj.get("created_at")) is None:
        return None
    if isinstance(user, dict) and user.get("created_at") is not None and feed_date(user["created_at"]) is None:
        return None
    ext = obj.get("extended_tweet")
    full = ext.get("full_text") if isinstance(ext, dict) else None
    s = lexicon_score(full, lex)
    sentiment = (0.0, 0.0) if s is None else (s[0], s[1])
    user_row = None
    if isinstance(user, dict):
        user_row = (user.get("id"), user.get("name"), user.get("screen_name"), feed_date(user.get("created_at")),
                    user.get("verified"), *[user.get(c) for c in USER_COUNTERS], user.get("lang"))
    return (feed_date(obj.get("created_at")), obj.get("id"), obj.get("id_str"), obj.get("text"),
            *[obj.get(c) for c in COUNTERS], obj.get("lang"),
            None if ext is None else (full,), sentiment, user_row)


def _int_or_none(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def counter(v):
    """A counter's value: missing is 0, text is the number it spells, blank text 0; else None."""
    if isinstance(v, str):
        if not v.strip():
            return 0
        return int(v) if re.fullmatch(r"[+-]?[0-9]+", v.strip(), re.ASCII) else None
    return (v or 0) if _int_or_none(v) else None


def typed_row(obj, lex):
    """The typed job's row for one JSON object, or None."""
    if obj is None:
        return None
    if not _int_or_none(obj.get("id")) or any(counter(obj.get(c)) is None for c in COUNTERS):
        return None
    user = obj.get("user")
    ext = obj.get("extended_tweet")
    if not isinstance(user, dict) or not isinstance(ext, dict):
        return None
    if not _int_or_none(user.get("id")) or any(counter(user.get(c)) is None for c in USER_COUNTERS):
        return None
    if user.get("verified") is not None and not isinstance(user.get("verified"), bool):
        return None
    created, ucreated, full = feed_date(obj.get("created_at")), feed_date(user.get("created_at")), ext.get("full_text")
    if created is None or ucreated is None or full is None:
        return None
    s = lexicon_score(full, lex)
    user_row = (user.get("id"), user.get("name"), user.get("screen_name"), ucreated,
                bool(user.get("verified") or False), *[counter(user.get(c)) for c in USER_COUNTERS], user.get("lang"))
    return (created, obj.get("id"), obj.get("id_str"), obj.get("text"),
            *[counter(obj.get(c)) for c in COUNTERS], obj.get("lang"), (full,), (s[0], s[1]), user_row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


# ------------------------------------------------------------------ feed reports



def naive(ts):
    return None if ts is None else ts.astimezone(timezone.utc).replace(tzinfo=None)


def read_rows(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in list(r.items()):
            if isinstance(v, datetime):
                r[k] = naive(v)
    return rows


def feed_posts(folder):
    out = []
    for r in read_rows(folder, "feed_lines"):
        obj = load_object(r["data"])
        if is_post(obj):
            out.append((r, obj))
    return out


def nonempty(v):
    return v is not None and v != ""


def kind(obj):
    rt = obj.get("retweeted_status")
    if isinstance(rt, dict) and rt:
        return "retweet"
    if nonempty(obj.get("in_reply_to_status_id_str")) or nonempty(obj.get("in_reply_to_user_id_str")):
        return "reply"
    if isinstance(obj.get("quoted_status"), dict):
        return "quote"
    return "original"


def full_text(obj):
    ext = obj.get("extended_tweet")
    return ext.get("full_text") if isinstance(ext, dict) else None


def user_of(obj):
    u = obj.get("user")
    return u if isinstance(u, dict) else {}


def hour(dt):
    return dt.replace(minute=0, second=0, microsecond=0)


def minute(dt):
    return dt.replace(second=0, microsecond=0)


def host_of(url):
    if not isinstance(url, str):
        return None
    try:
        h = urlsplit(url).hostname
    except ValueError:
        return None
    return h or None


def line_kind(data):
    if data is None or data.strip() == "" and all(c in " \t\n\r\f\v" for c in data):
        return "blank"
    obj = load_object(data)
    if obj is None:
        return "malformed"
    if "delete" in obj:
        return "delete"
    if "limit" in obj:
        return "limit"
    return "post"
