"""Hand-built posts covering the odd shapes a live feed delivers.

All posts, names and ids here are made up for the test.
"""

import copy
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedlens.operators.keywords import KeywordSet
from feedlens.operators.scoring import Lexicon
from feedlens.operators.windows import assign_window
from feedlens.plans.jobs import ingest_job, schema_job, typed_job

BASE = {
    "created_at": "Mon Mar 02 10:00:05 +0000 2026",
    "id": 2028260371504041992,
    "id_str": "2028260371504041993",
    "text": "Orbitcoin looks good",
    "quote_count": 1, "reply_count": 2, "retweet_count": 3, "favorite_count": 4,
    "lang": "en",
    "in_reply_to_status_id_str": None, "in_reply_to_user_id_str": None,
    "extended_tweet": {"full_text": "Orbitcoin looks good, not bad at all \U0001F680 &amp; more\nline"},
    "user": {"id": 7, "name": "Test User", "screen_name": "test_user", "created_at": "Tue Nov 13 21:54:40 +0000 2012",
             "verified": True, "followers_count": 10, "friends_count": 11, "favourites_count": 12,
             "statuses_count": 13, "lang": "en"},
    "entities": {"urls": [], "hashtags": []},
    "source": "made up",
}
LEXICON = [("good", 3), ("bad", -3)]


def variant(**changes):
    post = copy.deepcopy(BASE)
    for key, value in changes.items():
        if value is KeyError:
            post.pop(key, None)
        else:
            post[key] = value
    return post


def user_without(*keys):
    u = copy.deepcopy(BASE["user"])
    for k in keys:
        u.pop(k)
    return u


CASES = {
    "complete": variant(extra_key={"x": 1}),
    "no_extended": variant(extended_tweet=KeyError),
    "extended_null": variant(extended_tweet=None),
    "extended_empty": variant(extended_tweet={}),
    "retweet_nested_only": variant(extended_tweet=KeyError, retweeted_status=copy.deepcopy(BASE)),
    "reply": variant(in_reply_to_status_id_str="1"),
    "empty_markers": variant(in_reply_to_status_id_str="", in_reply_to_user_id_str="", retweeted_status={}),
    "quote": variant(quoted_status=copy.deepcopy(BASE), is_quote_status=True),
    "no_counters": variant(quote_count=KeyError, reply_count=KeyError, retweet_count=KeyError,
                           favorite_count=KeyError,
                           user=user_without("verified", "followers_count", "friends_count",
                                             "favourites_count", "statuses_count")),
    "offset": variant(created_at="Mon Mar 02 12:00:05 +0200 2026"),
    "bad_date": variant(created_at="2026-03-02 10:00:05"),
    "no_created_at": variant(created_at=KeyError),
    "no_user": variant(user=KeyError),
    "big_counter": variant(retweet_count=3_000_000_000),
    "exact_ids": variant(id=9007199254740993, id_str="9007199254740993"),
    "has_sentiment": variant(sentiment={"score": 0.9, "magnitude": 9}),
    "string_counter": variant(retweet_count="5"),
    "blank_counters": variant(quote_count="", favorite_count=" ",
                              user={**user_without(), "followers_count": " 7\t", "friends_count": ""}),
    "word_counter": variant(retweet_count="x"),
    "word_author_counter": variant(user={**user_without(), "statuses_count": "5 posts"}),
    "broken_counter": variant(retweet_count="5.5"),
}

TEXT_COUNTERS = {"blank_counters", "word_counter", "word_author_counter", "broken_counter"}


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(name, json.dumps(post, ensure_ascii=False)) for name, post in CASES.items()]
    rows += [("malformed", '{"created_at": "Mon'), ("blank", ""), ("empty_object", "{}"), ("array", "[1, 2]")]
    rows.append(("complete_again", json.dumps(CASES["complete"], ensure_ascii=False)))
    df = spark.createDataFrame(rows, "name string, value string")
    terms = spark.createDataFrame([(1, " #OrbitCoin ", True, datetime(2026, 1, 1))],
                                  "term_id long, phrase string, active boolean, added_at timestamp")
    lexicon = Lexicon(tuple(LEXICON))
    return df, KeywordSet.from_terms(terms), lexicon


def by_name(rows):
    return {r["name"]: r for r in rows}


def test_ingest_gate(frames):
    df, keywords, _ = frames
    lines = df.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("data"), "name")
    accepted = {r["name"] for r in ingest_job(lines, keywords).join(lines, "line_id").collect()}
    assert accepted == {"complete", "complete_again", "extended_null", "extended_empty", "reply", "empty_markers",
                        "quote", "no_counters", "offset", "bad_date", "no_created_at", "no_user", "big_counter",
                        "exact_ids", "has_sentiment", "string_counter"} | TEXT_COUNTERS


def test_schema_driven(frames):
    df, _, lexicon = frames
    rows = schema_job(df, lexicon, keep=["name"]).collect()
    got = by_name(rows)
    assert [r["name"] for r in rows].count("complete") == 1 and "complete_again" in got
    assert set(got) == {"complete", "complete_again", "no_extended", "extended_null", "extended_empty",
                        "empty_markers", "quote", "no_counters", "offset", "no_created_at", "no_user",
                        "big_counter", "exact_ids", "has_sentiment", "string_counter", "empty_object"} | TEXT_COUNTERS
    assert got["no_extended"]["extended_tweet"] is None and tuple(got["no_extended"]["sentiment"]) == (0.0, 0.0)
    assert got["extended_null"]["extended_tweet"] is None
    assert got["extended_empty"]["extended_tweet"]["full_text"] is None
    assert got["no_counters"]["quote_count"] is None and got["no_counters"]["user"]["verified"] is None
    assert got["offset"]["created_at"] == datetime(2026, 3, 2, 10, 0, 5)
    assert got["no_created_at"]["created_at"] is None and got["no_user"]["user"] is None
    assert got["big_counter"]["retweet_count"] == 3_000_000_000
    assert got["exact_ids"]["id"] == 9007199254740993 and got["exact_ids"]["id_str"] == "9007199254740993"
    # 'good' +3 and 'not bad' -(-3) = +3: two hits.
    assert tuple(got["complete"]["sentiment"]) == (0.6, 1.2)
    assert tuple(got["has_sentiment"]["sentiment"]) == (0.6, 1.2)
    assert got["complete"]["extended_tweet"]["full_text"] == BASE["extended_tweet"]["full_text"]
    empty = got["empty_object"]
    assert all(empty[c] is None for c in ("created_at", "id", "id_str", "user", "extended_tweet"))


def test_typed(frames):
    df, _, lexicon = frames
    got = by_name(typed_job(df, lexicon, keep=["name"]).collect())
    assert set(got) == {"complete", "complete_again", "reply", "empty_markers", "quote", "no_counters", "offset",
                        "big_counter", "exact_ids", "has_sentiment", "string_counter", "blank_counters"}
    assert got["string_counter"]["retweet_count"] == 5
    assert got["blank_counters"]["quote_count"] == 0 and got["blank_counters"]["favorite_count"] == 0
    assert got["blank_counters"]["user"]["followers_count"] == 7 and got["blank_counters"]["user"]["friends_count"] == 0
    assert got["no_counters"]["quote_count"] == 0 and got["no_counters"]["user"]["verified"] is False
    assert got["no_counters"]["user"]["followers_count"] == 0
    assert got["big_counter"]["retweet_count"] == 3_000_000_000
    assert tuple(got["has_sentiment"]["sentiment"]) == (0.6, 1.2)


def test_minute_windows_split_at_the_boundary(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 2, 10, 0, 59),), (datetime(2026, 3, 2, 10, 1, 0),),
                                (None,)], "created_at timestamp")
    rows = assign_window(df, "created_at", "1 minute").collect()
    starts = sorted((r["window"]["start"] for r in rows if r["window"]), key=str)
    assert starts == [datetime(2026, 3, 2, 10, 0), datetime(2026, 3, 2, 10, 1)]
    assert len(rows) == 3
