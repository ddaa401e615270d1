"""Reports over the raw feed (``feed_lines``).

A *feed post* is a line whose text is a JSON object other than a delete or
limit notice.  Every report parses each line once and works from the
parsed struct; all grouping is by declared keys with partial aggregation
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import feed_timestamp, utc_day, utc_hour, utc_minute
from feedlens.functions.jsontext import is_nonempty_object
from feedlens.functions.text import tokens
from feedlens.operators.aggregate import counts_by_label, summarize_sentiment, top_k_per_group
from feedlens.operators.filters import extended_ok, language_ok
from feedlens.operators.keywords import MATCH_FIELDS, track_keywords
from feedlens.operators.parse import (embedded, expanded_urls, feed_posts, parse_lines, post_kind, post_text)
from feedlens.operators.scoring import score_sentiment, score_toward_keywords
from feedlens.operators.staging import compute_once
from feedlens.plans.common import load_keywords, load_lexicon
from feedlens.plans.jobs import schema_rows
from feedlens.schemas import ORIGINALITY_FIELDS
from feedlens.sources import tables


def _posts(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Feed posts parsed for ``fields`` (dotted paths; all fields when none)."""
    return feed_posts(tables.feed_lines(spark, tables_dir), fields=list(fields) or None)


# ----------------------------------------------------------------- per post

def match_tracked_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each feed post with the tracked keywords it matches (text, links
    and embedded posts); posts with no match are left out."""
    tagged = _tagged_posts(spark, tables_dir, "id_str")
    return tagged.select("line_id", F.col("post")["id_str"].alias("id_str"), "matched")


def lexicon_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon score of every feed post's long text; null without one."""
    posts = _posts(spark, tables_dir, "id_str", "extended_tweet.full_text")
    scored = score_sentiment(posts, F.col("post")["extended_tweet"]["full_text"],
                             load_lexicon(spark, tables_dir), hits_col="n_hits")
    return scored.select("line_id", F.col("post")["id_str"].alias("id_str"),
                         F.col("sentiment")["score"].alias("score"),
                         F.col("sentiment")["magnitude"].alias("magnitude"), "n_hits")


def sentiment_toward_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each feed post feels about each tracked keyword that its long text names."""
    p = F.col("post")
    posts = _posts(spark, tables_dir, "id_str", "extended_tweet.full_text").select(
        "line_id", p["id_str"].alias("id_str"), p["extended_tweet"]["full_text"].alias("full_text"))
    toward = score_toward_keywords(posts.where(F.col("full_text").isNotNull()), F.col("full_text"),
                                   load_keywords(spark, tables_dir), load_lexicon(spark, tables_dir))
    return toward.drop("full_text")


def flatten_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat typed row per feed post: UTC times, author, kind, best text."""
    p = F.col("post")
    return _posts(spark, tables_dir).select(
        "line_id", "received_at", p["id"].alias("id"), p["id_str"].alias("id_str"),
        feed_timestamp(p["created_at"]).alias("created_at"),
        p["user"]["id"].alias("user_id"),
        feed_timestamp(p["user"]["created_at"]).alias("user_created_at"),
        p["lang"].alias("lang"), post_kind(p).alias("kind"), post_text(p).alias("full_text"))


def extract_embedded_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts embedded in retweets and quotes, two levels deep, as rows."""
    p = F.col("post")
    posts = _posts(spark, tables_dir, "retweeted_status", "quoted_status")
    staged = compute_once(
        posts,
        rt=F.when(is_nonempty_object(p["retweeted_status"]), embedded(p["retweeted_status"])),
        qt=F.when(is_nonempty_object(p["quoted_status"]), embedded(p["quoted_status"])))
    rt_quoted = F.col("rt")["quoted_status"]
    staged = compute_once(staged, rt_qt=F.when(is_nonempty_object(rt_quoted), embedded(rt_quoted)))
    roles = F.array(
        F.struct(F.lit("retweeted").alias("role"), F.col("rt").alias("e")),
        F.struct(F.lit("quoted").alias("role"), F.col("qt").alias("e")),
        F.struct(F.lit("retweeted_quoted").alias("role"), F.col("rt_qt").alias("e")))
    rows = staged.select("line_id", F.inline(F.filter(roles, lambda r: r["e"].isNotNull())))
    e = F.col("e")
    return rows.select("line_id", "role", e["id_str"].alias("id_str"), e["user"]["id"].alias("user_id"),
                       feed_timestamp(e["created_at"]).alias("created_at"), post_text(e).alias("full_text"))


def id_consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose numeric id disagrees with ``id_str``; ``diff`` is the exact
    64-bit difference, null when ``id_str`` is not a 64-bit decimal."""
    p = F.col("post")
    ids = _posts(spark, tables_dir, "id", "id_str").select("line_id", p["id_str"].alias("id_str"), p["id"].alias("id"))
    digits = F.regexp_like(F.col("id_str"), F.lit("^[0-9]+$"))
    value = F.when(digits, F.expr("try_cast(id_str as bigint)"))
    consistent = F.coalesce(digits & (value == F.col("id")), F.lit(False))
    return (ids.where(F.col("id").isNotNull() & F.col("id_str").isNotNull() & ~consistent)
            .select("line_id", "id_str", "id", F.try_subtract(F.col("id"), value).alias("diff")))


# ----------------------------------------------------------------- gate accounting

GATE_OUTCOMES = ("blank", "malformed", "notice", "off_topic", "wrong_language", "not_extended", "accepted")
LINE_KINDS = ("blank", "malformed", "delete", "limit", "post")


def ingest_gate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines counted by why the ingest gate kept or dropped them; all
    seven outcomes are listed, zeros included."""
    lines = parse_lines(tables.feed_lines(spark, tables_dir), fields=MATCH_FIELDS + ["lang"])
    tagged = track_keywords(lines, load_keywords(spark, tables_dir), keep_unmatched=True)
    kind = F.col("kind")
    outcome = (F.when(kind == "blank", F.lit("blank"))
               .when(kind == "malformed", F.lit("malformed"))
               .when(kind.isin("delete", "limit"), F.lit("notice"))
               .when(F.size("matched") == 0, F.lit("off_topic"))
               .when(~language_ok(F.col("post")["lang"]), F.lit("wrong_language"))
               .when(~extended_ok(F.col("keys")), F.lit("not_extended"))
               .otherwise(F.lit("accepted")))
    return counts_by_label(tagged, outcome, GATE_OUTCOMES, "outcome", "n")


def feed_lines_by_minute_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per UTC arrival minute and kind; undelivered counts from limit
    notices."""
    lines = parse_lines(tables.feed_lines(spark, tables_dir), fields=["limit.track"])
    track = F.when(F.col("kind") == "limit", F.coalesce(F.col("post")["limit"]["track"], F.lit(0)))
    return (lines.groupBy(utc_minute("received_at").alias("minute_start"), "kind")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum(track), F.lit(0)).cast("bigint").alias("n_undelivered")))


# ----------------------------------------------------------------- keyword reports

def _tagged_posts(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Feed posts with their ``matched`` keywords (posts matching none dropped)."""
    posts = _posts(spark, tables_dir, *MATCH_FIELDS, *fields)
    return track_keywords(posts, load_keywords(spark, tables_dir))


def approx_distinct_authors_by_keyword_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct authors per keyword and UTC day (a HyperLogLog
    sketch of 2**14 cells, under 1% relative standard deviation, exact for small counts)."""
    tagged = _tagged_posts(spark, tables_dir, "user.id")
    per_kw = tagged.select(utc_day("received_at").alias("day"), F.explode("matched").alias("keyword"),
                           F.col("post")["user"]["id"].alias("user_id"))
    return per_kw.groupBy("day", "keyword").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).alias("n_authors"))


def keyword_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct posts and distinct authors per keyword and UTC hour."""
    tagged = _tagged_posts(spark, tables_dir, "id_str", "user.id")
    per_kw = tagged.select(utc_hour("received_at").alias("hour_start"), F.explode("matched").alias("keyword"),
                           F.col("post")["id_str"].alias("id_str"), F.col("post")["user"]["id"].alias("user_id"))
    return per_kw.groupBy("hour_start", "keyword").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("id_str").alias("n_posts"),
        F.count_distinct("user_id").alias("n_authors"))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct posts mention each pair of keywords together.

    Pairs come from each post's own (small, sorted) keyword list, so the
    work per post is bounded by the keyword configuration.
    """
    tagged = _tagged_posts(spark, tables_dir, "id_str").where(F.size("matched") > 1)
    m = F.col("matched")
    pairs = F.flatten(F.transform(
        m, lambda a, i: F.transform(F.slice(m, i + 2, F.size(m)),
                                    lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")))))
    exploded = tagged.select(F.col("post")["id_str"].alias("id_str"), F.inline(pairs))
    return exploded.groupBy("keyword_a", "keyword_b").agg(F.count_distinct("id_str").alias("n_posts"))


def daily_keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-by-day sentiment of original English posts for each keyword.

    Feed posts pass the ingest gate, then the schema-driven job's rules; a
    post counts once per keyword it matches, on the UTC day of its post time.
    """
    # The two dates decide whether a post is kept; nothing else of the table's layout is read.
    dates = [{"name": "created_at", "type": "TIMESTAMP"},
             {"name": "user", "type": "RECORD", "fields": [{"name": "created_at", "type": "TIMESTAMP"}]}]
    read = MATCH_FIELDS + ["lang", "created_at", "user.created_at"] + ORIGINALITY_FIELDS.fieldNames()
    posts = parse_lines(tables.feed_lines(spark, tables_dir), fields=read).where(F.col("kind") == "post")
    gated = posts.where(language_ok(F.col("post")["lang"]) & extended_ok(F.col("keys")))
    tagged = track_keywords(gated, load_keywords(spark, tables_dir))
    rows = schema_rows(tagged, load_lexicon(spark, tables_dir), dates, keep=["matched"])
    dated = rows.where(F.col("created_at").isNotNull())
    per_kw = dated.select(utc_day("created_at").alias("day"), F.explode("matched").alias("keyword"), "sentiment")
    return summarize_sentiment(per_kw, ["day", "keyword"])


def keyword_share_of_voice_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's share of the day's keyword mentions in the feed.

    A feed post mentioning several keywords counts once for each; repeated
    lines count again.  ``share`` is the keyword's mentions over all
    mentions that UTC day of arrival.
    """
    tagged = _tagged_posts(spark, tables_dir)
    per_kw = tagged.select(utc_day("received_at").alias("day"), F.explode("matched").alias("keyword"))
    counts = per_kw.groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("n_mentions"))
    return counts.withColumn("share", F.col("n_mentions") / F.sum("n_mentions").over(Window.partitionBy("day")))


def keyword_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day movement of each keyword's average sentiment.

    Built on :func:`daily_keyword_sentiment`: for every keyword and day with
    posts, the previous day with posts for that keyword, its average score
    and the change since then (null on a keyword's first day).
    """
    daily = daily_keyword_sentiment(spark, tables_dir).select("day", "keyword", "n_posts", "avg_score")
    w = Window.partitionBy("keyword").orderBy("day")
    return (daily.withColumn("previous_day", F.lag("day").over(w))
            .withColumn("previous_avg_score", F.lag("avg_score").over(w))
            .withColumn("change", F.col("avg_score") - F.col("previous_avg_score")))


# ----------------------------------------------------------------- lexicon coverage

def lexicon_hit_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of English feed posts with long text that the lexicon can score."""
    posts = _posts(spark, tables_dir, "lang", "extended_tweet.full_text")
    full = F.col("post")["extended_tweet"]["full_text"]
    english = posts.where(language_ok(F.col("post")["lang"]) & full.isNotNull())
    scored = score_sentiment(english, full, load_lexicon(spark, tables_dir), hits_col="n_hits")
    return (scored.groupBy(utc_day("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("n_hits") > 0).alias("n_hit"))
            .withColumn("hit_rate", F.col("n_hit") / F.col("n_posts")))


# ----------------------------------------------------------------- links, tags, languages

def _host(url: Column) -> Column:
    """Host of a URL in lower case, without user and port; '' if it has none."""
    authority = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1)
    return F.lower(F.regexp_replace(authority, r"^.*@|:[0-9]*$", ""))


def url_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines linking to each host per UTC day (own links, each host once per line)."""
    posts = _posts(spark, tables_dir, "entities.urls", "extended_tweet.entities.urls")
    hosts = F.transform(expanded_urls(F.col("post")), _host)
    distinct_hosts = F.array_distinct(F.filter(hosts, lambda h: h.isNotNull() & (h != "")))
    per_host = posts.select(utc_day("received_at").alias("day"), F.explode(distinct_hosts).alias("host"))
    return per_host.groupBy("day", "host").agg(F.count(F.lit(1)).alias("n_lines"))


HASHTAG_FIELDS = ["entities.hashtags", "extended_tweet.entities.hashtags"]


def hashtags(post: Column) -> Column:
    """A post's distinct hashtags in lower case, without ``#``."""
    tags = F.concat(F.coalesce(post["entities"]["hashtags"], F.array()),
                    F.coalesce(post["extended_tweet"]["entities"]["hashtags"], F.array()))
    names = F.transform(tags, lambda h: F.replace(F.lower(h["text"]), F.lit("#"), F.lit("")))
    return F.array_distinct(F.filter(names, lambda h: h.isNotNull() & (h != "")))


def suggest_tracked_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags used together with tracked keywords but covered by none of them.

    ``topic_share`` tells how much of a hashtag's use is on topic.  Posts are
    counted once, however often the feed repeats them.
    """
    keywords = load_keywords(spark, tables_dir)
    posts = _posts(spark, tables_dir, *MATCH_FIELDS, *HASHTAG_FIELDS, "id_str", "user.id")
    p = F.col("post")
    tagged = track_keywords(posts.where(p["id_str"].isNotNull() & (F.size(hashtags(p)) > 0)), keywords, keep_unmatched=True)
    uses = tagged.select(F.explode(hashtags(p)).alias("hashtag"), p["id_str"].alias("id_str"), p["user"]["id"].alias("user_id"),
                         (F.size("matched") > 0).alias("on_topic"))
    counts = uses.groupBy("hashtag").agg(
        F.count_distinct(F.when(F.col("on_topic"), F.col("id_str"))).alias("n_posts"),
        F.count_distinct(F.when(F.col("on_topic"), F.col("user_id"))).alias("n_authors"),
        F.count_distinct("id_str").alias("n_all")).where("n_posts > 0")
    covered = F.size(keywords.matched(F.array_distinct(tokens("hashtag")))) > 0
    return counts.where(~covered).select("hashtag", "n_posts", "n_authors", (F.col("n_posts") / F.col("n_all")).alias("topic_share"))


def top_hashtags_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per UTC day (lines using them)."""
    per_tag = _posts(spark, tables_dir, *HASHTAG_FIELDS).select(
        utc_day("received_at").alias("day"), F.explode(hashtags(F.col("post"))).alias("hashtag"))
    counts = per_tag.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = top_k_per_group(counts, ["day"], [F.col("n_posts").desc(), F.col("hashtag")], k)
    return ranked.select("day", "rank", "hashtag", "n_posts")


def language_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of feed posts per language per UTC day."""
    counts = (_posts(spark, tables_dir, "lang")
              .groupBy(utc_day("received_at").alias("day"), F.col("post")["lang"].alias("lang"))
              .agg(F.count(F.lit(1)).alias("n_posts")))
    total = F.sum("n_posts").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("n_posts") / total)


# ----------------------------------------------------------------- authors

def top_accounts_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most active authors per UTC day, with their latest screen name."""
    p = F.col("post")
    rows = _posts(spark, tables_dir, "user.id", "user.screen_name").where(p["user"]["id"].isNotNull()).select(
        utc_day("received_at").alias("day"), p["user"]["id"].alias("user_id"),
        p["user"]["screen_name"].alias("screen_name"), "line_id")
    counts = rows.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.max_by(F.struct("screen_name"), "line_id")["screen_name"].alias("screen_name"))
    ranked = top_k_per_group(counts, ["day"], [F.col("n_posts").desc(), F.col("user_id")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "user_id", "screen_name", "n_posts")


def new_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors posting each UTC day, and how many of them appear for the first time."""
    pairs = (_posts(spark, tables_dir, "user.id").where(F.col("post")["user"]["id"].isNotNull())
             .select(F.col("post")["user"]["id"].alias("user_id"), utc_day("received_at").alias("day"))
             .distinct())
    first = F.min("day").over(Window.partitionBy("user_id"))
    return (pairs.withColumn("first_day", first)
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_authors"),
                                F.count_if(F.col("day") == F.col("first_day")).alias("n_new")))


def latest_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per author, from the author's latest post."""
    p = F.col("post")
    u = p["user"]
    rows = _posts(spark, tables_dir, "user").where(u["id"].isNotNull()).select(
        u["id"].alias("user_id"), "received_at", "line_id",
        F.struct(u["name"].alias("name"), u["screen_name"].alias("screen_name"),
                 u["verified"].alias("verified"), u["followers_count"].alias("followers_count"),
                 feed_timestamp(u["created_at"]).alias("created_at"),
                 F.col("received_at").alias("last_received")).alias("profile"))
    latest = rows.groupBy("user_id").agg(
        F.max_by("profile", F.struct("received_at", "line_id")).alias("profile"),
        F.count(F.lit(1)).alias("n_posts"))
    return latest.select("user_id", "profile.*", "n_posts")


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts delivered more than once, with the spread of their arrivals."""
    p = F.col("post")
    rows = _posts(spark, tables_dir, "id_str").where(p["id_str"].isNotNull())
    # Hashes stand for the lines, so that no text is shuffled.
    hashed = rows.select(p["id_str"].alias("id_str"), "received_at", F.sha2("data", 256).alias("line_hash"))
    grouped = hashed.groupBy("id_str").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.min("line_hash") == F.max("line_hash")).alias("identical"))
    return grouped.where(F.col("n_lines") >= 2)


def most_retweeted_posts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` posts the feed retweets most (distinct retweets), over the span."""
    p = F.col("post")
    posts = _posts(spark, tables_dir, "id_str", "retweeted_status").where(is_nonempty_object(p["retweeted_status"]))
    retweets = compute_once(posts.select(p["id_str"].alias("retweet_id"), p), rt=embedded(p["retweeted_status"]))
    per_post = (retweets.where(F.col("rt")["id_str"].isNotNull())
                .groupBy(F.col("rt")["id_str"].alias("id_str"))
                .agg(F.max(F.col("rt")["user"]["id"]).alias("author_id"),
                     F.count_distinct("retweet_id").alias("n_retweets")))
    top = per_post.orderBy(F.col("n_retweets").desc(), F.col("id_str")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_retweets").desc(), F.col("id_str"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id_str", "author_id", "n_retweets")


# ----------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables (registered under their own names)
# stating what some of the reports above return; the tests compare the two.

_FEED_POSTS_SQL = """
feed_posts AS (
  SELECT line_id, timezone('UTC', received_at) AS received_at, data
  FROM feed_lines
  WHERE json_valid(data) AND json_type(data) = 'OBJECT'
    AND NOT list_contains(json_keys(data), 'delete') AND NOT list_contains(json_keys(data), 'limit'))
"""

# White space as the library counts it (Unicode White_Space plus U+001C..U+001F).
_BLANK_CLASS = "[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

FEED_LINES_BY_MINUTE_KIND_SQL = f"""
WITH kinds AS (
  SELECT date_trunc('minute', timezone('UTC', received_at)) AS minute_start, data,
         CASE WHEN data IS NULL OR regexp_full_match(data, '{_BLANK_CLASS}*') THEN 'blank'
              WHEN NOT json_valid(data) OR json_type(data) <> 'OBJECT' THEN 'malformed'
              WHEN list_contains(json_keys(data), 'delete') THEN 'delete'
              WHEN list_contains(json_keys(data), 'limit') THEN 'limit'
              ELSE 'post' END AS kind
  FROM feed_lines)
SELECT minute_start, kind, count(*) AS n_lines,
       CAST(coalesce(sum(CASE WHEN kind = 'limit'
                              THEN coalesce(TRY_CAST(json_extract_string(data, '$.limit.track') AS BIGINT), 0)
                         END), 0) AS BIGINT) AS n_undelivered
FROM kinds GROUP BY 1, 2
"""

LANGUAGE_MIX_DAILY_SQL = f"""
WITH {_FEED_POSTS_SQL},
counts AS (SELECT CAST(received_at AS DATE) AS day, json_extract_string(data, '$.lang') AS lang,
                  count(*) AS n_posts FROM feed_posts GROUP BY 1, 2)
SELECT day, lang, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY day) AS share FROM counts
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH {_FEED_POSTS_SQL}
SELECT json_extract_string(data, '$.id_str') AS id_str, count(*) AS n_lines,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT data) = 1 AS identical
FROM feed_posts WHERE json_extract_string(data, '$.id_str') IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

ID_CONSISTENCY_REPORT_SQL = f"""
WITH {_FEED_POSTS_SQL},
ids AS (
  SELECT line_id, json_extract_string(data, '$.id_str') AS id_str,
         CASE WHEN json_type(data, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) END AS id
  FROM feed_posts),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(id_str, '[0-9]+') THEN TRY_CAST(id_str AS HUGEINT) END AS v FROM ids)
SELECT line_id, id_str, id,
       CASE WHEN v IS NOT NULL AND v <= 9223372036854775807
                 AND CAST(id AS HUGEINT) - v BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(CAST(id AS HUGEINT) - v AS BIGINT) END AS diff
FROM parsed
WHERE id IS NOT NULL AND id_str IS NOT NULL AND NOT coalesce(v = id, false)
"""

NEW_AUTHORS_DAILY_SQL = f"""
WITH {_FEED_POSTS_SQL},
authors AS (SELECT CAST(received_at AS DATE) AS day, received_at,
                   CASE WHEN json_type(data, '$.user.id') IN ('BIGINT', 'UBIGINT')
                        THEN TRY_CAST(json_extract_string(data, '$.user.id') AS BIGINT) END AS user_id
            FROM feed_posts),
firsts AS (SELECT user_id, CAST(min(received_at) AS DATE) AS first_day FROM authors
           WHERE user_id IS NOT NULL GROUP BY 1)
SELECT a.day, count(DISTINCT a.user_id) AS n_authors,
       count(DISTINCT CASE WHEN f.first_day = a.day THEN a.user_id END) AS n_new
FROM authors a JOIN firsts f USING (user_id) GROUP BY 1
"""

TOP_ACCOUNTS_DAILY_SQL = f"""
WITH {_FEED_POSTS_SQL},
rows AS (SELECT CAST(received_at AS DATE) AS day, line_id,
                CASE WHEN json_type(data, '$.user.id') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(data, '$.user.id') AS BIGINT) END AS user_id,
                json_extract_string(data, '$.user.screen_name') AS screen_name
         FROM feed_posts),
counts AS (SELECT day, user_id, count(*) AS n_posts, arg_max(screen_name, line_id) AS screen_name
           FROM rows WHERE user_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, user_id) AS rank FROM counts)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, screen_name, n_posts FROM ranked WHERE rank <= 10
"""
