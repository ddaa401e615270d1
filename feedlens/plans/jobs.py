"""The three jobs of the system, as DataFrame pipelines.

``ingest_job``   raw feed lines -> keywords -> language -> has extended text
                 -> payloads republished unchanged.
``schema_job``   messages -> parse with a run-time field list -> originals
                 only -> project -> score, ``{0, 0}`` on failure.
``typed_job``    messages -> bind to the fixed post schema -> defaults ->
                 one-minute window -> score, drop on failure -> shape.

All three are narrow: no shuffle, one JSON parse per message, and the same
functions serve batch DataFrames and streaming ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.dates import feed_timestamp
from feedlens.functions.jsontext import top_level_keys
from feedlens.functions.text import whole_number
from feedlens.operators.filters import extended_ok, language_ok, original_ok
from feedlens.operators.keywords import MATCH_FIELDS, KeywordSet, track_keywords
from feedlens.operators.parse import parse_lines
from feedlens.operators.records import POST_COUNTERS, USER_COUNTERS, fill_defaults, project_schema, shape_rows, unparseable_dates
from feedlens.operators.staging import compute_once
from feedlens.operators.scoring import Lexicon, drop_on_failure, neutral_on_failure, score_sentiment
from feedlens.operators.windows import assign_window
from feedlens.schemas import JSON_OPTIONS, ORIGINALITY_FIELDS, SCORED_TABLE_FIELDS, TYPED_POST_SCHEMA, struct_from_fields

SCORE_FIELD = "sentiment"


# ------------------------------------------------------------------ ingest

def ingest_selection(lines: DataFrame, keywords: KeywordSet, languages: Sequence[str] = ("en",),
                     text_col: str = "data") -> DataFrame:
    """Parsed feed posts that pass the gate, with ``matched`` keywords.

    Cheap tests (language, extended-text key) run before tokenising for the
    keyword match.
    """
    posts = parse_lines(lines, text_col, MATCH_FIELDS + ["lang"]).where(F.col("kind") == "post")
    gated = posts.where(language_ok(F.col("post")["lang"], languages) & extended_ok(F.col("keys")))
    return track_keywords(gated, keywords)


def ingest_job(lines: DataFrame, keywords: KeywordSet, languages: Sequence[str] = ("en",),
               observation: Observation | str | None = None) -> DataFrame:
    """``(line_id, value)``: accepted feed lines, payload unchanged byte for byte."""
    if observation is not None:
        lines = lines.observe(observation, F.count(F.lit(1)).alias("lines"))
    accepted = ingest_selection(lines, keywords, languages).select("line_id", F.col("data").alias("value"))
    return accepted


# ------------------------------------------------------------------ schema-driven

def _without(fields: list[dict[str, Any]], name: str) -> list[dict[str, Any]]:
    return [f for f in fields if f["name"] != name]


def _with_scored_text(schema: T.StructType) -> T.StructType:
    """``schema`` with ``extended_tweet.full_text`` present: the scorer reads
    it whether or not the field list projects it."""
    fields = list(schema.fields)
    for i, f in enumerate(fields):
        if f.name == "extended_tweet" and isinstance(f.dataType, T.StructType):
            if "full_text" not in f.dataType.fieldNames():
                inner = T.StructType(list(f.dataType.fields) + [T.StructField("full_text", T.StringType())])
                fields[i] = T.StructField(f.name, inner, f.nullable)
            return T.StructType(fields)
    extended = T.StructType([T.StructField("full_text", T.StringType())])
    return T.StructType(fields + [T.StructField("extended_tweet", extended)])


def parse_with_fields(messages: DataFrame, fields: list[dict[str, Any]], text_col: str = "value") -> DataFrame:
    """Add ``keys`` and ``post`` parsed with a run-time field list.

    The parse schema is the field list (dates as text, the score field left
    out because it is always recomputed) plus the fields the originality test
    reads.
    """
    schema = struct_from_fields(_without(fields, SCORE_FIELD), timestamps_as_text=True)
    for extra in ORIGINALITY_FIELDS.fields:
        if extra.name not in schema.fieldNames():
            schema = schema.add(extra)
    schema = _with_scored_text(schema)
    text = F.col(text_col)
    return compute_once(messages, keys=top_level_keys(text), post=F.from_json(text, schema, JSON_OPTIONS))


def schema_rows(parsed: DataFrame, lexicon: Lexicon, fields: list[dict[str, Any]] = SCORED_TABLE_FIELDS,
                keep: list[str] | None = None) -> DataFrame:
    """Schema-driven scoring of already parsed JSON objects (``keys``, ``post``).

    Originals only; a present but unparseable date drops the row; the score
    of a missing long text is ``{0, 0}``.
    """
    objects = parsed.where(F.col("keys").isNotNull())
    originals = objects.where(original_ok(F.col("post")))
    dated = originals.where(~unparseable_dates("post", _without(fields, SCORE_FIELD)))
    scored = score_sentiment(dated, F.col("post")["extended_tweet"]["full_text"], lexicon, out=SCORE_FIELD)
    projected = project_schema(scored, "post", _without(fields, SCORE_FIELD), keep=(keep or []) + [SCORE_FIELD])
    names = [f["name"] for f in fields]
    if SCORE_FIELD not in names:
        names.append(SCORE_FIELD)
    return neutral_on_failure(projected, SCORE_FIELD).select(*(keep or []), *names)


def schema_job(messages: DataFrame, lexicon: Lexicon, fields: list[dict[str, Any]] = SCORED_TABLE_FIELDS,
               text_col: str = "value", observation: Observation | str | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """Score original posts of ``messages`` under a run-time field list.

    With an ``observation``, counts of messages read and of malformed ones
    (not a JSON object) are recorded as the rows flow.
    """
    parsed = parse_with_fields(messages, fields, text_col)
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.lit(1)).alias("messages"),
                                F.count_if(F.col("keys").isNull()).alias("malformed"))
    return schema_rows(parsed, lexicon, fields, keep)


def archive_job(lines: DataFrame, lexicon: Lexicon, observation: Observation | str | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Schema-driven scoring of raw feed lines (``data``): all posts, no keyword,
    language or extended-text gate."""
    parsed = parse_with_fields(lines, SCORED_TABLE_FIELDS, "data")
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.lit(1)).alias("lines"),
                                F.count_if(F.col("keys").isNull()).alias("blank_or_broken"))
    notices = F.array_contains("keys", "delete") | F.array_contains("keys", "limit")
    posts = parsed.where(~F.coalesce(notices, F.lit(False)))
    return schema_rows(posts, lexicon, SCORED_TABLE_FIELDS, keep)


# ------------------------------------------------------------------ typed

def bind_typed(messages: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``post``: the payload bound to the fixed post schema (null on failure).

    A payload that is not a JSON object, or has a value of the wrong type
    for a declared field, binds to null.  A counter may be given as text: it is
    the whole number that the text spells, 0 if blank, and any other text is a
    wrong type.
    """
    raw = F.from_json(F.col(text_col), TYPED_POST_SCHEMA, JSON_OPTIONS)
    p = F.col("post")
    counters = [p[c] for c in POST_COUNTERS] + [p["user"][c] for c in USER_COUNTERS]
    readable = reduce(and_, [c.isNull() | whole_number(c).isNotNull() for c in counters])
    bound = p.dropFields("_corrupt_record")
    for c in POST_COUNTERS:
        bound = bound.withField(c, whole_number(p[c]))
    user = p["user"]
    for c in USER_COUNTERS:
        user = user.withField(c, whole_number(p["user"][c]))
    ok = p.isNotNull() & p["_corrupt_record"].isNull() & readable
    return compute_once(compute_once(messages, post=raw), post=F.when(ok, bound.withField("user", user)))


def typed_rows(bound: DataFrame, lexicon: Lexicon, keep: list[str] | None = None,
               window: str | None = "1 minute") -> DataFrame:
    """Typed scoring of bound posts: required fields, defaults, window, score."""
    p = F.col("post")
    user = p["user"]
    # Dates are parsed once here; the required-field filter below reads the results.
    dated = compute_once(bound.where(p.isNotNull()), _created=feed_timestamp(p["created_at"]),
                         _user_created=feed_timestamp(user["created_at"]))
    rows = dated.select(
        *(keep or []),
        F.col("_created").alias("created_at"),
        p["id"].alias("id"), p["id_str"].alias("id_str"), p["text"].alias("text"),
        p["quote_count"].alias("quote_count"), p["reply_count"].alias("reply_count"),
        p["retweet_count"].alias("retweet_count"), p["favorite_count"].alias("favorite_count"),
        p["lang"].alias("lang"),
        p["extended_tweet"].alias("extended_tweet"),
        F.when(user.isNotNull(), F.struct(
            user["id"].alias("id"), user["name"].alias("name"), user["screen_name"].alias("screen_name"),
            F.col("_user_created").alias("created_at"), user["verified"].alias("verified"),
            user["followers_count"].alias("followers_count"), user["friends_count"].alias("friends_count"),
            user["favourites_count"].alias("favourites_count"), user["statuses_count"].alias("statuses_count"),
            user["lang"].alias("lang"))).alias("user"),
    )
    required = (F.col("created_at").isNotNull() & F.col("user").isNotNull()
                & F.col("user")["created_at"].isNotNull()
                & F.col("extended_tweet")["full_text"].isNotNull())
    rows = fill_defaults(rows.where(required))
    if window:
        rows = assign_window(rows, "created_at", window)
    scored = drop_on_failure(score_sentiment(rows, F.col("extended_tweet")["full_text"], lexicon))
    extra = list(keep or []) + (["window"] if window else [])
    return scored.select(*extra, *shape_rows(scored).columns)


def typed_job(messages: DataFrame, lexicon: Lexicon, text_col: str = "value",
              observation: Observation | str | None = None, keep: list[str] | None = None,
              window: str | None = "1 minute") -> DataFrame:
    """Score every post of ``messages`` that binds to the fixed schema.

    Retweets and replies are kept.  The one-minute ``window`` of
    ``created_at`` is carried for streaming summaries and is not part of the
    table row; pass ``window=None`` to leave it out.
    """
    bound = bind_typed(messages, text_col)
    if observation is not None:
        bound = bound.observe(observation, F.count(F.lit(1)).alias("messages"),
                              F.count_if(F.col("post").isNull()).alias("unparseable"))
    return typed_rows(bound, lexicon, keep, window)
