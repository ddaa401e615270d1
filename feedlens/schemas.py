"""Declared schemas: input tables, parse schemas for posts, and the scored table.

No reader in this library infers a schema.  Posts arrive as JSON text, so
each job parses them with a declared ``StructType``.  Reports that read only
a few fields pass their dotted paths (:func:`prune_schema`) so the parse
binds nothing else.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import types as T

# The scored table, as a run-time field list of {name, type, fields?}.
# Types: TIMESTAMP, INTEGER, STRING, FLOAT64, BOOLEAN, RECORD.  This is the
# warehouse table's published layout, in table order.
SCORED_TABLE_FIELDS: list[dict[str, Any]] = [
    {"name": "created_at", "type": "TIMESTAMP"},
    {"name": "id", "type": "INTEGER"},
    {"name": "id_str", "type": "STRING"},
    {"name": "text", "type": "STRING"},
    {"name": "quote_count", "type": "INTEGER"},
    {"name": "reply_count", "type": "INTEGER"},
    {"name": "retweet_count", "type": "INTEGER"},
    {"name": "favorite_count", "type": "INTEGER"},
    {"name": "lang", "type": "STRING"},
    {"name": "extended_tweet", "type": "RECORD", "fields": [
        {"name": "full_text", "type": "STRING"},
    ]},
    {"name": "sentiment", "type": "RECORD", "fields": [
        {"name": "score", "type": "FLOAT64"},
        {"name": "magnitude", "type": "FLOAT64"},
    ]},
    {"name": "user", "type": "RECORD", "fields": [
        {"name": "id", "type": "INTEGER"},
        {"name": "name", "type": "STRING"},
        {"name": "screen_name", "type": "STRING"},
        {"name": "created_at", "type": "TIMESTAMP"},
        {"name": "verified", "type": "BOOLEAN"},
        {"name": "followers_count", "type": "INTEGER"},
        {"name": "friends_count", "type": "INTEGER"},
        {"name": "favourites_count", "type": "INTEGER"},
        {"name": "statuses_count", "type": "INTEGER"},
        {"name": "lang", "type": "STRING"},
    ]},
]

_SCALAR_TYPES: dict[str, T.DataType] = {
    "TIMESTAMP": T.TimestampType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "STRING": T.StringType(),
    "FLOAT64": T.DoubleType(),
    "FLOAT": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
}


def load_field_list(text: str) -> list[dict[str, Any]]:
    """Parse a field list held as JSON text (the run-time schema file format)."""
    fields = json.loads(text)
    if not isinstance(fields, list):
        raise ValueError("a field list must be a JSON array of {name, type, fields?}")
    return fields


def struct_from_fields(fields: list[dict[str, Any]], timestamps_as_text: bool = False) -> T.StructType:
    """Build a ``StructType`` from a field list.

    A field recurses when it has ``fields``, whatever its type name says.
    With ``timestamps_as_text`` every TIMESTAMP leaf is declared as a string,
    which is how a parser reads feed dates before converting them.
    """
    out = []
    for field in fields:
        if "fields" in field:
            dtype: T.DataType = struct_from_fields(field["fields"], timestamps_as_text)
        else:
            name = str(field["type"]).upper()
            if name not in _SCALAR_TYPES:
                raise ValueError(f"unsupported field type {field['type']!r} for {field['name']!r}")
            dtype = _SCALAR_TYPES[name]
            if timestamps_as_text and name == "TIMESTAMP":
                dtype = T.StringType()
        out.append(T.StructField(field["name"], dtype, True))
    return T.StructType(out)


def timestamp_paths(fields: list[dict[str, Any]], prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of the TIMESTAMP leaves of a field list, at any depth."""
    paths: list[tuple[str, ...]] = []
    for field in fields:
        path = prefix + (field["name"],)
        if "fields" in field:
            paths.extend(timestamp_paths(field["fields"], path))
        elif str(field["type"]).lower() == "timestamp":
            paths.append(path)
    return paths


SCORED_SCHEMA: T.StructType = struct_from_fields(SCORED_TABLE_FIELDS)
SCORED_COLUMNS: list[str] = [f.name for f in SCORED_SCHEMA.fields]

# ---------------------------------------------------------------- input tables

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

ATTRIBUTE_LIST = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))

TOPIC_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("attributes", ATTRIBUTE_LIST),
])

SENTIMENT_LABELS_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("rater", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

LABELLED_POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("label", T.StringType()),
])

TRACKED_TERMS_SCHEMA = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feed_lines": FEED_LINES_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "scored_posts": SCORED_SCHEMA,
    "sentiment_labels": SENTIMENT_LABELS_SCHEMA,
    "labelled_posts": LABELLED_POSTS_SCHEMA,
    "tracked_terms": TRACKED_TERMS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
}

# ---------------------------------------------------------------- post parsing

_URLS = T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())]))
_HASHTAGS = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))
_ENTITIES = T.StructType([
    T.StructField("urls", _URLS),
    T.StructField("hashtags", _HASHTAGS),
])
_EXTENDED = T.StructType([
    T.StructField("full_text", T.StringType()),
    T.StructField("entities", _ENTITIES),
])

# Author object as carried on a post; dates stay text until parsed.
RAW_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("favourites_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("lang", T.StringType()),
])

# Embedded posts (``retweeted_status``, ``quoted_status``) are kept as their raw
# JSON text, which tells ``{}`` from a populated object, and parsed again with
# this narrower schema where their fields are needed.
EMBEDDED_POST_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("entities", _ENTITIES),
    T.StructField("extended_tweet", _EXTENDED),
    T.StructField("quoted_status", T.StringType()),
])

# Everything the reports read from a top-level feed post.
FEED_POST_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("in_reply_to_status_id_str", T.StringType()),
    T.StructField("in_reply_to_user_id_str", T.StringType()),
    T.StructField("user", RAW_USER),
    T.StructField("entities", _ENTITIES),
    T.StructField("extended_tweet", _EXTENDED),
    T.StructField("retweeted_status", T.StringType()),
    T.StructField("quoted_status", T.StringType()),
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([T.StructField("id_str", T.StringType())])),
    ])),
    T.StructField("limit", T.StructType([T.StructField("track", T.LongType())])),
])

# Counters are read as raw text, since some senders quote them.
_COUNTER_NAMES = {"quote_count", "reply_count", "retweet_count", "favorite_count",
                  "followers_count", "friends_count", "favourites_count", "statuses_count"}


def counters_as_text(schema: T.StructType) -> T.StructType:
    """``schema`` with the post's or author's counters declared as text."""
    return T.StructType([T.StructField(f.name, T.StringType() if f.name in _COUNTER_NAMES else f.dataType) for f in schema.fields])


# The fixed post binding of the typed job.  Unknown keys are ignored; a value
# of the wrong type (text for ``verified``) marks the record corrupt.
TYPED_POST_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("quote_count", T.StringType()),
    T.StructField("reply_count", T.StringType()),
    T.StructField("retweet_count", T.StringType()),
    T.StructField("favorite_count", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("user", counters_as_text(RAW_USER)),
    T.StructField("_corrupt_record", T.StringType()),
])

# Fields the originality test reads; they are not part of the scored table.
ORIGINALITY_FIELDS = T.StructType([
    T.StructField("retweeted_status", T.StringType()),
    T.StructField("in_reply_to_status_id_str", T.StringType()),
    T.StructField("in_reply_to_user_id_str", T.StringType()),
])

JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def prune_schema(schema: T.StructType, paths: list[str]) -> T.StructType:
    """The part of ``schema`` holding the dotted ``paths`` (a path to a struct
    keeps all of it).  A narrower parse schema lets the JSON reader skip the
    values a report does not use."""
    wanted: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        wanted.setdefault(head, []).append(rest)
    fields = []
    for f in schema.fields:
        if f.name not in wanted:
            continue
        sub = wanted[f.name]
        if sub and isinstance(f.dataType, T.StructType) and all(sub):
            fields.append(T.StructField(f.name, prune_schema(f.dataType, sub), f.nullable))
        else:
            fields.append(f)
    return T.StructType(fields)
