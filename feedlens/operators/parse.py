"""Parsing feed lines and broker payloads into posts.

Every line is classified first, from its raw text:

* ``blank``     - empty or white space only (keep-alive lines);
* ``malformed`` - not a JSON object (cut-off JSON, arrays, scalars);
* ``delete`` / ``limit`` - stream notices, objects keyed ``delete``/``limit``;
* ``post``      - any other JSON object.

Posts are then bound once with ``from_json`` to a declared schema.  The key
list from ``json_object_keys`` is kept beside the parsed struct because only
it can tell an absent key from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.jsontext import has_key, is_nonempty_object, is_object, nonempty_text, top_level_keys
from feedlens.functions.text import blank
from feedlens.operators.staging import compute_once
from feedlens.schemas import EMBEDDED_POST_SCHEMA, FEED_POST_SCHEMA, JSON_OPTIONS, prune_schema

LINE_KINDS = ("blank", "malformed", "delete", "limit", "post")


def line_kind(text: Column, keys: Column) -> Column:
    """Kind of one raw line given its text and its top-level key list."""
    return (F.when(text.isNull() | blank(text), F.lit("blank"))
            .when(keys.isNull(), F.lit("malformed"))
            .when(has_key(keys, "delete"), F.lit("delete"))
            .when(has_key(keys, "limit"), F.lit("limit"))
            .otherwise(F.lit("post")))


def parse_lines(lines: DataFrame, text_col: str = "data", fields: list[str] | None = None) -> DataFrame:
    """Classify raw lines and bind each JSON object to the feed post schema.

    Adds ``keys``, ``kind`` and ``post``.  ``fields`` (dotted paths) narrows
    the parse to what the caller reads.  The parse sits behind a one-row
    generator so that later filters on ``kind`` or on post fields are not
    rewritten into extra copies of the JSON parse.
    """
    text = F.col(text_col)
    schema = prune_schema(FEED_POST_SCHEMA, fields) if fields else FEED_POST_SCHEMA
    parsed = compute_once(lines, keys=top_level_keys(text), post=F.from_json(text, schema, JSON_OPTIONS))
    return parsed.withColumn("kind", line_kind(text, F.col("keys")))


def parse_dynamic(df: DataFrame, text_col: str = "value", on_error: str = "drop", out: str = "doc") -> DataFrame:
    """Parse JSON text without a schema into a ``VARIANT`` column ``out``.

    Fields are then read with ``variant_get``/``try_variant_get``.
    ``on_error``: ``'fail'`` raises on the first bad document, ``'null'``
    keeps the row with a null ``out`` and ``'drop'`` removes it.
    """
    text = F.col(text_col)
    if on_error == "fail":
        return df.withColumn(out, F.parse_json(text))
    parsed = compute_once(df, **{out: F.try_parse_json(text)})
    if on_error == "null":
        return parsed
    if on_error == "drop":
        return parsed.where(F.col(out).isNotNull())
    raise ValueError("on_error must be 'fail', 'null' or 'drop'")


def feed_posts(lines: DataFrame, text_col: str = "data", fields: list[str] | None = None) -> DataFrame:
    """Lines that are posts (JSON objects other than notices), parsed."""
    return parse_lines(lines, text_col, fields).where(F.col("kind") == "post")


def post_text(post: Column) -> Column:
    """Long text if present, else the short text."""
    return F.coalesce(post["extended_tweet"]["full_text"], post["text"])


def expanded_urls(post: Column) -> Column:
    """Expanded URLs of a post's own entities and extended entities."""
    own = F.transform(F.coalesce(post["entities"]["urls"], F.array()), lambda u: u["expanded_url"])
    ext = F.transform(F.coalesce(post["extended_tweet"]["entities"]["urls"], F.array()),
                      lambda u: u["expanded_url"])
    return F.concat(own, ext)


def embedded(raw: Column) -> Column:
    """Parse the raw JSON text of an embedded post (null for null or non-objects)."""
    return F.when(is_object(raw), F.from_json(raw, EMBEDDED_POST_SCHEMA, JSON_OPTIONS))


def post_kind(post: Column) -> Column:
    """retweet, reply, quote or original, first match wins."""
    return (F.when(is_nonempty_object(post["retweeted_status"]), F.lit("retweet"))
            .when(nonempty_text(post["in_reply_to_status_id_str"])
                  | nonempty_text(post["in_reply_to_user_id_str"]), F.lit("reply"))
            .when(is_object(post["quoted_status"]), F.lit("quote"))
            .otherwise(F.lit("original")))


def is_original(retweeted_status: Column, reply_status: Column, reply_user: Column) -> Column:
    """Original post: no retweet and no reply marker.

    ``retweeted_status`` is raw JSON text: absent, null and ``{}`` mean unset.
    Reply markers: absent, null and ``''`` mean unset.
    """
    no_retweet = retweeted_status.isNull() | (retweeted_status == F.lit("{}"))
    return no_retweet & ~nonempty_text(reply_status) & ~nonempty_text(reply_user)
