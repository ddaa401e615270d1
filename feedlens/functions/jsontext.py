"""Tests on raw JSON text that a typed parse cannot answer.

``from_json`` cannot tell an absent key from an explicit null, and it turns
broken text into a struct of nulls.  The top-level keys of a valid object answer
both questions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_level_keys(text: Column | str) -> Column:
    """Top-level keys of a JSON object; null for anything that is not one.

    Spark's JSON functions overlook text after the value and take single quotes
    for double ones.  Inside brackets, text after the object breaks the array;
    text with an apostrophe must also pass the parser that knows double quotes only.
    """
    text = F.col(text) if isinstance(text, str) else text
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    quoted = ~F.contains(text, F.lit("'")) | F.try_parse_json(text).isNotNull()
    closed = F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}"))
    return F.when(closed & alone & quoted, F.json_object_keys(text))


def has_key(keys: Column, key: str) -> Column:
    """True when a key list (from :func:`top_level_keys`) holds ``key``."""
    return F.array_contains(keys, F.lit(key))


def is_nonempty_object(raw: Column) -> Column:
    """True for the raw text of a JSON object with at least one key."""
    return F.coalesce(F.startswith(F.ltrim(raw), F.lit("{")) & (raw != F.lit("{}")), F.lit(False))


def is_object(raw: Column) -> Column:
    """True for the raw text of a JSON object, empty or not."""
    return F.coalesce(F.startswith(F.ltrim(raw), F.lit("{")), F.lit(False))


def nonempty_text(raw: Column) -> Column:
    """True for a value that is present, non-null and not ''."""
    return F.coalesce(raw != F.lit(""), F.lit(False))
