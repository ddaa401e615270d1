"""Row filters of the ingest gate and the scoring jobs.

Each filter has a matching boolean expression so that the outcome reports
name, for every row, the first gate it fails with exactly the same test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.jsontext import has_key
from feedlens.operators.parse import is_original


def language_ok(lang: Column, languages: Sequence[str] = ("en",)) -> Column:
    """The post's own ``lang`` is exactly one of ``languages`` (null fails)."""
    return F.coalesce(lang.isin(list(languages)), F.lit(False))


def extended_ok(keys: Column) -> Column:
    """The message has a top-level ``extended_tweet`` key, whatever its value."""
    return F.coalesce(has_key(keys, "extended_tweet"), F.lit(False))


def original_ok(post: Column) -> Column:
    return is_original(post["retweeted_status"], post["in_reply_to_status_id_str"],
                       post["in_reply_to_user_id_str"])


def filter_language(df: DataFrame, languages: Sequence[str] = ("en",), post_col: str = "post") -> DataFrame:
    return df.where(language_ok(F.col(post_col)["lang"], languages))


def require_extended(df: DataFrame, keys_col: str = "keys") -> DataFrame:
    return df.where(extended_ok(F.col(keys_col)))


def filter_originals(df: DataFrame, post_col: str = "post") -> DataFrame:
    return df.where(original_ok(F.col(post_col)))
