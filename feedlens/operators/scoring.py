"""Sentiment scoring operators.

* :func:`score_sentiment` - lexicon scoring (see :mod:`feedlens.functions.sentiment`).
  A lexicon is configuration, which doesn't grow with the posts: it is read once
  and becomes a literal, and scoring is a narrow projection at every size.
* :func:`neutral_on_failure` / :func:`drop_on_failure` - what a job does with
  a row whose text could not be scored (a null ``sentiment``).
* :func:`score_with_model` - a user-supplied model behind an iterator pandas
  UDF, created once per task; a row on which the model raises gets null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.lookup import word_lookup
from feedlens.functions.sentiment import NEGATORS, WEIGHT_SCALE, score_struct, signed_hits, signed_weights, sum_of
from feedlens.functions.text import tokens
from feedlens.operators.keywords import KeywordSet
from feedlens.operators.staging import compute_once

SENTIMENT_TYPE = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
])


@dataclass(frozen=True)
class Lexicon:
    """Word weights; a word listed more than once has the greatest."""

    entries: tuple[tuple[str, int], ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Lexicon":
        """Read a ``(word, weight)`` table; rows with a null are left out."""
        words = table.select(F.lower(F.trim("word")).alias("word"), "weight").where(
            F.col("word").isNotNull() & F.col("weight").isNotNull())
        return cls(tuple(sorted((r["word"], int(r["weight"])) for r in words.collect())))

    def as_dict(self) -> dict[str, int]:
        return dict(sorted(self.entries))


def score_sentiment(df: DataFrame, text: Column, lexicon: Lexicon, out: str = "sentiment",
                    hits_col: str | None = None) -> DataFrame:
    """Add ``out`` = ``{score, magnitude}`` of ``text``; null text gives null.

    With ``hits_col`` the number of lexicon hits is added as well (null for
    null text).
    """
    staged = compute_once(df, _sent_tokens=tokens(text))
    staged = compute_once(staged, _sent_hits=signed_hits(F.col("_sent_tokens"), word_lookup(lexicon.as_dict(), "int")))
    hits = F.col("_sent_hits")
    n = F.size(hits)
    result = F.when(F.col("_sent_tokens").isNotNull(), score_struct(sum_of(hits), sum_of(hits, True), n))
    staged = staged.withColumn(out, result)
    if hits_col:
        staged = staged.withColumn(hits_col, F.when(F.col("_sent_tokens").isNotNull(), n.cast("bigint")))
    return staged.drop("_sent_tokens", "_sent_hits")


def score_toward_keywords(df: DataFrame, text: Column, keywords: KeywordSet, lexicon: Lexicon) -> DataFrame:
    """One row per tracked keyword that ``text`` names, with the sentiment toward it.

    A lexicon hit speaks of the named keyword nearest to it, counted in tokens, or
    of each of several equally near.  Adds ``keyword, n_hits, score, magnitude``;
    rows that name no keyword are left out.  Texts of posts are short: distances
    are taken from every hit to every place of a keyword.
    """
    staged = compute_once(df, _toks=tokens(text))
    toks = F.col("_toks")
    named = compute_once(staged, _named=keywords.matched(F.array_distinct(toks))).where(F.size("_named") > 0)
    weights = signed_weights(toks, word_lookup(lexicon.as_dict(), "int"))
    places = F.transform("_named", lambda k: F.filter(
        F.transform(toks, lambda t, i: F.when(F.array_contains(F.split(k, " "), t), i)), lambda i: i.isNotNull()))
    found = compute_once(named, _places=places, _hits=F.filter(
        F.transform(weights, lambda w, i: F.struct(w.alias("weight"), i.alias("at"))), lambda h: h["weight"].isNotNull()))
    away = F.transform("_hits", lambda h: F.struct(h["weight"].alias("weight"), F.transform(
        F.col("_places"), lambda at: F.array_min(F.transform(at, lambda i: F.abs(i - h["at"])))).alias("away")))
    rows = compute_once(found, _hits=away).select(*df.columns, "_hits", F.posexplode("_named").alias("_k", "keyword"))
    own = F.transform(F.filter("_hits", lambda h: F.get(h["away"], F.col("_k")) == F.array_min(h["away"])), lambda h: h["weight"])
    rows = compute_once(rows, _own=own)
    mine = F.col("_own")
    return rows.select(*df.columns, "keyword", F.size(mine).cast("bigint").alias("n_hits"),
                       F.inline(F.array(score_struct(sum_of(mine), sum_of(mine, True), F.size(mine)))))


def neutral_on_failure(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """A row whose text could not be scored keeps its place with ``{0, 0}``."""
    zero = F.struct(F.lit(0.0).alias("score"), F.lit(0.0).alias("magnitude"))
    return df.withColumn(col, F.coalesce(F.col(col), zero))


def drop_on_failure(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """A row whose text could not be scored is dropped."""
    return df.where(F.col(col).isNotNull())


# ------------------------------------------------------------------ user model

Model = Callable[[Sequence[Any]], Sequence[Any]]


def _as_pair(value: Any) -> tuple[float | None, float | None]:
    if value is None:
        return (None, None)
    if isinstance(value, dict):
        return (float(value["score"]), float(value["magnitude"]))
    score, magnitude = value
    return (float(score), float(magnitude))


def _score_batch(model: Model, texts: list[Any]) -> list[tuple[float | None, float | None]]:
    try:
        results = list(model(texts))
        if len(results) != len(texts):
            raise ValueError("model returned a different number of results")
        return [_as_pair(r) for r in results]
    except Exception:
        out = []
        for t in texts:
            try:
                out.append(_as_pair(list(model([t]))[0]))
            except Exception:
                out.append((None, None))
        return out


def score_with_model(df: DataFrame, text: Column, factory: Callable[[], Model], out: str = "sentiment") -> DataFrame:
    """Score ``text`` with a model built by ``factory`` once per task.

    The model takes a list of texts and returns one ``(score, magnitude)``
    (or ``{"score", "magnitude"}``, or None) per text.  A batch that raises is
    retried row by row, so only the rows the model fails on get a null
    ``out``.  The UDF is marked nondeterministic so Catalyst never evaluates
    it twice for one row.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()
        for texts in batches:
            values = [None if (t is None or (isinstance(t, float) and pd.isna(t))) else t for t in texts]
            pairs = _score_batch(model, values)
            yield pd.DataFrame({"score": [p[0] for p in pairs], "magnitude": [p[1] for p in pairs]})

    _ship_by_value()
    udf = F.pandas_udf(run, SENTIMENT_TYPE).asNondeterministic()
    staged = df.withColumn("_model_out", udf(text))
    result = F.when(F.col("_model_out")["score"].isNotNull() & F.col("_model_out")["magnitude"].isNotNull(),
                    F.col("_model_out"))
    return staged.withColumn(out, result).drop("_model_out")


def _ship_by_value() -> None:
    """Serialise this package's functions with the UDF itself, so Python
    workers need no copy of the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["feedlens"])


class LexiconModel:
    """A plain-Python lexicon scorer with the same rules as the Spark scorer.

    It is the default model for :func:`score_with_model`, and a template for
    wrapping any other model behind the same list-in, pairs-out interface.
    """

    def __init__(self, entries: dict[str, int]):
        import re

        self._weights = dict(entries)
        self._token = re.compile("[a-z0-9_]+")

    def __call__(self, texts: Sequence[Any]) -> list[tuple[float, float] | None]:
        out: list[tuple[float, float] | None] = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            toks = self._token.findall(text.lower())
            total = absolute = hits = 0
            for i, tok in enumerate(toks):
                w = self._weights.get(tok)
                if w is None:
                    continue
                if i > 0 and toks[i - 1] in NEGATORS:
                    w = -w
                total += w
                absolute += abs(w)
                hits += 1
            out.append((total / (WEIGHT_SCALE * hits), absolute / WEIGHT_SCALE) if hits else (0.0, 0.0))
        return out
