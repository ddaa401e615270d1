"""Keyword tracking: which tracked phrases a post mentions.

A keyword is an active tracked phrase reduced to its tokens joined by one
space, so ``' Vaultix '``, ``'#vaultix'`` and ``'VAULTIX'`` are one keyword.
A post matches a keyword when every keyword token occurs among the post's
tokens, in any order.  The post's tokens come from its long text (else its
short text), its expanded links and the same fields of the posts it
retweets or quotes.

The keyword list is configuration, which doesn't grow with the posts.  It is read
once and becomes a literal that holds each keyword under its first token, so a
post is only compared with keywords that begin with one of its tokens, and
matching is a narrow projection at every size of the list.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.lookup import word_lookup
from feedlens.functions.text import keyword_of, tokens
from feedlens.operators.parse import embedded, expanded_urls, post_text
from feedlens.operators.staging import compute_once

# Post fields the match reads (for narrowing the post parse).
MATCH_FIELDS = ["text", "extended_tweet", "entities.urls", "retweeted_status", "quoted_status"]


@dataclass(frozen=True)
class KeywordSet:
    """The tracked keywords, ascending: tokens joined by one space."""

    keywords: tuple[str, ...]

    @classmethod
    def from_terms(cls, tracked_terms: DataFrame) -> "KeywordSet":
        """The distinct keywords of the active phrases."""
        found = (tracked_terms.where(F.col("active"))
                 .select(keyword_of("phrase").alias("keyword"))
                 .where(F.col("keyword") != "")
                 .distinct())
        return cls(tuple(sorted(r["keyword"] for r in found.collect())))

    @property
    def names(self) -> list[str]:
        return list(self.keywords)

    def matched(self, post_tokens: Column) -> Column:
        """Keywords (ascending) all of whose tokens occur in ``post_tokens``,
        which are distinct; none for null."""
        by_first = defaultdict(list)
        for keyword in self.keywords:
            by_first[keyword.split(" ")[0]].append(keyword)
        starting = word_lookup(by_first, "array<string>")
        candidates = F.flatten(F.filter(F.transform(post_tokens, starting), lambda found: found.isNotNull()))
        hits = F.filter(candidates, lambda k: F.forall(F.split(k, " "), lambda t: F.array_contains(post_tokens, t)))
        return F.coalesce(F.array_sort(hits), F.array().cast("array<string>"))


def match_text(post: Column, retweeted: Column, quoted: Column) -> Column:
    """All text a post is matched on: its own text and links, and those of
    the posts it retweets or quotes, joined by spaces."""
    parts = F.concat(
        F.array(post_text(post)), expanded_urls(post),
        F.array(post_text(retweeted)), expanded_urls(retweeted),
        F.array(post_text(quoted)), expanded_urls(quoted),
    )
    return F.array_join(parts, " ")


def with_match_tokens(posts: DataFrame, post_col: str = "post") -> DataFrame:
    """Add ``match_tokens`` (distinct tokens matched against keywords)."""
    p = F.col(post_col)
    staged = compute_once(posts, _rt=embedded(p["retweeted_status"]), _qt=embedded(p["quoted_status"]))
    text = match_text(p, F.col("_rt"), F.col("_qt"))
    return compute_once(staged, match_tokens=F.array_distinct(tokens(text))).drop("_rt", "_qt")


def track_keywords(posts: DataFrame, keywords: KeywordSet, post_col: str = "post",
                   keep_unmatched: bool = False) -> DataFrame:
    """Add ``matched`` (ascending keywords); drop posts with none unless asked."""
    staged = with_match_tokens(posts, post_col)
    out = compute_once(staged, matched=keywords.matched(F.col("match_tokens"))).drop("match_tokens")
    return out if keep_unmatched else out.where(F.size("matched") > 0)


def keywords_in_text(df: DataFrame, text: Column, keywords: KeywordSet, out: str = "matched") -> DataFrame:
    """Add ``out``: the keywords (ascending) whose tokens all occur in ``text``."""
    staged = compute_once(df, _kw_tokens=F.array_distinct(tokens(text)))
    return compute_once(staged, **{out: keywords.matched(F.col("_kw_tokens"))}).drop("_kw_tokens")
