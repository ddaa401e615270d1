"""Text helpers: the tokeniser shared by keyword matching and lexicon scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of these characters in lower-cased text, so
# '#Bitcoin' yields 'bitcoin' and 'bitcoiner' stays one token.
TOKEN_PATTERN = "[a-z0-9_]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(F.lower(F.col(text) if isinstance(text, str) else text),
                                F.lit(TOKEN_PATTERN), 0)


def keyword_of(phrase: Column | str) -> Column:
    """A tracked phrase reduced to its tokens joined by one space."""
    return F.array_join(tokens(phrase), " ")


# Unicode white space (as Python's str.isspace counts it): the Unicode
# White_Space characters plus the information separators U+001C..U+001F.
_BLANK = r"(?U)^[\s\x{1c}-\x{1f}]*$"


def blank(text: Column) -> Column:
    """True for empty or white-space-only text (null stays null)."""
    return F.regexp_like(text, F.lit(_BLANK))


def whole_number(text: Column) -> Column:
    """The whole number that ``text`` spells, 0 for blank text; null for any other
    text and for numbers beyond 64 bits."""
    return F.when(F.regexp_like(text, F.lit(r"^\s*$")), F.lit(0).cast("bigint")).when(
        F.regexp_like(text, F.lit(r"^\s*[+-]?[0-9]+\s*$")), text.try_cast("bigint"))
