"""Lexicon sentiment as native column expressions.

The scorer follows the lexicon-based method of Taboada et al. (2011),
"Lexicon-Based Methods for Sentiment Analysis":

* tokens are maximal runs of ``[a-z0-9_]`` in the lower-cased text;
* a token found in the lexicon is a hit, weight 0 included;
* a hit's weight changes sign when the token just before it is a negator;
* ``score = sum(w) / (5 * hits)`` lies in [-1, 1];
  ``magnitude = sum(|w|) / 5``;
* no hits gives ``{0, 0}``; null text gives a null struct.

The word list is a literal (see :mod:`feedlens.functions.lookup`), so scoring is
a narrow projection evaluated inside the executors' JVM with no shuffle and
no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


# Words that flip the sign of the next token's weight.
NEGATORS = ("not", "no", "never")
# Weights lie in [-5, 5]; dividing by this maps a mean weight into [-1, 1].
WEIGHT_SCALE = 5.0


def signed_weights(token_array: Column, weight_of: Callable[[Column], Column]) -> Column:
    """Weight of each token, negated after a negator; null for tokens that are no hits."""
    negators = F.array(*[F.lit(n) for n in NEGATORS])
    return F.transform(
        token_array,
        lambda t, i: F.when(F.array_contains(negators, F.get(token_array, i - 1)), -1).otherwise(1) * weight_of(t))


def signed_hits(token_array: Column, weight_of: Callable[[Column], Column]) -> Column:
    """Weights of the hits among ``token_array``, negated after a negator."""
    return F.filter(signed_weights(token_array, weight_of), lambda w: w.isNotNull())


def score_struct(total: Column, absolute: Column, n_hits: Column) -> Column:
    """``{score, magnitude}`` from the sum of weights, of |weights| and the hit count."""
    score = F.when(n_hits > 0, total.cast("double") / (F.lit(WEIGHT_SCALE) * n_hits)).otherwise(F.lit(0.0))
    magnitude = F.when(n_hits > 0, absolute.cast("double") / F.lit(WEIGHT_SCALE)).otherwise(F.lit(0.0))
    return F.struct(score.alias("score"), magnitude.alias("magnitude"))


def sum_of(values: Column, absolute: bool = False) -> Column:
    """Integer sum of an array of ints (0 for an empty array)."""
    if absolute:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + F.abs(x))
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

