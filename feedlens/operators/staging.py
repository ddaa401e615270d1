"""Evaluate expensive expressions once per row.

Catalyst freely inlines a projected expression into the filters above it
and into the projections that use it - including into the body of a
higher-order function, where it is then re-evaluated for every array
element.  For JSON parsing and tokenising this multiplies the work.  A
one-row generator is a boundary the optimizer does not inline across, so
columns computed here are evaluated exactly once per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` to ``df``, each evaluated once per row."""
    if not columns:
        return df
    replaced = [c for c in df.columns if c not in columns]
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*replaced, F.inline(F.array(packed)))
