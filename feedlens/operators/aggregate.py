"""Aggregation building blocks shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sentiment_measures(score: Column, magnitude: Column) -> list[Column]:
    """n_posts, n_positive, n_negative, n_neutral, avg_score, avg_magnitude."""
    return [
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(score > 0).alias("n_positive"),
        F.count_if(score < 0).alias("n_negative"),
        F.count_if(score == 0).alias("n_neutral"),
        F.avg(score).alias("avg_score"),
        F.avg(magnitude).alias("avg_magnitude"),
    ]


def summarize_sentiment(df: DataFrame, by: Sequence[Column | str], sentiment: str = "sentiment") -> DataFrame:
    """Post count and sentiment mix per group (partial aggregation before the shuffle)."""
    s = F.col(sentiment)
    return df.groupBy(*by).agg(*sentiment_measures(s["score"], s["magnitude"]))


def counts_by_label(df: DataFrame, label: Column, labels: Sequence[str], label_name: str,
                    count_name: str) -> DataFrame:
    """One row per label in ``labels`` (zeros included) with its row count.

    Computed as one global aggregate of conditional counts - every task
    contributes a partial row, so no label value can concentrate rows in one
    task - and then unpivoted.
    """
    wide = df.agg(*[F.count_if(label == F.lit(name)).alias(f"_n{i}") for i, name in enumerate(labels)])
    stacked = ", ".join(f"'{name}', _n{i}" for i, name in enumerate(labels))
    return wide.selectExpr(f"stack({len(labels)}, {stacked}) as ({label_name}, {count_name})")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each group ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= k)


def sentiment_by_window(df: DataFrame, duration: str = "1 minute", by: Sequence[Column | str] = (),
                        watermark: str | None = None, time_col: str = "created_at",
                        sentiment: str = "sentiment") -> DataFrame:
    """Post count and sentiment mix per tumbling window of ``time_col`` (and
    ``by`` keys), for batch or streaming input.

    With a ``watermark`` the aggregation keeps state only for open windows and,
    in append mode, emits each window once when the watermark passes it.
    Rows with a null time are left out.
    """
    rows = df.where(F.col(time_col).isNotNull())
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    s = F.col(sentiment)
    grouped = rows.groupBy(F.window(F.col(time_col), duration).alias("_w"), *by).agg(
        *sentiment_measures(s["score"], s["magnitude"]))
    keys = [c for c in grouped.columns if c not in ("_w", "n_posts", "n_positive", "n_negative", "n_neutral",
                                                    "avg_score", "avg_magnitude")]
    return grouped.select(F.col("_w")["start"].alias("window_start"), F.col("_w")["end"].alias("window_end"),
                          *keys, "n_posts", "n_positive", "n_negative", "n_neutral", "avg_score", "avg_magnitude")


def outcome_counts(df: DataFrame, outcome: Column, outcomes: Sequence[str]) -> DataFrame:
    """``(outcome, n)`` for every name in ``outcomes``, zeros included; the
    counts sum to the number of rows of ``df`` when every row has an outcome."""
    return counts_by_label(df, outcome, outcomes, "outcome", "n")
