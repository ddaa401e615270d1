"""Mixing sources to target weights by repeating their documents.

Each source gets a number of words to contribute.  A source's repetition rate
is its target over its size; a document is emitted ``floor(rate)`` times, and
once more if a number drawn from its own identity falls below the fraction.
The draw depends only on the document and a seed, so reruns agree and no rows
are shuffled to take it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3.0


def word_count(text: Column) -> Column:
    """Number of words; 0 for null.

    Runs of non-blank characters shrink to one mark each, which is cheaper than
    collecting them.
    """
    marks = F.translate(F.regexp_replace(text, WORD, "x"), " \t\n\x0b\f\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words that each source should contribute, from ``source, source_size, weight``.

    The sum of all sizes is shared by weight.  No source goes beyond
    ``max_repeats`` times its size; what it can't take is shared among the
    others, again by weight.  Sources reach their limit in the order of limit
    over weight, so one pass in that order finds which do.  The table has one
    row for each source, and the pass works on those rows alone.
    """
    limit = F.col("source_size") * F.lit(max_repeats)
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.col("all_words") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.col("all_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    shared = (sizes.withColumn("all_words", F.sum("source_size").over(everything))
              .withColumn("all_weight", F.sum("weight").over(everything))
              .withColumn("level", level)
              .withColumn("full", F.col("level") * F.col("weight") >= limit))
    # The level is the same for all sources below their limit: that of the first of them.
    return (shared.withColumn("level", F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), "level")))
                              .over(everything)["level"])
            .select("source", "source_size", "weight",
                    F.when(F.col("full"), limit).otherwise(F.col("level") * F.col("weight")).alias("target")))


def code_point_weights(sizes: DataFrame, pattern: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for sources by code point order, null last, repeating ``pattern``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, pattern)), place % len(pattern) + 1))


def with_copies(docs: DataFrame, weigh=code_point_weights, max_repeats: float = MAX_REPEATS,
                seed: int = 17) -> DataFrame:
    """Add to each document its size, its source's size and target, and the copies to emit.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are left
    out.  Null and empty texts have size 0.  Documents of one source that agree
    in id and text get the same number of copies.  A source without words has
    target 0 and none of its documents are emitted.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(weigh(sizes), max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    joined = sized.join(targets.withColumnRenamed("source", "of_source"),
                        F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"))


def mix_sources(docs: DataFrame, weigh=code_point_weights, max_repeats: float = MAX_REPEATS,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as its source's rate asks, all columns kept.

    The per-source rates are a small table; documents are read twice and not
    shuffled as long as it is broadcast.
    """
    size = word_count(F.col("text"))
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    rates = source_targets(weigh(sizes), max_repeats).select(
        F.col("source").alias("of_source"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"))
    # Whole rows are one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) / F.lit(float(1 << 53))
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")
    return (rows.join(rates, F.col("doc.source").eqNullSafe(F.col("of_source")))
            .select("doc", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns]))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
