"""Who drives the talk: influence of authors over who retweets, quotes and answers whom.

Influence is PageRank (Page et al., 1999) with damping 0.85, where authors who
link to nobody share their weight with everyone.  What they share only scales
the whole ranking, so it is left out of the rounds and put right at the end by
making all influences sum to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.parse import embedded, feed_posts
from feedlens.operators.staging import compute_once
from feedlens.sources import tables
from feedlens.workspace import materialize, new_run_dir

DAMPING = 0.85
# Rounds end when a job's rounds add no more than this share to any author's weight.
# What all later rounds would add is then under half of it.
TOLERANCE = 5e-4
ROUNDS_A_JOB = 8


def author_links(lines: DataFrame) -> DataFrame:
    """Distinct ``source, target``: the author of a post, and one whom it retweets, quotes or answers."""
    posts = feed_posts(lines, fields=["user.id", "retweeted_status", "quoted_status", "in_reply_to_user_id_str"])
    p = F.col("post")
    answered = p["in_reply_to_user_id_str"]
    targets = compute_once(posts, _links=F.array(
        embedded(p["retweeted_status"])["user"]["id"], embedded(p["quoted_status"])["user"]["id"],
        F.when(F.regexp_like(answered, F.lit("^-?[0-9]+$")), answered.try_cast("bigint"))))
    return (targets.select(p["user"]["id"].alias("source"), F.explode("_links").alias("target"))
            .where("source <> target").distinct())


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``user_id, n_sources, influence`` of every author in distinct ``links`` (``source, target``).

    Several rounds run in one job; its result is written to the shared work
    folder, so a lost executor costs no earlier rounds.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "influence")
    links = materialize(links, f"{folder}/links")
    shares = materialize(links.join(links.groupBy("source").agg((damping / F.count("*")).alias("share")), "source"),
                         f"{folder}/shares")
    authors = materialize(links.select(F.explode(F.array("source", "target")).alias("author")).distinct()
                          .withColumn("weight", F.lit(1.0)), f"{folder}/authors")
    state, step, change = authors, 0, 1.0
    while change is not None and change > tolerance:
        before = state.withColumnRenamed("weight", "old")
        for _ in range(ROUNDS_A_JOB):
            passed = (state.join(shares, F.col("author") == F.col("source"))
                      .select(F.col("target").alias("author"), (F.col("weight") * F.col("share")).alias("weight")))
            state = authors.unionByName(passed).groupBy("author").agg(F.sum("weight").alias("weight"))
        state = materialize(state, f"{folder}/{step}")
        change = state.join(before, "author").agg(F.max(1 - F.col("old") / F.col("weight"))).first()[0]
        step += 1
    total = state.agg(F.sum("weight")).first()[0]
    sources = links.groupBy(F.col("target").alias("author")).agg(F.count("*").alias("n_sources"))
    return state.join(sources, "author", "left").select(
        F.col("author").alias("user_id"), F.coalesce("n_sources", F.lit(0)).cast("long").alias("n_sources"),
        (F.col("weight") / F.lit(total or 1.0)).alias("influence"))


def author_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every feed author who links to another or is linked to."""
    return influence(author_links(tables.feed_lines(spark, tables_dir)))
