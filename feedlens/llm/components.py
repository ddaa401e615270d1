"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.workspace import materialize, new_run_dir


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For each ``node``, the least of it and all its neighbours."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every linked node.

    ``links`` has two columns of nodes.  Each round hangs a node's larger
    neighbours, then its smaller ones, on the least of them, which turns every
    component into a star within a number of rounds that grows as the logarithm
    of its size.  Rounds are written to the shared work folder, so none is
    computed again.  A node with very many links only meets partial aggregation
    and joins that Spark can split.
    """
    a, b = links.columns
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    state = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other"),
                        f"{folder}/links")
    before, step = None, 0
    while True:
        both = state.unionByName(state.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (both.join(_least_neighbour(both), "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = _least_neighbour(larger)
        smaller = (larger.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
                   .unionByName(least.select("node", F.col("least").alias("other"))).where("node <> other").distinct())
        state = materialize(smaller, f"{folder}/{step}")
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before or not now[0]:
            return state.select("node", F.col("other").alias("component"))
        before, step = now, step + 1
