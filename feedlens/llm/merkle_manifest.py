"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every document is a leaf.  The leaves of a source, by ``doc_id``, are hashed in
runs of 16, their digests again, and so on up to one digest for the source; the
sources' digests give the root in the same way (Merkle, 1987).  The built levels
are stored as rows of nodes, each with its children's digests and a link to its
parent.

To check documents, a recursive query climbs from the leaves along these links.
Each step folds what the documents hash to now into the parent's digest and
appends the siblings that it met.  The 16 leaves of a run have the same way up, so
they climb as one row: their *claims* are the digests of the run that follow from
each leaf, one for all intact ones.  A document is intact if its claim arrives at
the stored root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.ranks import ranked
from feedlens.workspace import materialize, new_run_dir

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree over the sources' digests; those of the sources are numbered from 0.
TOP = -1
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB_SQL = """
WITH RECURSIVE climb (run, claims, parent, place, siblings) AS (
  SELECT node, claims, parent, place, X'' FROM {runs}
  UNION ALL
  SELECT c.run,
         transform(c.claims, x -> sha2(concat(array_join(slice(n.children, 1, c.place), ''), x, array_join(slice(n.children, c.place + 2, size(n.children)), '')), 256)),
         n.parent, n.place,
         concat(c.siblings, unhex(concat(array_join(slice(n.children, 1, c.place), ''), array_join(slice(n.children, c.place + 2, size(n.children)), ''))))
  FROM climb c JOIN {nodes} n ON n.node = c.parent)
SELECT run, claims, siblings FROM climb WHERE parent IS NULL
"""


@dataclass(frozen=True)
class Manifest:
    """``runs`` of leaves, inner ``nodes`` and ``sources`` with their digests, all stored; ``root`` is None without rows."""

    runs: DataFrame
    nodes: DataFrame
    sources: DataFrame
    root: str | None


def leaf_digest(text: Column | None = None) -> Column:
    """SHA-256 over a document's fields, each led by its length in bytes, so that no two rows read alike."""
    values = {name: F.col(name).cast("string") for name in FIELDS} | ({} if text is None else {"text": text})
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values.values()]), 256)


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.concat_ws(".", tree, F.lit(level), place)


def _others(digests: Column, i: Column) -> tuple[Column, Column]:
    """Those before and after place ``i``, each joined."""
    return F.array_join(F.slice(digests, 1, i), ""), F.array_join(F.slice(digests, i + 2, FANOUT), "")


def _up(level: int, sources: int) -> list[Column]:
    """Link of a node to its parent: in its own tree, or for a source's last node in the top one; null at the root."""
    at = F.floor(F.col("place_in_level") / FANOUT)
    top = F.when(F.col("tree") != TOP, _node(F.lit(TOP), 1, F.floor(F.col("tree") / FANOUT))) if sources > 1 else F.lit(None).cast("string")
    inner = F.col("left") > 1
    return [F.when(inner, _node(F.col("tree"), level + 1, at)).otherwise(top).alias("parent"),
            F.when(inner, F.col("place_in_level") % FANOUT).otherwise(F.col("tree") % FANOUT).cast("int").alias("place")]


def _levels(below: DataFrame, most: int, sources: int, folder: str, level: int = 1) -> None:
    """Write the nodes of one level after the other.  ``below`` has ``tree, place_in_level, digest, left``: the nodes of
    the level under it, and how many it has in each tree."""
    while most > 1:
        run = F.floor(F.col("place_in_level") / FANOUT).alias("run")
        children = F.transform(F.array_sort(F.collect_list(F.struct("place_in_level", "digest"))), lambda x: x["digest"])
        nodes = (below.where("left > 1").groupBy("tree", run, F.ceil(F.col("left") / FANOUT).alias("left")).agg(children.alias("children"))
                 .select("tree", F.col("run").alias("place_in_level"), "left", "children", F.sha2(F.array_join("children", ""), 256).alias("digest")))
        nodes = nodes.select(_node(F.col("tree"), level, F.col("place_in_level")).alias("node"), "*", *_up(level, sources))
        below, most, level = materialize(nodes, f"{folder}/tree_level={level}"), -(-most // FANOUT), level + 1


def build(docs: DataFrame, text_now: Column | None = None, folder: str | None = None) -> Manifest:
    """Build the manifest of ``docs`` (``doc_id, source, lang, n_chars, text``; other columns are left out).

    ``text_now`` is what the check finds as each document's text, by default the
    text itself.  Rows that share a ``doc_id`` are leaves of their own, in the order
    of their digests; nulls come first.
    """
    spark, folder = docs.sparkSession, folder or new_run_dir(docs.sparkSession, "manifest")
    leaf = leaf_digest()
    hashed = materialize(docs.select("doc_id", "source", leaf.alias("leaf"), (leaf if text_now is None else leaf_digest(text_now)).alias("now")),
                         f"{folder}/hashed")
    leaves = ranked(hashed, "source", ["doc_id", "leaf", "now"], f"{folder}/sorted")
    sizes = materialize(ranked(hashed.groupBy("source").agg(F.count("*").alias("size")), None, ["source"], f"{folder}/by_source")
                        .withColumnRenamed("rank", "tree"), f"{folder}/sizes")
    many, most = sizes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    placed = leaves.join(sizes.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    # The first level is made of runs of leaves, which keep what they need to climb.
    run = F.floor(F.col("rank") / FANOUT).alias("place_in_level")
    met = F.array_sort(F.collect_list(F.struct("rank", "doc_id", "leaf", "now")))
    runs = placed.groupBy("tree", run, "size").agg(met.alias("met")).withColumn("all", F.transform("met", lambda x: x["leaf"]))

    def claim(x: Column, i: Column) -> Column:
        left, right = _others(F.col("all"), i)
        return F.when(F.col("size") == 1, x["now"]).otherwise(F.sha2(F.concat(left, x["now"], right), 256))

    digest = F.when(F.col("size") == 1, F.col("all")[0]).otherwise(F.sha2(F.array_join("all", ""), 256))
    runs = runs.select("tree", "place_in_level", F.ceil(F.col("size") / FANOUT).alias("left"), digest.alias("digest"),
                       F.transform("met", lambda x: x["doc_id"]).alias("doc_ids"), F.col("all").alias("leaves"), F.transform("met", claim).alias("each"))
    claims = F.array_distinct("each")
    runs = runs.withColumn("claims", claims).withColumn("which", F.transform("each", lambda x: F.array_position("claims", x).cast("int"))).drop("each")
    runs = materialize(runs.select(_node(F.col("tree"), 1, F.col("place_in_level")).alias("node"), "*", *_up(1, many)), f"{folder}/runs")
    first = runs.select("tree", "place_in_level", "left", "digest")
    spark.createDataFrame([], "node string, tree long, place_in_level long, left long, children array<string>, digest string, parent string, place int"
                          ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/nodes/tree_level=0")
    _levels(first, -(-most // FANOUT), many, f"{folder}/nodes", 2)
    inner = spark.read.parquet(f"{folder}/nodes")
    tops = first.where("left = 1").select("tree", "digest").unionByName(inner.where("left = 1").select("tree", "digest"))
    tops = materialize(tops.join(sizes, "tree").select("source", "tree", F.col("digest").alias("subroot")), f"{folder}/sources")
    _levels(tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place_in_level"), F.lit(many).cast("long").alias("left"),
                        F.col("subroot").alias("digest")), many, many, f"{folder}/top", 1)
    nodes = inner.drop("tree_level")
    if many > 1:
        nodes = nodes.unionByName(spark.read.parquet(f"{folder}/top").drop("tree_level"))
        root = nodes.where((F.col("tree") == TOP) & F.col("parent").isNull()).first()["digest"]
    else:
        root = tops.first()["subroot"] if many else None
    return Manifest(runs, nodes, tops, root)


def climb(manifest: Manifest) -> DataFrame:
    """Check every document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``proof_sha256`` is the digest of all siblings from the leaf to the root.
    """
    runs, nodes, sources = manifest.runs, manifest.nodes, manifest.sources
    spark = runs.sparkSession
    # The query has one row for each run and level, without a bound that would suit all tables.
    before = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        arrived = materialize(spark.sql(CLIMB_SQL, runs=runs.select("node", "claims", "parent", "place"), nodes=nodes), new_run_dir(spark, "climb"))
    finally:
        spark.conf.unset(_ROW_LIMIT) if before is None else spark.conf.set(_ROW_LIMIT, before)
    root = F.lit(manifest.root).cast("string")
    met = (runs.select("node", "tree", "doc_ids", "leaves", "which").join(arrived.withColumnRenamed("run", "node"), "node")
           .join(sources.select("tree", "subroot"), "tree"))
    found = met.select("subroot", "siblings", "claims", "leaves", F.posexplode(F.arrays_zip("doc_ids", "which")).alias("i", "x"))
    folded = F.col("claims")[F.col("x.which") - 1]
    proof = F.concat(*_others(F.col("leaves"), F.col("i")), F.lower(F.hex("siblings")))
    return found.select(F.col("x.doc_ids").alias("doc_id"), F.col("leaves")[F.col("i")].alias("leaf"), "subroot", root.alias("root"),
                        F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root"), (folded == root).alias("verified"))
