"""Near-copy groups by SimHash fingerprints within a few bits.

A fingerprint bit is set if it is set in over half the hashes of the text's
word shingles.  Documents link when their 64-bit fingerprints differ in at most
``distance`` bits, and a group is everything that links reach.

Linking works on distinct fingerprints, in two steps:

*Probe.*  Bits that vary together are put into the same one of ``distance + 2``
parts.  If the parts' thresholds add up to ``distance - parts + 1``, two linked
fingerprints are within the threshold in one part at least (a part with
threshold -1 is not used).  Thresholds are chosen by dynamic programming to
give the fewest candidate pairs, counted over all fingerprints.  A fingerprint
that has no partner in any part has no link and goes no further.

*Verify.*  Two fingerprints differ in at most two bits exactly if changing one
bit or none in each can make them equal.  Each candidate is therefore sent to
itself and its 64 neighbours, where at most 65 fingerprints can meet.  This
finds all links without comparing pairs, however large a family of copies is.
A larger even ``distance`` changes half of it on each side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.bytetext import raw
from feedlens.llm.components import components
from feedlens.sources.tables import table_path
from feedlens.workspace import materialize, new_run_dir

BITS = 64
SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8) * 256


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of one text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    many = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in
                          zip(starts[:many].tolist(), ends[len(words) - many :].tolist())), np.uint64, many)
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048).reshape(8, 256)
    over_half = (by_byte @ _BYTE_BITS).ravel() * 2 > many
    return int(np.packbits(over_half, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw(batch.column("text"))
            prints = np.fromiter((simhash(data[s:e].tobytes(), shingle) for s, e in zip(offsets[:-1], offsets[1:])),
                                 np.uint64, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def correlated_parts(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Group the bits so that each part takes the bits most correlated with its first."""
    share = np.diag(together) / max(1, total)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / max(1, total) - np.outer(share, share)) / np.outer(spread, spread)
    left, grouped = list(range(BITS)), []
    for k in range(parts, 0, -1):
        first = max(left, key=lambda b: related[b, left].sum())
        chosen = sorted(left, key=lambda b: (b != first, -related[first, b]))[: len(left) // k]
        grouped.append(sorted(chosen))
        left = [b for b in left if b not in chosen]
    return grouped


def allocate(costs: np.ndarray, total: int) -> list[int]:
    """Thresholds from -1 on, one a part, that sum to ``total`` at the least cost.

    ``costs[part, threshold]`` is the number of candidate pairs; -1 costs nothing.
    """
    best = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for threshold in range(-1, len(row)):
                new = cost + (row[threshold] if threshold >= 0 else 0.0)
                if done + threshold not in step or new < step[done + threshold][0]:
                    step[done + threshold] = (new, [*chosen, threshold])
        best = step
    return best[total][1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _candidates(nodes: DataFrame, distance: int) -> DataFrame:
    """The fingerprints that have a partner within the threshold in some part.

    The driver sees counts of bit pairs (64 x 64) and of part values (at most
    2**16 for each part), never fingerprints.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            prints = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(prints, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["pair", "n"])

    spark, parts = nodes.sparkSession, distance + 2
    rows = nodes.select("fingerprint").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS)
    for r in rows:
        together[r.pair] = r.n
    grouped = correlated_parts(together.reshape(BITS, BITS), nodes.count(), parts)
    masks = [sum(1 << b for b in bits) for bits in grouped]
    pieces = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("value"))
                                 for i, m in enumerate(masks)]))
    split = nodes.select("node", "fingerprint", pieces.alias("p")).select("node", "fingerprint", "p.*")
    seen = split.groupBy("part", "value").count().toPandas()
    width, costs, partners = max(map(len, grouped)), np.zeros((parts, 2)), []
    for i, bits in enumerate(grouped):
        own = seen[seen["part"] == i]
        value = own["value"].to_numpy(np.int64).view(np.uint64)
        place = sum(((value >> np.uint64(b)) & np.uint64(1)).astype(np.int64) << k for k, b in enumerate(bits))
        counts = np.zeros(1 << width)
        counts[place] = own["count"]
        near = sum(counts[place ^ (1 << k)] for k in range(len(bits)))
        same = counts[place] - 1
        costs[i] = (counts[place] * same).sum(), (counts[place] * (same + near)).sum()
        partners.append((own["value"].to_numpy(), same > 0, same + near > 0))
    chosen = allocate(costs, distance - parts + 1)
    keys = [(i, int(v)) for i, t in enumerate(chosen) if t >= 0 for v in partners[i][0][partners[i][1 + t]]]
    if not keys:
        return nodes.limit(0)
    part, value = zip(*keys)
    keep = spark.createDataFrame(pa.table({"part": pa.array(part, pa.int32()), "value": pa.array(value, pa.int64())}))
    return split.join(F.broadcast(keep), ["part", "value"]).select("node", "fingerprint").distinct()


def fingerprint_links(nodes: DataFrame, distance: int = 2) -> DataFrame:
    """Links that connect all of ``nodes`` (``node, fingerprint``) whose fingerprints are within ``distance`` bits.

    Of the fingerprints that meet, each is linked with the least node only.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    flips = [_signed(sum(1 << b for b in bits)) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    met = _candidates(nodes, distance).select(
        "node", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda x: x.bitwiseXOR(F.col("fingerprint")))).alias("near"))
    return (met.withColumn("least", F.min("node").over(Window.partitionBy("near"))).where("node <> least")
            .select("node", "least").distinct())


def near_copy_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest ``doc_id`` that links reach, the document's own included.

    Texts without words have fingerprint 0 and link like any other.  Rows that
    share a ``doc_id`` link each by its own text.  A null id
    keeps its row but never names a group; a group of null ids only has null.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, shingle), new_run_dir(spark, "simhash"))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = components(fingerprint_links(nodes.where("node is not null"), distance))
    placed = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(placed, "fingerprint")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``; all columns kept.

    All rows of that ``doc_id`` stay.  Rows without an id stay if one of them is
    in a group where no row has one.
    """
    kept = (near_copy_groups(docs, shingle, distance).where("doc_id <=> component_id")
            .select("doc_id").distinct())
    return docs.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copy_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
