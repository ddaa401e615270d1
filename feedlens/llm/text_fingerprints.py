"""Document fingerprints from closed syncmers.

A stretch of ``K`` bytes is a closed syncmer if the least hash among its inner
stretches of ``S`` bytes lies at its start or end.  Whether a stretch is chosen
depends on its own bytes alone, so texts that share a passage share the
passage's anchors, wherever it stands.  ``anchors`` lists them with their
places, for matching passages by position; a text's fingerprint is the
``SKETCH`` least anchor hashes, which estimates the share of anchors that two
texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bytetext import char_starts, prefix_hash, raw, span_hash
from feedlens.sources.tables import table_path

K, S, SKETCH = 20, 9, 64
PART_BYTES = 64 << 20


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def syncmers(data: np.ndarray, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the closed syncmers of one text.

    A text that has none gets one anchor for the whole of it; an empty text has
    no anchor.
    """
    if len(data) >= k:
        prefix = prefix_hash(data)
        at = np.arange(len(data) - s + 1)
        inner = span_hash(prefix, at, at + s)
        least = sliding_min(inner, k - s + 1)
        starts = np.flatnonzero((least == inner[: len(least)]) | (least == inner[k - s :]))
        if len(starts):
            return starts, span_hash(prefix, starts, starts + k)
    whole = np.zeros(min(1, len(data)), np.int64)
    return whole, span_hash(prefix_hash(data), whole, whole + len(data))


def sketch(data: np.ndarray) -> np.ndarray:
    """The least anchor hashes of one text, cut to 32 bits, in order."""
    return np.unique(syncmers(data)[1] >> np.uint64(32))[:SKETCH].astype(">u4")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common anchors; 1 for equal fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    least = np.union1d(a, b)[:SKETCH]
    return float((np.isin(least, a) & np.isin(least, b)).mean())


def anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, start, anchor`` for every closed syncmer of every whole text; starts count code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw(batch.column("text"))
            for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                starts, hashes = syncmers(data[a:b])
                places = np.cumsum(char_starts(data[a:b]))[starts] - 1 if len(starts) else starts
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.full(len(starts), row))), pa.array(places.astype(np.int64)),
                     pa.array(hashes.view(np.int64))], ["doc_id", "start", "anchor"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, start long, anchor long")


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents to ranges of ``doc_id``, each range closed by a copy of the next one's first document.

    Rows come sorted by range and id, so a task that reads them in order sees
    every document followed by its successor; after the last comes the first.
    Texts move once.  The driver sees one id for each range.  A null id counts
    as the smallest.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("_key"))
    total = keyed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(total // PART_BYTES + 1)
    cuts = keyed.agg(F.percentile_approx("_key", [i / parts for i in range(1, parts)] or [0.5], F.lit(max(100_000, 10 * parts)))).first()[0]
    bounds = np.unique(np.array(cuts if parts > 1 and cuts else [], np.int64))

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(np.int64), "left").astype(np.int32))

    first = sorted(keyed.select("_key").groupBy(range_of("_key").alias("part")).agg(F.min("_key").alias("first")).collect())
    before = {row["first"]: first[i - 1]["part"] for i, row in enumerate(first)}
    keys, into = np.array(list(before), np.int64), np.array(list(before.values()), np.int32)

    @F.pandas_udf("array<int>")
    def ranges_of(key: pd.Series) -> pd.Series:
        key = key.to_numpy(np.int64)
        own = np.searchsorted(bounds, key, "left").tolist()
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return pd.Series([[o, b] if is_first else [o] for o, b, is_first in
                          zip(own, into[place].tolist(), (keys[place] == key).tolist())])

    return (keyed.select("doc_id", "text", "_key", F.posexplode(ranges_of("_key")).alias("is_copy", "part"))
            .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "is_copy", "_key", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, a changed version of it, and compare both and the next document.

    The changed text has its last quarter of code points (rounded down) replaced
    by the first as many of the next document by ascending id.  Rows that share
    an id follow each other by text.  Empty texts have an empty fingerprint.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, is_copy, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "is_copy", "part"))):
                own = sketch(np.frombuffer(text.encode(), np.uint8))
                if last and last[0] == part:
                    _, before_id, before, its = last
                    cut = len(before) // 4
                    edited = (before[: len(before) - cut] + text[:cut]).encode()
                    changed = sketch(np.frombuffer(edited, np.uint8))
                    out.append((before_id, len(before), hashlib.sha256(edited).hexdigest(), its.tobytes().hex(),
                                changed.tobytes().hex(), likeness(its, changed), likeness(its, own)))
                last = None if is_copy else (part, doc_id, text, own)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    id_type = pa.int64() if docs.schema["doc_id"].dataType.simpleString() == "bigint" else pa.int32()
    schema = pa.schema([("doc_id", id_type), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next(docs).select("doc_id", "text", "is_copy", "part").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to the next document."""
    return compare_with_edits(spark.read.parquet(table_path(tables_dir, "documents")))
