"""Moving hashes between batches of documents and the owners of hash ranges.

A batch sends what it has once per owner, as one compressed row, instead of one
row for each word; owners answer in the same order.  Both sides have a bounded
size whatever the corpus, since their number follows the total size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal(docs: DataFrame, key: Column, batch_bytes: int) -> tuple[DataFrame, int]:
    """Add a column ``batch`` with about ``batch_bytes`` of ``text`` in each; also the number of batches."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    batches = int(total // batch_bytes + 1)
    return docs.withColumn("batch", F.pmod(key, F.lit(batches)).cast("long")), batches


def by_owner(keys: np.ndarray, owners: int) -> list[tuple[int, int, int]]:
    """Owners of sorted 64-bit ``keys`` that have any, each with its range of places."""
    cuts = np.searchsorted(keys, np.arange(1, owners, dtype=np.uint64) * np.uint64((2**64 - 1) // owners))
    edges = [0, *cuts.tolist(), len(keys)]
    return [(o, a, b) for o, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes.  Like bytes lie together, so what sorted hashes share takes no room."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    """The ``size`` numbers that ``pack`` was given."""
    width = np.dtype(kind).itemsize
    plain = np.frombuffer(pa.decompress(packed, size * width, "zstd", asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(plain.reshape(width, size).T).view(kind).ravel() if size else np.zeros(0, kind)
