"""Removing byte strings that another document has already.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller
id is removed; overlapping strings count, and none crosses a document.

*Dealing.*  Equal strings have the same least inner hash.  Consecutive strings
that share it form a short segment, so all occurrences of a string meet at the
owner of one hash.  A first exchange tells each batch of documents which hashes
occur in more than one document; only their segments move, and a batch sends
each distinct segment once, with its smallest document.

*Sorting.*  An owner sorts the strings of all its segments together by columns,
from the last to the first: each round puts the next symbol before every string
and moves the strings into the order of their new beginnings, as in building
the Burrows-Wheeler transform of a collection.  Neighbours in the final order
whose common prefix is the whole string are equal, and the smallest document of
each run of equals goes back to the batches.
"""

from __future__ import annotations



import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bytetext import mix, pieces, prefix_hash, raw, span_hash
from feedlens.llm.exchange import by_owner, deal, pack, unpack
from feedlens.llm.text_fingerprints import sliding_min
from feedlens.sources.tables import table_path

LENGTH, INNER = 50, 20
BATCH_BYTES = 8 << 20
_NO_ID = (1 << 63) - 1
_MESSAGE = "batch long, owner long, size long, keys binary, lengths binary, ids binary, bytes binary"


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of strings with one least inner hash: first start, number of strings, that hash, text of each."""
    reach = length - INNER + 1
    out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]]
    for row, part, edges in pieces(data, offsets):
        if len(part) < length:
            continue
        at = np.arange(len(part) - INNER + 1)
        least = sliding_min(span_hash(prefix_hash(part), at, at + INNER), reach)
        sizes = np.maximum(np.diff(edges) - length + 1, 0)
        starts = np.arange(sizes.sum()) + np.repeat(edges[:-1] - np.cumsum(sizes) + sizes, sizes)
        if not len(starts):
            continue
        value = mix(least[starts])  # least hashes are small; owners have even ranges
        new = np.concatenate(([True], (value[1:] != value[:-1]) | (starts[1:] != starts[:-1] + 1)))
        place = np.arange(len(starts))
        new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % reach == 0
        begins = np.flatnonzero(new)
        for column, x in zip(out, (starts[begins] + offsets[row], np.diff(np.append(begins, len(starts))), value[begins])):
            column.append(x)
    first, many, value = map(np.concatenate, out)
    return first, many, value, np.searchsorted(offsets, first, "right") - 1


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def smallest_ids(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For the string at each start, the smallest id among all equal strings."""
    if not len(starts):
        return ids
    order = np.arange(len(starts))
    for column in range(length - 1, -1, -1):
        order = order[np.argsort(data[starts[order] + column], kind="stable")]
    sorted_starts = starts[order]
    same = np.ones(len(order) - 1, bool)
    for column in range(length):
        symbols = data[sorted_starts + column]
        same &= symbols[1:] == symbols[:-1]
    groups = np.flatnonzero(np.concatenate(([True], ~same)))
    out = np.empty_like(ids)
    out[order] = np.repeat(np.minimum.reduceat(ids[order], groups), np.diff(np.append(groups, len(order))))
    return out


def _shared(table: pa.Table, replies: dict[int, dict], batches: int):
    """A batch's segments whose hash occurs elsewhere, each distinct one once, in the order of their hashes."""
    data, offsets = raw(table.column("text"))
    first, many, value, row = segments(data, offsets)
    keys = np.unique(value)
    known = np.zeros(len(keys), bool)
    for owner, a, b in by_owner(keys, batches):
        known[a:b] = unpack(replies[owner]["keys"], b - a, np.uint8).astype(bool)
    used = known[np.searchsorted(keys, value)] if len(keys) else np.zeros(0, bool)
    first, many, value, row = first[used], many[used], value[used], row[used]
    size = many + LENGTH - 1
    ids = table.column("id").to_numpy()[row]
    whole = np.zeros(len(first), np.uint64)
    for at, part, edges in pieces(data, offsets):
        a, b = np.searchsorted(row, (at, at + len(edges) - 1))
        whole[a:b] = span_hash(prefix_hash(part), first[a:b] - offsets[at], first[a:b] - offsets[at] + size[a:b])
    order = np.lexsort((ids, whole, value))
    distinct = np.concatenate(([True], (whole[order][1:] != whole[order][:-1]) | (value[order][1:] != value[order][:-1]))) if len(order) else order.astype(bool)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(distinct) - 1
    return data, offsets, (first, many, row, ids, which), order[distinct], value


def _message(rows: list[dict]) -> pa.Table:
    kinds = {"batch": pa.int64(), "owner": pa.int64(), "size": pa.int64()}
    return pa.table({c: pa.array([r.get(c) for r in rows], kinds.get(c, pa.binary()))
                     for c in ("batch", "owner", "size", "keys", "lengths", "ids", "bytes")})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every whole text: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` has the remaining bytes.  A null text is empty.  Rows with one id
    are one document, which never removes from itself; a row without an id
    comes after all others.
    """
    dealt, batches = deal(docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id")),
                          F.xxhash64("doc_id", "text"), BATCH_BYTES)

    def ask(table: pa.Table) -> pa.Table:
        _, _, value, row = segments(*raw(table.column("text")))
        ids = table.column("id").to_numpy()[row]
        order = np.argsort(value, kind="stable")
        keys, begins = np.unique(value[order], return_index=True)
        # The range of ids tells whether a hash is in one document only.
        low, high = (f.reduceat(ids[order], begins) if len(keys) else ids for f in (np.minimum, np.maximum))
        batch = table.column("batch")[0].as_py()
        return _message([{"batch": batch, "owner": o, "size": b - a, "keys": pack(keys[a:b]), "ids": pack(low[a:b]),
                          "lengths": pack((low[a:b] != high[a:b]).astype(np.uint8))} for o, a, b in by_owner(keys, batches)])

    def find_shared(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = np.concatenate([unpack(r["keys"], r["size"], np.uint64) for r in rows])
        ids = np.concatenate([unpack(r["ids"], r["size"], np.int64) for r in rows])
        several = np.concatenate([unpack(r["lengths"], r["size"], np.uint8) for r in rows])
        order = np.argsort(keys, kind="stable")
        begins = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
        shared = (np.minimum.reduceat(ids[order], begins) != np.maximum.reduceat(ids[order], begins)) | (np.maximum.reduceat(several[order], begins) > 0)
        flags = np.empty(len(keys), np.uint8)
        flags[order] = np.repeat(shared, np.diff(np.append(begins, len(keys))))
        ends = np.cumsum([r["size"] for r in rows])
        return _message([{"batch": r["batch"], "owner": r["owner"], "size": r["size"], "keys": pack(f)} for r, f in zip(rows, np.split(flags, ends[:-1]))])

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        data, _, (first, many, _, ids, _), chosen, value = _shared(table, {r["owner"]: r for r in replies.to_pylist()}, batches)
        first, many, ids, value = first[chosen], many[chosen], ids[chosen], value[chosen]
        out = []
        for owner, a, b in by_owner(value, batches):
            text = data[_ranges(first[a:b], many[a:b] + LENGTH - 1)]
            out.append({"batch": table.column("batch")[0].as_py(), "owner": owner, "size": b - a, "ids": pack(ids[a:b]),
                        "lengths": pack(many[a:b].astype(np.uint8)), "bytes": pa.compress(text.tobytes(), "zstd", asbytes=True)})
        return _message(out)

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        many = [unpack(r["lengths"], r["size"], np.uint8).astype(np.int64) for r in rows]
        data = np.frombuffer(b"".join(pa.decompress(r["bytes"], int(m.sum() + len(m) * (LENGTH - 1)), "zstd", asbytes=True)
                                      for r, m in zip(rows, many)), np.uint8)
        per_row, many = [int(m.sum()) for m in many], np.concatenate(many)
        size = many + LENGTH - 1
        first = np.cumsum(size) - size
        ids = np.concatenate([unpack(r["ids"], r["size"], np.int64) for r in rows])
        # Segments that several batches sent are sorted once.
        named = np.fromiter((hash(data[a : a + n].tobytes()) for a, n in zip(first.tolist(), size.tolist())), np.int64, len(first))
        order = np.lexsort((ids, size, named))
        new = np.concatenate(([True], (np.diff(named[order]) != 0) | (np.diff(size[order]) != 0)))
        chosen, which = order[new], np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        best = smallest_ids(data, _ranges(first[chosen], many[chosen]), np.repeat(ids[chosen], many[chosen]))
        begins = np.cumsum(many[chosen]) - many[chosen]
        answers = np.split(best[_ranges(begins[which], many)], np.cumsum(per_row)[:-1])
        return _message([{"batch": r["batch"], "owner": r["owner"], "size": len(x), "ids": pack(x)} for r, x in zip(rows, answers)])

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        rows = replies.sort_by("owner").to_pylist()
        data, offsets, (first, many, row, ids, which), chosen, _ = _shared(table, {r["owner"]: r for r in rows if r["keys"] is not None}, batches)
        found = [unpack(r["ids"], r["size"], np.int64) for r in rows if r["keys"] is None]
        best = np.concatenate(found) if found else np.zeros(0, np.int64)
        begins = np.cumsum(many[chosen]) - many[chosen]
        gone = _ranges(first, many)[best[_ranges(begins[which], many)] < np.repeat(ids, many)]
        edge = np.bincount(gone, minlength=len(data) + 1) - np.bincount(gone + LENGTH, minlength=len(data) + 1)
        removed = np.cumsum(edge)[:-1] > 0
        out = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            hole = removed[a:b]
            out.append((b - a, int(hole.sum()), int(hole[:1].sum() + (hole[1:] & ~hole[:-1]).sum()), data[a:b][~hole].tobytes()))
        columns = list(zip(*out))
        return pa.table({"doc_id": table.column("doc_id"), **{c: pa.array(x, pa.int64()) for c, x in zip(("n_bytes", "n_removed", "n_spans"), columns)},
                         "kept": pa.array(columns[3], pa.binary())})

    shared = dealt.groupBy("batch").applyInArrow(ask, _MESSAGE).groupBy("owner").applyInArrow(find_shared, _MESSAGE)
    sent = dealt.groupBy("batch").cogroup(shared.groupBy("batch")).applyInArrow(send, _MESSAGE)
    settled = sent.groupBy("owner").applyInArrow(settle, _MESSAGE)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("batch").cogroup(shared.unionByName(settled).groupBy("batch")).applyInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
