"""Scoring texts with a deleted-interpolation bigram model.

The probability of a word after another mixes three estimates: the pair's count
over its first word's, the word's share of all tokens, and an even share.  The
mixture depends on how often the first word was seen, in buckets that double in
width.  The weights of each bucket come from expectation-maximisation on
held-out counts: each training token in turn is deleted from the counts and
predicted from the rest.

Counts never gather in one place.  Documents are dealt to batches; each batch
sends its distinct words and pairs, as sorted hashes, to the bucket that owns
them and gets back their counts.  A word in every document therefore arrives
once from each batch, not once for each use.  What leaves the cluster for the
driver is a histogram of rounded counts, whose size is fixed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bytetext import LOWER, mix, pieces, prefix_hash, raw, span_hash, words
from feedlens.llm.exchange import by_owner, deal, pack, unpack
from feedlens.sources.tables import table_path
from feedlens.workspace import new_run_dir

BATCH_BYTES = 8 << 20
LEVELS = 32
TOTALS = -1
_END, _START = np.uint64(0x5DEECE66D), np.uint64(0xB5297A4D)
_REPLY = "batch long, owner long, size long, counts binary, distinct_words long, train_tokens long"
_COUNTED = "_row long, held_out boolean, word_counts binary, pair_counts binary, cells binary, distinct_words long, train_tokens long"


def tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes (even), pair hashes (odd) and the text of each token; every text ends with an end token."""
    every: list[tuple[np.ndarray, ...]] = []
    for at, data, offsets in pieces(*raw(column)):
        lower = LOWER[data]
        starts, ends, row = words(lower, offsets)
        rows = len(offsets) - 1
        own = np.full(len(starts) + rows, _END)
        own[np.arange(len(starts)) + row] = span_hash(prefix_hash(lower), starts, ends)
        row = np.repeat(np.arange(rows), np.bincount(row, minlength=rows) + 1)
        before = np.concatenate(([_START], own[:-1]))
        before[np.flatnonzero(np.diff(row)) + 1] = _START
        every.append((own & ~np.uint64(1), mix(before * np.uint64(3) + own) | np.uint64(1), row + at))
    if not every:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*every))


def narrow(counts: np.ndarray) -> bytes:
    """Counts as bytes, led by the width of each: 4 bytes unless one needs 8."""
    kind = np.dtype(np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64)
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def widen(packed: bytes) -> np.ndarray:
    """The counts that ``narrow`` was given, as floating-point numbers."""
    return np.frombuffer(packed, {4: np.uint32, 8: np.uint64}[packed[0]], offset=1).astype(np.float64)


def _level(counts: np.ndarray) -> np.ndarray:
    """Bucket of a context that was seen so often."""
    return np.minimum(np.frexp(counts.astype(np.float64))[1], LEVELS - 1)


def _rounded(counts: np.ndarray) -> np.ndarray:
    """Steps of half a doubling, exact for 0, 1 and 2."""
    return np.round(2 * np.log2(counts + 1.0)).astype(np.int64)


def learn_weights(cells: np.ndarray, times: np.ndarray, total: int, distinct: int, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and even share for each level, from counted cells of rounded held-out counts."""
    pair, context, word = (2 ** (((cells >> s) & 255) / 2) - 1 for s in (0, 8, 16))
    level = cells >> 24
    parts = np.stack([np.where(context > 0, np.minimum(pair / np.maximum(context, 1), 1), 0), word / max(1, total - 1),
                      np.full(len(cells), 1 / (distinct + 1))])
    weights = np.full((3, LEVELS), 1 / 3)
    for _ in range(rounds):
        joint = weights[:, level] * parts
        share = joint / joint.sum(axis=0) * times
        found = np.stack([np.bincount(level, s, LEVELS) for s in share]) + np.array([[0.01], [0.01], [0.01]])
        weights = found / found.sum(axis=0)
    weights[:, 0] = 0, *(weights[1:, 0] / weights[1:, 0].sum())
    return weights


def _counted(docs: DataFrame) -> DataFrame:
    """Each document's token counts in the training texts, with rows of totals and of held-out cells beside them."""
    dealt, batches = deal(docs, F.col("_row"), BATCH_BYTES)

    def ask(table: pa.Table) -> pa.Table:
        own, pairs, row = tokens(table.column("text"))
        training = ~table.column("held_out").to_numpy()[row]
        keys, place = np.unique(np.concatenate((own, pairs)), return_inverse=True)
        counts = np.bincount(place, np.concatenate((training, training)), len(keys)).astype(np.int64)
        parts = [(o, keys[a:b], counts[a:b]) for o, a, b in by_owner(keys, batches)]
        return pa.table({"batch": pa.array([table.column("batch")[0].as_py()] * len(parts), pa.int64()),
                         "owner": pa.array([o for o, _, _ in parts], pa.int64()),
                         "size": pa.array([len(k) for _, k, _ in parts], pa.int64()),
                         "keys": pa.array([pack(k) for _, k, _ in parts], pa.binary()),
                         "counts": pa.array([pack(c) for _, _, c in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        keys = [unpack(k, n, np.uint64) for k, n in zip(table.column("keys").to_pylist(), sizes)]
        counts = np.concatenate([unpack(c, n, np.int64) for c, n in zip(table.column("counts").to_pylist(), sizes)])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, counts, len(distinct)).astype(np.int64)
        is_word = (distinct & np.uint64(1)) == 0
        back = np.split(sums[place], np.cumsum([len(k) for k in keys])[:-1])
        rows = len(keys)
        return pa.table({"batch": pa.array([*table.column("batch").to_pylist(), TOTALS], pa.int64()),
                         "owner": pa.array(table.column("owner").to_pylist() + [table.column("owner")[0].as_py()], pa.int64()),
                         "size": pa.array([*sizes, 0], pa.int64()),
                         "counts": pa.array([pack(b) for b in back] + [b""], pa.binary()),
                         "distinct_words": pa.array([0] * rows + [int(np.sum(is_word & (sums > 0)))], pa.int64()),
                         "train_tokens": pa.array([0] * rows + [int(sums[is_word].sum(dtype=np.int64))], pa.int64())})

    def look_up(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"_row": pa.array([None], pa.int64()), "held_out": pa.array([None], pa.bool_()),
                             **{c: pa.array([None], pa.binary()) for c in ("word_counts", "pair_counts", "cells")},
                             **{c: pa.array([sum(replies.column(c).to_pylist())], pa.int64()) for c in ("distinct_words", "train_tokens")}})
        own, pairs, row = tokens(table.column("text"))
        keys = np.unique(np.concatenate((own, pairs)))
        replies = replies.sort_by("owner")
        counts = np.concatenate([unpack(c, n, np.int64) for c, n in zip(*(replies.column(c).to_pylist() for c in ("counts", "size")))])
        word, pair = counts[np.searchsorted(keys, own)], counts[np.searchsorted(keys, pairs)]
        ends = np.cumsum(np.bincount(row, minlength=table.num_rows))
        held_out = table.column("held_out").to_numpy()
        # A text's first word follows the start, which was seen as often as the end.
        ahead = np.concatenate(([0], word[:-1]))
        ahead[np.concatenate(([0], ends[:-1]))] = word[ends - 1]
        left = np.flatnonzero(~held_out[row])
        gone = [np.maximum(x[left].astype(np.int64) - 1, 0) for x in (pair, ahead, word)]
        cells, times = np.unique(_rounded(gone[0]) | _rounded(gone[1]) << 8 | _rounded(gone[2]) << 16 | _level(gone[1]).astype(np.int64) << 24,
                                 return_counts=True)
        split = lambda x: [narrow(p) for p in np.split(x, ends[:-1])]
        nothing = [None] * (table.num_rows - 1)
        return pa.table({"_row": table.column("_row"), "held_out": table.column("held_out"),
                         "word_counts": pa.array(split(word), pa.binary()), "pair_counts": pa.array(split(pair), pa.binary()),
                         "cells": pa.array([np.stack([cells, times]).tobytes(), *nothing], pa.binary()),
                         "distinct_words": pa.array([None] * table.num_rows, pa.int64()),
                         "train_tokens": pa.array([None] * table.num_rows, pa.int64())})

    requests = dealt.groupBy("batch").applyInArrow(ask, "batch long, owner long, size long, keys binary, counts binary")
    replies = requests.groupBy("owner").applyInArrow(answer, _REPLY)
    return dealt.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(look_up, _COUNTED)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model of those that are not ``held_out`` (null: not held out).

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Scores are log10 probabilities of the whole text and its end;
    ``base_score`` counts single words only, each raised by one half.  A null
    text is empty and has its end token alone.  Repeated rows are scored, and
    counted, each for itself.
    """
    spark = docs.sparkSession
    flagged = docs.select(F.xxhash64("doc_id", "text").alias("_row"), "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder = new_run_dir(spark, "ngrams")
    _counted(flagged.select("_row", "text", "held_out")).write.option("compression", "zstd").parquet(folder)
    counted = spark.read.parquet(folder)
    total, distinct = counted.where("_row is null").agg(F.coalesce(F.sum("train_tokens"), F.lit(0)),
                                                        F.coalesce(F.sum("distinct_words"), F.lit(0))).first()

    def list_cells(batches):
        for batch in batches:
            for cells in batch.column(0).to_pylist():
                cell, times = np.frombuffer(cells, np.int64).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(times)], ["cell", "times"])

    cells = (counted.select("cells").where("cells is not null").mapInArrow(list_cells, "cell long, times long")
             .groupBy("cell").agg(F.sum("times").alias("times")).toPandas())
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["times"].to_numpy(np.float64), total, distinct)
    base = np.log10(total + 0.5 * (distinct + 1))

    def score(batches):
        for batch in batches:
            rows = []
            for word, pair in zip(batch.column("word_counts").to_pylist(), batch.column("pair_counts").to_pylist()):
                word, pair = widen(word), widen(pair)
                ahead = np.concatenate((word[-1:], word[:-1]))
                mixed = weights[:, _level(ahead)]
                chance = (mixed[0] * pair / np.maximum(ahead, 1) + mixed[1] * word / max(1, total) + mixed[2] / (distinct + 1))
                rows.append((len(word), int((word > 0).sum()), float(np.log10(word + 0.5).sum() - len(word) * base), float(np.log10(chance).sum())))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64())))],
                                             ["_row", "n_tokens", "n_known", "base_score", "score"])

    scored = (counted.where("_row is not null").select("_row", "word_counts", "pair_counts")
              .mapInArrow(score, "_row long, n_tokens long, n_known long, base_score double, score double").dropDuplicates(["_row"]))
    return flagged.drop("text").join(scored, "_row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in five, by a checksum of the id, is held out of the model."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
