"""Packing token sequences of documents into training sequences with little padding.

A document's tokens are cut into pieces of the sequence length and a rest.  The
rests are packed shortest-pack-first over the histogram of lengths (Krell et al.,
2021): lengths are placed longest first, each into the packs that are emptiest so
far.  Packs of equal contents are one pattern with a count, so the work depends on
the sequence length and not on the number of documents.  Patterns then go back to
the pieces by rank: the pieces of one length are numbered, and each pattern that
uses the length takes the next few.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.ranks import ranked
from feedlens.sources.tables import table_path
from feedlens.workspace import new_run_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
# Words whose ids a Python worker remembers.
KNOWN_WORDS = 1_000_000
# What tokenizers part within a word of ASCII: letters, single digits, other characters.  Apostrophes may start an ending.
_PARTS = re.compile(rb"[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds:
    """Ids of words as bytes, each word tokenized once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        # Lower-case letters of ASCII are ready for the model: nothing to normalise or part.
        plain = [w for w in words if w.isascii() and w.isalpha()]
        model = self._tokenizer.model
        self._known.update([(w, array("I", [t.id for t in model.tokenize(w.decode())]).tobytes()) for w in plain])
        others = list(words.difference(plain))
        encoded = self._tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self._known.update([(w, array("I", e.ids).tobytes()) for w, e in zip(others, encoded)])

    def join(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids of each text, given as its words."""
        known = self._known
        words = set().union(*texts)
        new = words.difference(known)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = words
        parts = {w: _PARTS.findall(w) for w in new if w.isascii() and not w.isalpha() and b"'" not in w}
        self._learn(set().union(new.difference(parts), *parts.values()).difference(known))
        known.update([(w, b"".join(map(known.__getitem__, p))) for w, p in parts.items() if len(p) > 1])
        return [b"".join(map(known.__getitem__, text)) for text in texts]


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One for each Python worker, which serves many tasks."""
    return WordIds(tokenizer_file)


def tokenize(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces ``doc_id, start, length, doc_tokens, ids`` of at most ``size`` tokens; each text ends with ``end_id``.

    ``ids`` holds unsigned 32-bit numbers, least byte first.  The tokenizer must
    put texts in lower case, drop white space and part letters from punctuation, so
    that equal words have equal ids and only new ones are tokenized.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(tokenizer_file), np.uint32(end_id).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                # Lower case of bytes changes A-Z only.
                texts = [(t or "").encode().lower().split() for t in part.column("text").to_pylist()]
                rows, columns = [], ([], [], [], [])
                for row, ids in enumerate(known.join(texts)):
                    ids += end
                    for start in range(0, len(ids), 4 * size):
                        piece = ids[start : start + 4 * size]
                        rows.append(row)
                        for column, value in zip(columns, (start // 4, len(piece) // 4, len(ids) // 4, piece)):
                            column.append(value)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                                                 ["doc_id", "start", "length", "doc_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths, each with the number of packs that have it, that use up ``counts`` (pieces of each length)."""
    full, by_total, totals = [], defaultdict(list), []

    def add(total: int, packs: int, pattern: tuple[int, ...]) -> None:
        if total == size:
            full.append((packs, pattern))
            return
        if not by_total[total]:
            heapq.heappush(totals, total)
        by_total[total].append((packs, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and totals and totals[0] + length <= size:
            total = totals[0]
            packs, pattern = by_total[total].pop()
            used = min(left, packs)
            if used < packs:
                by_total[total].append((packs - used, pattern))
            elif not by_total[total]:
                heapq.heappop(totals)
            add(total + length, used, (*pattern, length))
            left -= used
        # No pack has room: new ones take as many pieces as fit.
        fit = size // length
        for packs, pieces in ((left // fit, fit), (1, left % fit)):
            if packs and pieces:
                add(pieces * length, packs, (length,) * pieces)
    return full + [pack for packs in by_total.values() for pack in packs]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Which pieces go where: ``length``, first and last rank, number of the first one's sequence, offset in it."""
    out, used, sequences = [], Counter(), 0
    for packs, pattern in patterns:
        offset = 0
        for length in pattern:
            out.append((length, used[length], used[length] + packs - 1, sequences, offset))
            used[length] += packs
            offset += length
        sequences += packs
    return out


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, start, length``, none longer than ``size``.

    Equal input gives equal sequences.  The driver handles one count for each
    length and a few patterns for each, however many pieces there are.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(slots(pack_lengths(counts, size)),
                                   "of_length long, first_rank long, last_rank long, first_sequence long, offset long")
    order = ["doc_id", "start", *[c for c in pieces.columns if c not in ("doc_id", "start", "length")]]
    numbered = ranked(pieces, "length", order, new_run_dir(spark, "packing"))
    return (numbered.join(F.broadcast(places), (F.col("length") == F.col("of_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, folder: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id, text``); other columns are left out.

    Returns a row for each piece: ``doc_id, start, length, doc_tokens, ids_crc32,
    sequence_id, offset``.  The ids themselves are stored in ``folder``, from which
    :func:`sequences` fills the sequences.  A null or empty text is its end token
    alone; rows that share a ``doc_id`` are packed each for itself.
    """
    folder = folder or new_run_dir(docs.sparkSession, "tokens")
    tokenize(docs, tokenizer_file, size).write.option("compression", "zstd").parquet(folder)
    return pack(docs.sparkSession.read.parquet(folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), size)


def sequences(packed: DataFrame, folder: str) -> DataFrame:
    """``sequence_id`` and ``ids`` of each whole sequence, from the pieces that ``pack_documents`` placed.

    Each sequence is a group of at most ``size`` tokens.
    """
    tokens = packed.sparkSession.read.parquet(folder).withColumn("ids_crc32", F.crc32("ids"))
    keys = ["doc_id", "start", "length", "doc_tokens", "ids_crc32"]
    texts = tokens.groupBy(*keys).agg(F.any_value("ids").alias("ids")).select(*[F.col(k).alias(f"of_{k}") for k in keys], "ids")
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.transform(parts, lambda x: F.hex(x["ids"])), F.lit(""), lambda a, b: F.concat(a, b))
    return packed.join(texts, same).groupBy("sequence_id").agg(F.unhex(joined).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of all documents lies in training sequences of 2048 tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), file)
