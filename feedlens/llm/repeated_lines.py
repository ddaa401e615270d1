"""Removing passages of lines that repeat across documents.

A passage is a run of whole lines with ``PASSAGE_WORDS`` words or more, so what all
files have in common, such as closing brackets, isn't one.  From every line, and up
to every line, the shortest run of that size is hashed, with one running hash over
the text.  Together these runs cover a longer passage from its first line to its
last, wherever it stands.  Passages that occur more than once stay only where they
come first, by ``doc_id`` and then by place.

Only hashes of all runs are grouped; where one repeats, SHA-256 digests of their
bytes tell whether they are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bytetext import pieces, prefix_hash, raw, span_hash, words
from feedlens.operators.staging import compute_once
from feedlens.sources.tables import table_path

PASSAGE_WORDS = 50


def line_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The shortest runs of lines with ``PASSAGE_WORDS`` words: text of each, first line, number of lines, hash."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    # A break at the very end of a text still has an empty line after it, which belongs to that text.
    row = np.sort(np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1)), kind="stable")
    ends = np.sort(np.concatenate((offsets[1:], breaks)), kind="stable")
    prefix = prefix_hash(data)
    total = np.concatenate(([0], np.cumsum(np.bincount(words(data, offsets)[0], minlength=len(data)))))
    size = total[ends] - total[starts]
    filled = np.flatnonzero(size)
    before = np.concatenate(([0], np.cumsum(size[filled])))
    each = np.arange(len(filled))
    # The first line with which a run from each line is long enough, and the last one from which a run up to it is.
    onward = np.searchsorted(before, before[:-1] + PASSAGE_WORDS) - 1
    back = np.searchsorted(before, before[1:] - PASSAGE_WORDS, "right") - 1
    begin, end = np.concatenate((each, back)), np.concatenate((onward, each))
    inside = (begin >= 0) & (end < len(filled))
    begin, end = filled[begin[inside]], filled[end[inside]]
    begin, end = np.unique(np.stack((begin, end))[:, row[begin] == row[end]], axis=1)
    place = begin - np.searchsorted(row, row[begin])
    return row[begin], place, end - begin + 1, span_hash(prefix, starts[begin], ends[end])


def _blocks(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in pieces(*raw(batch.column("text"))):
                row, line, lines, hashes = line_runs(data, offsets)
                taken = batch.select(["_id", "_key"]).slice(at, len(offsets) - 1).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(line), pa.array(lines), pa.array(hashes.view(np.int64))],
                                                 ["_id", "_key", "line", "lines", "block"])

    id_type = docs.schema["_id"].dataType.simpleString()
    return docs.select("_id", "_key", "text").mapInArrow(run, f"_id {id_type}, _key long, line long, lines long, block long")


def _same_document(a: str, b: str):
    return F.col(f"{a}._key").eqNullSafe(F.col(f"{b}._key")) & F.col(f"{a}._id").eqNullSafe(F.col(f"{b}._id"))


def remove_repeated_blocks(docs: DataFrame, removed_lines: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated passages taken out of ``text``; all rows and columns stay.

    ``removed_lines`` names a column to add with the number of lines taken out.
    Null texts stay null.  Rows that agree in id and text are one document and
    lose the same lines.  A text can lose all of its lines and is then empty.
    """
    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("doc_id", "text").alias("_key"), "text")
    blocks = _blocks(keyed)
    repeated = (blocks.groupBy("block").agg(F.count("*").alias("times")).where("times > 1").select("block"))
    suspects = (blocks.join(repeated, "block").distinct().groupBy("_id", "_key")
                .agg(F.collect_list(F.struct("line", "lines", "block")).alias("found")))
    lines = F.split("text", "\n", -1)
    split = compute_once(keyed.alias("d").join(suspects.alias("s"), _same_document("d", "s")).select("d._id", "d._key", "found", "text"), all=lines)

    def digested(f: Column) -> Column:
        return f.withField("digest", F.unhex(F.sha2(F.array_join(F.slice("all", f["line"] + 1, f["lines"]), "\n"), 256)))

    texts = split.select("_id", "_key", F.inline(F.transform("found", digested)))
    place = F.struct("_id", "_key", "line")
    firsts = texts.groupBy("block", "lines", "digest").agg(F.min(place).alias("first"))
    # A block that overlaps its own first place, as in three equal lines, leaves that place whole.
    at_first = F.col("_key").eqNullSafe(F.col("first._key")) & F.col("_id").eqNullSafe(F.col("first._id"))
    begin = F.greatest("line", F.when(at_first, F.col("first.line") + F.col("lines")))
    later = (texts.join(firsts, ["block", "lines", "digest"]).where(~place.eqNullSafe(F.col("first")))
             .groupBy("_id", "_key").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence(begin, F.col("line") + F.col("lines") - 1)))).alias("gone")))
    text = F.when(F.col("l.gone").isNull(), F.col("d.doc.text")).otherwise(
        F.array_join(F.filter(F.split("d.doc.text", "\n", -1), lambda x, i: ~F.array_contains("l.gone", i.cast("long"))), "\n"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id").alias("_id"), F.xxhash64("doc_id", "text").alias("_key"))
    out = whole.alias("d").join(later.alias("l"), _same_document("d", "l"), "left")
    extra = [F.coalesce(F.size("l.gone"), F.lit(0)).cast("long").alias(removed_lines)] if removed_lines else []
    return out.select(*[text.alias(c) if c == "text" else F.col(f"d.doc.`{c}`").alias(c) for c in docs.columns], *extra)


def without_repeated_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with repeated passages removed, and how many lines each has lost."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_blocks(docs, "removed_lines").select("doc_id", "removed_lines", "text")
