"""Graded quality by ordinal regression on hashed text features.

Ratings are grades in order, 0 the worst.  The model gives each text one score,
a sum of weights over its hashed features, and one ordered threshold between
neighbouring grades: P(grade > k) = sigmoid(score - threshold k).  All grades
share the weights.  Features are the words that occur, in lower case and
without punctuation, their beginnings (which inflected words share), the signs
between them, and how the text is written: its shares of capitals, symbols,
digits and repeated words, in steps.

The model is fitted on at most ``max_rated`` rated texts, chosen by a hash of
their ids; it is small and of fixed size.  Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bytetext import IS_BLANK, LOWER, pieces, prefix_hash, raw, span_hash, spans
from feedlens.sources.tables import table_path

FEATURE_BITS = 22
MAX_RATED = 10_000
GRADES = 3
BEGINNING = 5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SYMBOL = ~(_LETTER | _DIGIT | IS_BLANK)
STEPS = np.array([0.001, 0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8])

CHANCE = 1e-4


class GradeModel(NamedTuple):
    """The features that count, their weights, and the ordered thresholds between grades.

    There are no thresholds if nothing was rated.
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, one after another, and the offsets between texts."""
    rows = len(offsets) - 1
    if not rows:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    lower = LOWER[data]
    prefix = prefix_hash(lower)
    starts, ends, row = spans(~(_LETTER | _DIGIT)[lower], offsets)
    hashes = span_hash(prefix, starts, ends)
    repeats = np.zeros(len(row), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    words = np.bincount(row, minlength=rows)
    size = np.maximum(np.diff(offsets), 1)

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[data])))
        return total[offsets[1:]] - total[offsets[:-1]]

    shares = (count(_CAPITAL) / size, count(_SYMBOL) / size, count(_DIGIT) / size,
              np.bincount(row[repeats], minlength=rows) / np.maximum(words, 1), count(IS_BLANK) / size)
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    beginnings = span_hash(prefix, starts, np.minimum(ends, starts + BEGINNING)) ^ np.uint64(1)
    sign_starts, sign_ends, sign_row = spans(~_SYMBOL[data], offsets)
    signs = span_hash(prefix, sign_starts, sign_ends) ^ np.uint64(2)
    keys = [(r.astype(np.uint64) << np.uint64(FEATURE_BITS)) | (h & mask)
            for r, h in ((row, hashes), (row, beginnings), (sign_row, signs))]
    for k, share in enumerate(shares):
        # The first features of the space stand for the steps of each share; words may fall on them too.
        keys.append((np.arange(rows, dtype=np.uint64) << np.uint64(FEATURE_BITS)) | (np.searchsorted(STEPS, share) + 16 * k).astype(np.uint64))
    keys = np.unique(np.concatenate(keys))
    found = np.bincount((keys >> np.uint64(FEATURE_BITS)).astype(np.int64), minlength=rows)
    return (keys & mask).astype(np.int64), np.concatenate(([0], np.cumsum(found)))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(index: np.ndarray, offsets: np.ndarray, grade: np.ndarray, rounds: int = 200, step: float = 0.3,
        sparsity: float = 3e-4, least_texts: int = 15) -> GradeModel:
    """Maximum likelihood with an absolute-value penalty, which leaves chance words without weight.

    Features of fewer than ``least_texts`` rated texts have none either, since they
    would only learn the texts by heart, unless all these texts have one grade that
    is too rare for that to be chance (below ``CHANCE``).
    """
    grades, rows = GRADES, len(grade)
    uses = np.bincount(index, minlength=1 << FEATURE_BITS)
    telling = uses >= least_texts
    for k in range(grades):
        own = np.bincount(index[np.repeat(grade == k, np.diff(offsets))], minlength=len(uses))
        telling |= (own == uses) & (uses > 0) & (np.mean(grade == k) ** uses < CHANCE)
    common = telling[index]
    offsets = np.concatenate(([0], np.cumsum(common)))[offsets]
    used, index = np.unique(index[common], return_inverse=True)
    weights, slope = np.zeros(len(used)), np.full(len(used), 1e-8)
    above = np.array([(np.sum(grade > k) + 1) / (rows + 2) for k in range(grades - 1)])
    thresholds = np.minimum.accumulate(-np.log(above / (1 - above))[::-1])[::-1].copy()
    counts, low, high = np.diff(offsets), np.maximum(grade - 1, 0), np.minimum(grade, grades - 2)
    for _ in range(rounds):
        score = _sums(weights[index], offsets)
        over = np.where(grade > 0, _sigmoid(score - thresholds[low]), 1.0)
        beyond = np.where(grade < grades - 1, _sigmoid(score - thresholds[high]), 0.0)
        chance = np.maximum(over - beyond, 1e-9)
        up, down = over * (1 - over) / chance, beyond * (1 - beyond) / chance
        gradient = np.bincount(index, np.repeat(down - up, counts), minlength=len(weights)) / rows
        slope += gradient**2
        rate = step / np.sqrt(slope)
        moved = weights - rate * gradient
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        thresholds -= np.array([np.sum(np.where((low == k) & (grade > 0), up, 0) - np.where((high == k) & (grade < grades - 1), down, 0))
                                for k in range(grades - 1)]) / rows
        thresholds = np.maximum.accumulate(thresholds)
    kept = weights != 0
    return GradeModel(used[kept], weights[kept], thresholds)


def _by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row, data, offsets in pieces(*raw(batch.column("text"))):
            yield (batch.slice(row, len(offsets) - 1), *features(data, offsets))


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> GradeModel:
    """Fit on ``ratings`` (``doc_id, grade``; null grades don't count) of at most ``max_rated`` documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, index, offsets in _by_piece(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(index, pa.int32()))],
                ["grade", "features"])

    sample = (ratings.where("doc_id is not null and grade is not null").select(F.col("doc_id").alias("_rated"), "grade")
              .orderBy(F.xxhash64("_rated"), "_rated", "grade").limit(max_rated))
    rated = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_rated"))
             .select("text", "grade").mapInArrow(run, "grade long, features array<int>").toArrow().combine_chunks())
    if not rated.num_rows:
        return GradeModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    lists = rated.column("features").combine_chunks()
    index = lists.flatten().to_numpy().astype(np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    return fit(index, np.concatenate(([0], np.cumsum(sizes))), rated.column("grade").to_numpy())


def _grade(model: GradeModel, index: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """P(grade > k) for each text and k."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[model.features] = model.weights
    score = _sums(weights[index], offsets)
    return _sigmoid(score[:, None] - model.thresholds[None, :])


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id, expected_grade, p_best``; null scores if the model has seen no rating."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, index, offsets in _by_piece(batches):
            tails = _grade(model, index, offsets)
            known = [tails.sum(axis=1), tails[:, -1]] if len(model.thresholds) else [[None] * batch.num_rows] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.float64()) for x in known)],
                                             ["doc_id", "expected_grade", "p_best"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, expected_grade double, p_best double")


def select_good(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The documents whose chance of the best grade is at least ``least``, all columns kept.

    Without any rating nothing is rejected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, index, offsets in _by_piece(batches):
            good = _grade(model, index, offsets)[:, -1] >= least if len(model.thresholds) else np.ones(batch.num_rows, bool)
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic texts, 1 for poor ones, 2 for good ones; null where a label is missing."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents worth keeping, with their expected grade and the chance of the best one."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit_grades(docs, grades_from_labels(spark.read.parquet(table_path(tables_dir, "labels"))))
    return grade_texts(docs, model).where("p_best is null or p_best >= 0.5")
