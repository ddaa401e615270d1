"""Finding benchmark items in documents, also reworded ones.

Texts are read as passages of 32 words, one every 16.  Words weigh by the root
of their count in the passage and by their rarity in all documents.  A
randomised singular value decomposition of ``PASSAGES`` passages of the benchmark
gives a latent space of half as many directions, in which words of related passages
meet; document passages are folded into it and compared with the items by cosine.
A passage whose words that occur in the benchmark can't reach the least cosine is
passed over, which loses nothing.

Close passages are then read: an item is found if the longest common
subsequence of words covers enough of it, or somewhat less if its last words,
which hold the answer, stand there as well.

Copies with few changes are also found on a path of their own, since a short item
is too small a part of a long text's passage to come close to it: wherever one of an
item's rarest runs of ``RUN`` words stands, the words around it are read.  Items of
fewer words are no evidence inside a longer text; they are found only where they make
up a fair part of it.

The benchmark is a query set: it is taken in blocks of bounded size, each
compared with all documents in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bytetext import LOWER, mix, pieces, prefix_hash, raw, span_hash, words
from feedlens.sources.tables import table_path

STEP = 16
PASSAGES, RANK = 256, 128
LEAST_COSINE = 0.35
COVERED, COVERED_WITH_ANSWER, ANSWER_WORDS = 0.8, 0.6, 3
BLOCK_ITEMS = 2000
RUN, RUNS = 3, 6
FREQUENCY_BITS = 16
_SHIFT = np.uint64(64 - FREQUENCY_BITS)


class Space(NamedTuple):
    """A latent space of at most ``PASSAGES`` passages, with their coordinates and items.

    ``term_of`` gives the term for each word of the vocabulary, -1 if the passages lack it.
    """

    term_of: np.ndarray
    directions: np.ndarray
    passages: np.ndarray
    item_of: np.ndarray


class Items(NamedTuple):
    """One block of the benchmark, ready for searching.

    ``runs`` are sorted hashes of each item's rarest runs of words, ``run_of`` the items
    and ``run_at`` the places of the runs in them.
    """

    ids: list
    hashes: list[list[int]]
    vocabulary: np.ndarray
    spaces: list[Space]
    runs: np.ndarray
    run_of: np.ndarray
    run_at: np.ndarray


def _hashed(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """By piece: first row, number of rows, word hashes and the row of each."""
    for at, data, offsets in pieces(*raw(column)):
        lower = LOWER[data]
        starts, ends, row = words(lower, offsets)
        yield at, len(offsets) - 1, span_hash(prefix_hash(lower), starts, ends), row


def word_rarity(docs: DataFrame) -> np.ndarray:
    """log(all words / uses of a word), by the first bits of its hash, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for _, _, hashes, _ in _hashed(batch.column(0)):
                total += np.bincount((hashes >> _SHIFT).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "uses"])

    seen = docs.select("text").mapInArrow(count, "place long, uses long").groupBy("place").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.ones(1 << FREQUENCY_BITS)
    uses[seen["place"].to_numpy(np.int64)] += seen["uses"].to_numpy(np.float64)
    return np.log(uses.sum() / uses).astype(np.float32)


def _weighted(passage: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int) -> tuple[np.ndarray, ...]:
    """Distinct terms of each passage with the root of their count times their weight."""
    keys, first, times = np.unique(passage * terms + term, return_index=True, return_counts=True)
    return keys // terms, keys % terms, np.sqrt(times) * weight[first]


def _dense(passage: np.ndarray, term: np.ndarray, weight: np.ndarray, space: np.ndarray, rows: int) -> np.ndarray:
    """Coordinates in ``space`` of ``rows`` sparse passages, whose entries are sorted by passage."""
    out = np.zeros((rows, space.shape[1]), np.float32)
    if len(passage):
        begins = np.flatnonzero(np.concatenate(([True], np.diff(passage) != 0)))
        sizes, weight = np.diff(np.append(begins, len(passage))), weight.astype(np.float32)
        # One term of every passage at a time: no passage has more terms than words.
        for k in range(sizes.max()):
            at = begins[sizes > k] + k
            out[passage[at]] += space[term[at]] * weight[at, None]
    return out


def latent_space(passages: DataFrame, terms: int, rank: int = RANK, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of sparse ``passages`` (``term`` and ``weight`` arrays).

    Every round multiplies a random set of directions by the matrix and its
    transpose, as sums over partitions that reach the driver one by one.
    """
    directions = np.linalg.qr(np.random.default_rng(5).standard_normal((terms, min(terms, rank))))[0].astype(np.float32)
    for _ in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch], directions: np.ndarray = directions) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(directions)
            for batch in batches:
                for term, weight in zip(*(batch.column(c).to_pylist() for c in ("term", "weight"))):
                    weight = np.array(weight, np.float32)
                    total[term] += weight[:, None] * (weight @ directions[term])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        total = np.zeros_like(directions)
        for part in passages.mapInArrow(multiply, "part binary").toLocalIterator():
            total += np.frombuffer(part.part, np.float32).reshape(total.shape)
        directions = np.linalg.qr(total)[0].astype(np.float32)
    return directions


def _run_hash(words_of: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``RUN`` words that begin at ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(RUN):
        total = mix(total + words_of[starts + k])
    return total


def _rarest_runs(hashes: np.ndarray, row: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, item and place of the ``RUNS`` rarest runs of each item, in order of hashes."""
    starts = np.flatnonzero(row[: max(0, len(row) - RUN + 1)] == row[RUN - 1 :])
    rare = sum(weight[starts + k] for k in range(RUN))
    starts = starts[np.lexsort((-rare, row[starts]))]
    starts = starts[np.arange(len(starts)) - np.searchsorted(row[starts], row[starts]) < RUNS]
    runs = _run_hash(hashes, starts)
    order = np.argsort(runs)
    return runs[order], row[starts][order], (starts - np.searchsorted(row, row[starts]))[order]


def prepare(benchmark: DataFrame, rarity: np.ndarray) -> Items | None:
    """Make one block of items (``item_id``, ``text``) searchable; None if no item has words."""
    rows = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").where("text is not null").distinct().collect()]
    found = list(_hashed(pa.array([t for _, t in rows], pa.string())))
    if not sum(len(h) for _, _, h, _ in found):
        return None
    hashes, row = np.concatenate([h for _, _, h, _ in found]), np.concatenate([r + at for at, _, _, r in found])
    place = np.arange(len(row)) - np.searchsorted(row, row)
    _, passage = np.unique(row * (1 << 32) + place // (2 * STEP), return_inverse=True)
    vocabulary, word = np.unique(hashes, return_inverse=True)
    weight, item_of = rarity[(hashes >> _SHIFT).astype(np.int64)], row[np.unique(passage, return_index=True)[1]]
    spaces = []
    for a in range(0, len(item_of), PASSAGES):
        inside = (passage >= a) & (passage < a + PASSAGES)
        terms, term = np.unique(word[inside], return_inverse=True)
        p, t, w = _weighted(passage[inside] - a, term, weight[inside], len(terms))
        begins = np.flatnonzero(np.concatenate(([True], np.diff(p) != 0)))
        sparse = [(x.tolist(), y.tolist()) for x, y in zip(np.split(t, begins[1:]), np.split(w.astype(np.float64), begins[1:]))]
        directions = latent_space(benchmark.sparkSession.createDataFrame(sparse, "term array<int>, weight array<double>"), len(terms), min(RANK, len(begins)))
        coordinates = _dense(p, t, w, directions, len(begins))
        coordinates /= np.maximum(np.linalg.norm(coordinates, axis=1), 1e-9)[:, None]
        term_of = np.full(len(vocabulary), -1, np.int32)
        term_of[terms] = np.arange(len(terms))
        spaces.append(Space(term_of, directions, coordinates.astype(np.float32), item_of[a : a + PASSAGES]))
    return Items([i for i, _ in rows], [hashes[row == k].tolist() for k in range(len(rows))], vocabulary, spaces,
                 *_rarest_runs(hashes, row, rarity[(hashes >> _SHIFT).astype(np.int64)]))


def covered(item: list[int], text: list[int]) -> float:
    """Longest common subsequence of words as a share of the item, found with one bit for each of its words."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    everything = (1 << len(item)) - 1
    left = everything
    for word in text:
        hit = left & places.get(word, 0)
        left = (left + hit | left - hit) & everything
    return 1 - left.bit_count() / len(item)


def _has_answer(item: list[int], text: list[int]) -> bool:
    answer = item[-ANSWER_WORDS:]
    return any(text[k : k + len(answer)] == answer for k in range(len(text) - len(answer) + 1))


def _at_rare_runs(hashes: np.ndarray, row: np.ndarray, known: np.ndarray, items: Items) -> dict[tuple[int, int], float]:
    """Items that are covered where one of their rare runs stands; ``known`` are the places of words that any item has."""
    starts = known[: max(0, len(known) - RUN + 1)]
    starts = starts[known[RUN - 1 :] == starts + RUN - 1]
    runs = _run_hash(hashes, starts)
    first, last = (np.searchsorted(items.runs, runs, side) for side in ("left", "right"))
    found: dict[tuple[int, int], float] = {}
    for k in np.flatnonzero(first < last):
        low, high = np.searchsorted(row, (row[starts[k]], row[starts[k]] + 1))
        for hit in range(first[k], last[k]):
            key = int(row[starts[k]]), int(items.run_of[hit])
            if found.get(key) == 1:
                continue
            words_of, begin = items.hashes[key[1]], starts[k] - items.run_at[hit]
            # A few words may have come in or gone before and after the run.
            slack = int((1 - COVERED) * len(words_of))
            share = covered(words_of, hashes[max(low, begin - slack) : min(high, begin + len(words_of) + slack)].tolist())
            if share >= COVERED:
                found[key] = max(share, found.get(key, 0.0))
    return found


def _search(hashes: np.ndarray, row: np.ndarray, rarity: np.ndarray, items: Items) -> dict[tuple[int, int], float]:
    """Items found in the texts of one piece, with the share of each that is covered."""
    if not len(hashes):
        return {}
    table = np.zeros(1 << 20, np.int32)
    table[(items.vocabulary & np.uint64((1 << 20) - 1)).astype(np.int64)] = 1
    weight = rarity[(hashes >> _SHIFT).astype(np.int64)]
    known = np.flatnonzero(table[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
    word = np.minimum(np.searchsorted(items.vocabulary, hashes[known]), len(items.vocabulary) - 1)
    right = items.vocabulary[word] == hashes[known]
    known, word = known[right], word[right]
    first = np.searchsorted(row, row[np.flatnonzero(np.concatenate(([True], np.diff(row) != 0)))])
    place = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    begins = np.flatnonzero(place % STEP == 0)
    block = np.cumsum(place % STEP == 0) - 1
    joined = np.append(row[begins[1:]] == row[begins[:-1]], False)

    def by_passage(square: np.ndarray) -> np.ndarray:
        return square + np.where(joined, np.append(square[1:], 0), 0)

    whole = by_passage(np.add.reduceat(weight * weight, begins))
    found = _at_rare_runs(hashes, row, known, items)
    for space in items.spaces:
        term = space.term_of[word]
        at, term = known[term >= 0], term[term >= 0]
        close = np.flatnonzero(by_passage(np.bincount(block[at], weight[at] ** 2, len(begins))) >= LEAST_COSINE**2 * whole)
        number = np.full(len(begins) + 1, -1)
        number[close] = np.arange(len(close))
        # A word is in the passage that begins with its block and in the one before.
        own, before = number[block[at]], np.where((block[at] > 0) & np.append(False, joined)[block[at]], number[block[at] - 1], -1)
        passage, term, at = np.concatenate((own, before)), np.concatenate((term, term)), np.concatenate((at, at))
        used = passage >= 0
        p, t, w = _weighted(passage[used], term[used], weight[at[used]], len(space.directions))
        for a in range(0, len(close), 4096):
            x, y = np.searchsorted(p, (a, a + 4096))
            some = close[a : a + 4096]
            cosine = _dense(p[x:y] - a, t[x:y], w[x:y], space.directions, len(some)) @ space.passages.T / np.sqrt(np.maximum(whole[some], 1e-9))[:, None]
            for hit, match in zip(*np.nonzero(cosine >= LEAST_COSINE)):
                item = int(space.item_of[match])
                text, begin, words_of = int(row[begins[some[hit]]]), begins[some[hit]], items.hashes[item]
                low, high = np.searchsorted(row, (text, text + 1))
                near = hashes[max(low, begin - len(words_of)) : min(high, begin + 2 * STEP + len(words_of))].tolist()
                share = covered(words_of, near)
                if share >= COVERED or share >= COVERED_WITH_ANSWER and _has_answer(words_of, near):
                    found[text, item] = max(share, found.get((text, item), 0.0))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, covered`` for each item found in a document.

    Null and empty texts hold nothing, and such items are never found.  Repeated
    documents are reported each for itself, repeated items once.
    """
    rarity = word_rarity(docs)
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    blocks, out = benchmark.count() // BLOCK_ITEMS + 1, docs.sparkSession.createDataFrame([], f"doc_id {id_type}, item_id {item_type}, covered double")
    for block in range(blocks):
        items = prepare(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), rarity)
        if items is None:
            continue

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, _, hashes, row in _hashed(batch.column("text")):
                    found = _search(hashes, row, rarity, items)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([at + r for r, _ in found], pa.int64())),
                         pa.array([items.ids[i] for _, i in found], pa.int64() if item_type == "bigint" else None), pa.array(found.values(), pa.float64())],
                        ["doc_id", "item_id", "covered"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(run, out.schema))
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns kept.  Rows without an id stay."""
    leaking = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.alias("d").join(leaking.alias("l"), F.col("d.doc_id") == F.col("l.doc_id"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark")))
