"""The manifest against a plain-Python tree; all rows are made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedlens.llm.merkle_manifest import build, climb

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, rank string, tree string, leaf string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The digest over ``nodes``, and for each of them the siblings on the way up."""
    ways, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        new, under = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a : a + 16]
            for k in range(len(run)):
                for i in above[a + k]:
                    ways[i].append((run[:k], run[k + 1 :]))
            new.append(h(*run))
            under.append([i for x in above[a : a + 16] for i in x])
        nodes, above = new, under
    return nodes[0], ways


def expected(rows, now):
    by_source = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(r[1], []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in by_source[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for r, way in zip(by_source[s], trees[s][1]):
            folded = leaf((*r[:4], now(r)))
            for left, right in way + top:
                folded = h(*left, folded, *right)
            proof = h(*[x for left, right in way + top for x in left + right])
            out.append((r[0], leaf(r), trees[s][0], root, proof, folded, folded == root))
    return out


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 17, "é": 16, None: 1, "": 2}, {"only": 40}, {"one": 1}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_every_document_is_proved(spark, sizes):
    rng = random.Random(4)
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += rng.randrange(1, 9)
            text = rng.choice([None, "", "Ein Text É\n" * rng.randrange(3), "Word %d" % i, "x" * 70_000])
            rows.append((i, source, rng.choice(["en", None]), None if text is None else len(text), text))
    got = climb(build(table(spark, rows), F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))))
    want = expected(rows, lambda r: r[4].lower() if r[0] % 3 == 0 and r[4] is not None else r[4])
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "s", None, 1, "a"), (1, "s", None, 1, "a"), (1, "s", None, 1, "b"), (None, "s", None, None, None), (None, None, None, None, None)]
    got = climb(build(table(spark, rows))).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows, lambda r: r[4]), key=key) and all(r.verified for r in got)
    assert climb(build(table(spark, []))).count() == 0
