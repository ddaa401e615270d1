import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import interpolation
from feedlens.llm.exchange import pack, unpack
from feedlens.llm.interpolation import score_texts


def token_list(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() + [None]


def texts(rng):
    follows = {w: rng.sample("the cat dog ÉTÉ sat on Mat, . a of".split(), 3) for w in "the cat dog ÉTÉ sat on Mat, . a of".split()}
    out = []
    for _ in range(150):
        word, line = "the", []
        for _ in range(rng.choice([3, 20, 90])):
            line.append(word if rng.random() > 0.02 else f"new{rng.randrange(1000)}")
            word = rng.choice(follows[word])
        out.append(rng.choice([" ", "\n\t"]).join(line))
    return out + [None, "", " \n", out[0]]


def test_counts_and_scores(spark, monkeypatch):
    monkeypatch.setattr(interpolation, "BATCH_BYTES", 4000)
    rows = list(enumerate(texts(random.Random(9))))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, batch int")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in token_list(t))
    total, distinct = sum(counts.values()), len(counts)
    better = []
    for i, text in rows:
        words = token_list(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 1, len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
        if r.held_out:
            better.append(r.score - r.base_score)
    assert sum(better) > 0.2 * sum(len(token_list(t)) for i, t in rows if i % 5 == 1)


def test_known_followers_are_likelier(spark):
    """A pair seen in training beats a known word, which beats an unknown one."""
    train = [(i, t) for i, t in enumerate(["a b a c", "b a b", "c a a b", "a b"] * 5)]
    known = ["a", "b", "c"]
    probes = [(100, "a"), *[(101 + k, f"a {w}") for k, w in enumerate([*known, "zzz"])]]
    docs = spark.createDataFrame(train + probes, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 100).collect()}
    ends = {w: got[101 + k] for k, w in enumerate([*known, "zzz"])}
    assert all(s < 0 for s in ends.values()) and ends["b"] > ends["c"] > ends["zzz"]


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a b"), (1, "a b"), (None, "c"), (1, None)]])
def test_odd_tables(spark, rows):
    assert score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 7).count() == len(rows)


def test_counts_have_no_upper_limit():
    for counts in ([0, 7, 2**32 - 1], [5_000_000_000, 1], []):
        assert interpolation.widen(interpolation.narrow(np.array(counts, np.int64))).tolist() == counts
    many = np.array([5_000_000_000, 3], np.int64)
    assert unpack(pack(many), 2, np.int64).tolist() == many.tolist()
