import hashlib
import random

import numpy as np
import pytest

from feedlens.llm import text_fingerprints as t


def brute_syncmers(data, k=t.K, s=t.S):
    def h(a, b):
        return int(t.span_hash(t.prefix_hash(np.frombuffer(data[a:b], np.uint8)), np.array([0]), np.array([b - a]))[0])

    out = []
    for i in range(len(data) - k + 1):
        inner = [h(j, j + s) for j in range(i, i + k - s + 1)]
        if min(inner) in (inner[0], inner[-1]):
            out.append((i, h(i, i + k)))
    return out


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeé🙂") for _ in range(rng.randrange(1, 9))) for _ in range(n))


def test_syncmers_match_their_definition():
    rng = random.Random(1)
    for text in (prose(rng, 60), "ab" * 60, "x" * 50):
        starts, hashes = t.syncmers(np.frombuffer(text.encode(), np.uint8))
        assert list(zip(starts.tolist(), hashes.tolist())) == brute_syncmers(text.encode())


def test_every_document_meets_the_next(spark, monkeypatch):
    monkeypatch.setattr(t, "PART_BYTES", 3000)
    rng = random.Random(2)
    texts = [prose(rng, rng.choice([0, 1, 30, 400])) for _ in range(60)]
    texts[5], texts[9], texts[20], texts[21] = None, "", texts[30], texts[30]
    ids = rng.sample(range(-50, 10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, part string").repartition(4)
    rows = sorted(zip(ids, [x or "" for x in texts]))
    expected = {}
    for (i, a), (_, b) in zip(rows, rows[1:] + rows[:1]):
        cut = len(a) // 4
        expected[i] = (len(a), hashlib.sha256((a[: len(a) - cut] + b[:cut]).encode()).hexdigest())
    got = {r.doc_id: r for r in t.compare_with_edits(docs).collect()}
    assert {i: (r.n_chars, r.edited_sha256) for i, r in got.items()} == expected
    by_text = {}
    for i, text in rows:
        assert by_text.setdefault(text, got[i].fingerprint) == got[i].fingerprint
        if len(text) > 900:
            assert got[i].near_edited > 0.35
            assert got[i].near_next < 0.2 or got[i].near_next == 1.0


@pytest.mark.parametrize("rows", [[], [(1, "only")], [(None, "a"), (None, None), (3, "b"), (3, "b")]])
def test_small_and_odd_tables(spark, rows):
    assert t.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)


def test_anchors_find_a_moved_passage(spark):
    rng = random.Random(4)
    passage = prose(rng, 40)
    docs = spark.createDataFrame([(1, passage + prose(rng, 50)), (2, prose(rng, 70) + passage), (3, None)], "doc_id long, text string")
    rows = t.anchors(docs).collect()
    first, second = ({r.anchor: r.start for r in rows if r.doc_id == i} for i in (1, 2))
    shifts = [second[a] - first[a] for a in first.keys() & second.keys()]
    assert len(shifts) > 10 and max(set(shifts), key=shifts.count) == len(docs.collect()[1].text) - len(passage)
