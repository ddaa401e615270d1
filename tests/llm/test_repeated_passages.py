import random

import pytest

from feedlens.llm import repeated_passages
from feedlens.llm.repeated_passages import remove_repeated_passages


def brute(rows, length=50):
    least = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for a in range(len(text) - length + 1):
            s = text[a : a + length]
            least[s] = min(least.get(s, i), i)
    out = {}
    for i, text in texts:
        gone = [False] * len(text)
        for a in range(len(text) - length + 1):
            if least[text[a : a + length]] < i:
                gone[a : a + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g))
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", 6000)
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdeé🙂") for _ in range(rng.randrange(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(k) for k in (8, 9, 12, 40, 200)]
    texts = ["".join(rng.choice([prose(rng.randrange(1, 30)), rng.choice(shared), rng.choice(shared)[3:-2]]) for _ in range(rng.randrange(1, 7)))
             for _ in range(90)]
    texts += [texts[0], texts[0][:-1], None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 300, "ab" * 200, "ab" * 60 + "c"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = remove_repeated_passages(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == brute(rows)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a" * 80), (1, "a" * 80), (None, "a" * 80), (None, "b" * 70)]])
def test_odd_tables(spark, rows):
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert sorted(r.n_removed for r in got) == ([0, 0, 0, 80] if len(rows) == 4 else [0] * len(rows))
