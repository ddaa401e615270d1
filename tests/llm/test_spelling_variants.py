"""Spelling variants against a comparison of all pairs; words and texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from feedlens.llm.spelling_variants import group_variants, near_words, spelling_variants

SCHEMA = "text string, word string, n string, key int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


def variants(rng, alphabet, words, size):
    """Random words with everything that one or two edits make of them."""
    out = set()
    for _ in range(words):
        word = "".join(rng.choice(alphabet) for _ in range(rng.randrange(*size)))
        for _ in range(12):
            i, c = rng.randrange(len(word) + 1), rng.choice(alphabet)
            out |= {word, word[:i] + c + word[i:], word[:i] + word[i + 1 :], word[:i] + c + word[i + 1 :]}
            word = rng.choice(sorted(out)) if rng.random() < 0.3 else word
    return sorted(out - {""})


@pytest.mark.parametrize("alphabet, size", [("ab", (1, 9)), ("abcé", (4, 12)), ("abcdefghijklmnopqrstuvwxyzßÿ", (7, 25))])
def test_all_near_words_are_found(spark, alphabet, size):
    rng = random.Random(len(alphabet))
    counts = {w: rng.choice([2, 3, 30, 300, 4000, 10**10]) for w in variants(rng, alphabet, 40, size)}
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4))
    assert sorted(map(tuple, got.collect())) == expected(counts)


def test_whole_texts(spark):
    rng = random.Random(5)
    words = ["governance", "Governance", "governanse", "goverance", "ÉCOLESÉCOLES", "Écolesécoles", "short", "straße×x"]
    texts = [rng.choice([" ", "-", "\n", "1", "中"]).join(rng.choice(words[:1] * 30 + words) for _ in range(rng.choice([0, 3, 80, 9000]))) for _ in range(40)]
    rows = [(t, "x", "y", 1) for t in [*texts, None, "", texts[0]]]
    low = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    counts = Counter(w for t, *_ in rows if t for w in re.findall("[A-Za-zÀ-ÿ]+", t) for w in [low(w)] if len(w) >= 7)
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == expected({w: n for w, n in counts.items() if n > 1})


def test_common_endings_do_not_bring_all_words_together(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("bcdfghklmnprst") for _ in range(6)) + "ingness" for _ in range(4000)}
    df = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    keys = near_words(df)
    assert keys.count() == sum(one_edit(a, b) for a in words for b in {a[:i] + c + a[i + 1 :] for i in range(6) for c in "bcdfghklmnprst"} & words)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in group_variants(spark.createDataFrame([(None, 2), ("a", 1)], "word string, n long")).orderBy("n").collect()] == [
        ("a", None, "a", 1, 0, None), (None, None, None, 2, 0, None)]
