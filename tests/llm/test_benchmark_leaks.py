import random

import pytest

from feedlens.llm.benchmark_leaks import covered, drop_leaking, find_leaks


def lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_covered_is_the_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 40))] for _ in range(2))
        assert covered(a, b) == pytest.approx(lcs(a, b) / len(a))


def test_exact_and_reworded_items_are_found(spark):
    rng = random.Random(2)
    common = "the of to and in".split()
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("abcdefgé") for _ in range(5))
    prose = lambda n: [word() for _ in range(n)]
    items = [prose(rng.choice([12, 30, 45, 120])) for _ in range(40)]
    rows, expected = [], set()
    for i in range(300):
        text = prose(rng.choice([20, 200, 600]))
        if i % 3 == 0:
            k = rng.randrange(len(items))
            planted = [w if rng.random() > 0.1 * (i % 2) else "other" for w in items[k]]
            at = rng.randrange(len(text))
            text[at:at] = planted
            if lcs(items[k], planted) >= 0.8 * len(items[k]):
                expected.add((i, k))
        rows.append((i, " ".join(text).capitalize(), i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(98, None), (99, ""), (0, " ".join(items[0]))],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert expected <= found and all(i % 3 == 0 for i, _ in found)
    kept = drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(300)) - {i for i, _ in found}


def test_exact_copies_are_found_in_a_large_benchmark(spark):
    rng = random.Random(3)
    prose = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    items = [prose(rng.choice([20, 32, 60])) for _ in range(1500)]
    docs = spark.createDataFrame([(k, " ".join(prose(50) + t + prose(50))) for k, t in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.covered) for r in find_leaks(docs, benchmark).collect()} == {(k, k, 1.0) for k in range(len(items))}


def test_short_items_are_found_inside_long_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    items = [[word() for _ in range(3 + k % 4)] for k in range(80)]
    texts = []
    for k, item in enumerate(items):
        text = [word() for _ in range(5000 if k % 7 else 200_000)]
        text[k * 30 : k * 30] = item
        texts.append(text)
    has = lambda text, item: f" {' '.join(item)} " in text
    joined = [f" {' '.join(t)} " for t in texts]
    expected = {(i, k) for i, text in enumerate(joined) for k, item in enumerate(items) if has(text, item)}
    docs = spark.createDataFrame(list(enumerate(joined)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = find_leaks(docs, benchmark).where("covered = 1").collect()
    assert len(expected) >= len(items) and expected <= {(r.doc_id, r.item_id) for r in found}


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, ""), (1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e")]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "a b c d e")], "item_id long, text string")
    assert find_leaks(docs, benchmark).count() == sum(t == "a b c d e" for _, t in rows)
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
