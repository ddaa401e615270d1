"""Repeated passages against a comparison of all runs of lines; all texts are made up for the tests."""

import random

import pytest

from feedlens.llm.repeated_lines import remove_repeated_blocks


def brute(rows):
    """Every run of lines with 50 words or more stays only where it comes first."""
    runs, first = {}, {}
    for i, text in rows:
        lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(lines) if x.split()]
        runs[i] = [(a, b, "\n".join(lines[a : b + 1])) for a in filled for b in filled if b >= a and sum(len(x.split()) for x in lines[a : b + 1]) >= 50]
        for a, b, run in runs[i]:
            first[run] = min(first.get(run, (i, a)), (i, a))
    out = {}
    for i, text in rows:
        gone = {k for a, b, run in runs[i] if first[run] != (i, a) for k in range(a, b + 1)}
        out[i] = text if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_later_passages_go(spark, seed):
    rng, made = random.Random(seed), iter(range(10**6))
    line = lambda n: " ".join(rng.choice("ab cé ( ) }".split()) + str(next(made)) for _ in range(n))
    passages = [[rng.choice(["", "  }", line(rng.randrange(1, 30))]) for _ in range(rng.randrange(3, 14))] for _ in range(12)] + [[line(60)], [line(25), line(27)]]
    rows = []
    for i in range(70):
        parts = [[line(rng.randrange(9)) for _ in range(3)]]
        for p in rng.sample(passages, 3):
            a = rng.choice([0, 0, rng.randrange(len(p))])
            parts += [p[a : rng.choice([len(p), len(p), a + 4])], [rng.choice(["  }", "}", line(5)])]]
        rows.append((i, "\n".join(x for part in parts for x in part)))
    rows += [(70, None), (71, ""), (72, "\n"), (73, "\n\n"), (74, rows[3][1]), (75, "w " * 30_000), (76, "v\n" * 3000)]
    rows[-1] = (76, "\n".join(f"v{k}" for k in range(300)))
    docs = spark.createDataFrame([(i, t, i, "k", "y", "z") for i, t in rows], "doc_id long, text string, line long, _key string, _id string, doc string")
    got = remove_repeated_blocks(docs.repartition(5), "removed")
    assert got.columns == [*docs.columns, "removed"]
    found = got.collect()
    assert {r.doc_id: r.text for r in found} == brute(rows)
    assert all(r.removed == len(dict(rows)[r.doc_id].split("\n")) - len(r.text.split("\n")) for r in found if r.text)
    assert {(r.line == r.doc_id, r["_key"], r["_id"], r["doc"]) for r in found} == {(True, "k", "y", "z")}


def test_common_short_lines_stay(spark):
    functions = ["int add(int a, int b)\n{\n  if (a) {\n    return a + b;\n  }\n}\n", "int sub(int a, int b)\n{\n  if (a) {\n    return a - b;\n  }\n}\n"]
    docs = spark.createDataFrame(list(enumerate(functions)), "doc_id long, text string")
    assert sorted(r.text for r in remove_repeated_blocks(docs).collect()) == functions


def test_passages_of_short_lines_go_whole(spark):
    rng = random.Random(8)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passages = [[line(25), line(27)], [line(10), line(27), "", line(35)], [line(8) for _ in range(9)]]
    own = [[line(rng.randrange(1, 20)) for _ in range(6)] for _ in range(90)]
    docs = spark.createDataFrame([(i, "\n".join(x[:3] + passages[i % 3] + x[3:])) for i, x in enumerate(own)], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in remove_repeated_blocks(docs).collect()}
    assert found == {i: x[:3] + (passages[i] if i < 3 else []) + x[3:] for i, x in enumerate(own)}


def test_a_text_keeps_the_first_of_its_own_repeats(spark):
    docs = spark.createDataFrame([(1, "\n".join(["la " * 50] * 4 + ["end"]))], "doc_id long, text string")
    assert remove_repeated_blocks(docs).first().text == "la " * 50 + "\nend"


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a\nb\nc\nd"), (1, "a\nb\nc\nd"), (None, "a\nb\nc\nd")]])
def test_odd_tables_keep_their_rows(spark, rows):
    assert remove_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
