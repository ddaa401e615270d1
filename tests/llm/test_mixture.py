from collections import Counter, defaultdict

import pytest

from feedlens.llm.mixture import mix_sources, with_copies


def targets(sizes, weights, limit=3.0):
    """Share the total by weight, again and again, until nobody exceeds the limit."""
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in sizes if s not in full]
        share = (total - sum(full.values())) / max(1e-12, sum(weights[s] for s in rest)) if rest else 0
        over = {s: limit * sizes[s] for s in rest if share * weights[s] > limit * sizes[s]}
        if not over:
            return full | {s: share * weights[s] for s in rest}
        full |= over


def rows():
    out = []
    for source, docs, words in (("a", 400, 5), ("b", 30, 3), ("c", 10, 2), ("d", 600, 9), (None, 50, 4), ("e", 3, 0)):
        out += [(len(out) + i, " \t".join(["w"] * words) if words else None, source, "extra") for i in range(docs)]
    return out


def test_targets_and_taken_words(spark):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, copies string")
    got = with_copies(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in data:
        sizes[source] += len((text or "").split())
    order = sorted([s for s in sizes if s]) + [None]
    expected = targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert len(got) == len(data)
    for r in got:
        assert r.target == pytest.approx(expected[r.source])
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for s in sizes:
        assert taken[s] == pytest.approx(expected[s], rel=0.25, abs=10)


def test_emitted_rows_agree_with_the_copies(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, copies string")
    emitted = Counter(r.doc_id for r in mix_sources(docs).collect())
    assert emitted == Counter({r.doc_id: r.copies for r in with_copies(docs).collect() if r.copies})
    assert mix_sources(docs).columns == docs.columns


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, source string"
    assert with_copies(spark.createDataFrame([], schema)).count() == 0
    got = with_copies(spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, None, None)], schema)).collect()
    assert len(got) == 3 and {r.copies for r in got if r.doc_id == 1} == {1}


def test_extra_columns_keep_their_values(spark):
    schema = "doc_id long, text string, source string, _copy string, _rate string, of_source string, rate string, doc string"
    docs = spark.createDataFrame([(i, "a b", "s", "p", "q", "r", "t", "u") for i in range(4)], schema)
    assert sorted(mix_sources(docs).collect()) == sorted(docs.collect())
