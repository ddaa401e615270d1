import random
from itertools import product

import numpy as np
import pytest
import xxhash

from feedlens.llm.components import components
from feedlens.llm.near_copies import allocate, drop_near_copies, fingerprint_links, fingerprints, near_copy_groups


def brute_print(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def texts(rng):
    pool = ["alpha", "Beta", "ÉTÉ", "delta,", "x", "y z", "Ω", "42"]
    base = [" ".join(rng.choice(pool) for _ in range(rng.choice([1, 2, 3, 40, 300]))) for _ in range(60)]
    near = [t + rng.choice([" x", "\n", " alpha beta"]) for t in base for _ in range(3)]
    return base + near + base[:10] + [None, "", " \t\n"]


def test_groups_match_pairwise_comparison(spark):
    data = list(enumerate(texts(random.Random(3))))
    docs = spark.createDataFrame(data, "doc_id long, text string")
    got = {r.doc_id: r for r in near_copy_groups(docs).collect()}
    prints = {i: brute_print(t) for i, t in data}
    expected = brute_groups(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(data)
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == sorted(set(expected.values()))


def test_links_of_close_fingerprints(spark):
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(rng.randrange(6)):
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(v)
    values = sorted(values)
    rows = [(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)]
    links = fingerprint_links(spark.createDataFrame(rows, "node long, fingerprint long"))
    got = brute_groups(range(len(values)), [tuple(r) for r in links.collect()])
    assert got == brute_groups(range(len(values)), [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i])
                                                    if (a ^ b).bit_count() <= 2])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    whole = brute_groups({n for link in links for n in link}, links)
    assert {n: got.get(n, n) for n in whole} == whole


def test_thresholds_cost_least():
    costs = np.array([[5.0, 9], [1, 2], [4, 50], [100, 200]])
    def cost(chosen):
        return sum(costs[i, t] for i, t in enumerate(chosen) if t >= 0)

    chosen = allocate(costs, -1)
    assert sum(chosen) == -1
    assert cost(chosen) == min(cost(c) for c in product((-1, 0, 1), repeat=4) if sum(c) == -1)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(None, "a"), (None, "b"), (1, "a")]])
def test_empty_tables_and_null_ids(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_copy_groups(docs).count() == fingerprints(docs).count() == len(rows)


def test_extra_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(2, "a b c", 7, "x"), (1, "a b c", 8, "y")], "doc_id long, text string, _kept_id int, component_id string")
    assert [tuple(r) for r in drop_near_copies(docs).collect()] == [(1, "a b c", 8, "y")]
