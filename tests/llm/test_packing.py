"""Packing as an exact round trip; all texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlens.llm.packing import pack_documents, pack_lengths, sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def reference_ids(text):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def odd_texts(rng):
    word = lambda: "".join(rng.choice("abcdeéßÜ中,.'-9") for _ in range(rng.randrange(1, 9)))
    texts = [" ".join(word() for _ in range(rng.choice([1, 5, 40, 200]))) for _ in range(150)]
    return texts + ["", None, " \n\t ", "same text"] * 3 + ["<|endoftext|> it's a test\x1c é ́x", word() * 900, "a\x00b\x0bc\x85d", "Big " * 9000]


def test_every_token_lies_in_one_place(spark, tmp_path):
    texts = odd_texts(random.Random(2))
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, rank string, offset int")
    packed = pack_documents(docs.repartition(4), FILE, 256, f"{tmp_path}/ids")
    filled = {r.sequence_id: np.frombuffer(r.ids, np.uint32) for r in sequences(packed, f"{tmp_path}/ids").collect()}
    by_doc, used = defaultdict(list), Counter()
    for r in packed.collect():
        ids = filled[r.sequence_id][r.offset : r.offset + r.length]
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
        by_doc[r.doc_id].append((r.start, ids.tolist(), r.doc_tokens))
        used[r.sequence_id] += r.length
    assert {i: [x for _, ids, _ in sorted(p) for x in ids] for i, p in by_doc.items()} == {i: reference_ids(t) for i, t in enumerate(texts)}
    assert all(n == len(filled[i]) <= 256 for i, n in used.items()) and set(used) == set(range(len(used)))
    assert all(sum(len(ids) for _, ids, _ in p) == p[0][2] for p in by_doc.values())
    again = pack_documents(docs.repartition(3), FILE, 256).collect()
    assert sorted(again) == sorted(packed.collect())


@pytest.mark.parametrize("seed", range(4))
def test_patterns_use_up_all_lengths_with_little_padding(seed):
    rng = random.Random(seed)
    counts = {length: rng.choice([1, 7, 1000, 10**10]) for length in rng.sample(range(1, 2049), 900)} | {3: 50_000, 40: 9_000}
    patterns, used = pack_lengths(counts, 2048), Counter()
    for packs, pattern in patterns:
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] += packs
    assert used == counts and len(patterns) < 10 * 2048
    if seed == 0:
        small = pack_lengths({length: 40 for length in range(1, 2049)}, 2048)
        assert sum(p for p, _ in small) * 2048 < 1.01 * sum(40 * x for x in range(2049))


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), FILE).count() == 0
    rows = pack_documents(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], schema), FILE).collect()
    assert sorted((r.length, r.offset) for r in rows) == [(1, 6), (3, 0), (3, 3)]
