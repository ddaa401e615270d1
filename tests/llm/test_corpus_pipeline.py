"""The stages in order on small made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [prose(30) for _ in range(5)]
    texts, kinds = [], []
    for i in range(400):
        kind = rng.choice(["good", "good", "toxic", "leak", "copy"])
        text = "\n".join(prose(25) for _ in range(4))
        if kind == "toxic":
            text += " scoundrel " + prose(5)
        if kind == "leak":
            text += " " + items[i % 5] + " " + prose(5)
        if kind == "copy" and "good" in kinds:
            text = texts[kinds.index("good")]
        texts.append(text)
        kinds.append(kind)
    docs = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)] + [(9999, None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows, schema in (("documents", docs, columns), ("benchmark", list(enumerate(items)), "item_id long, text string"),
                               ("labels", [(i, 1, int(k == "toxic")) for i, k in enumerate(kinds)], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    state = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, state, str(tmp_path))
        assert after.columns == state.columns, name
        state = spark.createDataFrame(after.collect(), columns)
    kept = {r.doc_id for r in state.collect()}
    first_good = kinds.index("good")
    assert first_good in kept
    assert {kinds[i] for i in kept if i != 9999} <= {"good", "copy"}
    assert {i for i, k in enumerate(kinds) if k == "good"} <= kept
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == state.columns and {r.doc_id for r in mixed.collect()} <= kept
