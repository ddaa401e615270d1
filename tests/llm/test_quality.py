"""Held-out accuracy and odd rows; the graded texts are made up for the tests."""

import random

import numpy as np
import pytest

from feedlens.llm.quality import fit_grades, grade_texts, select_good

SCHEMA = "doc_id long, text string, grade string"


def graded(rng, n):
    words = ["river", "stone", "walks", "quiet", "morning", "letters", "garden", "über", "naïve", "seven"]
    rows = []
    for i in range(n):
        grade = rng.choice([0, 1, 2, 2])
        text = [rng.choice(words) for _ in range(rng.randrange(5, 200))]
        if grade == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["Scoundrel!", "scoundrels"]))
        if grade == 1:
            text = [w.upper() + "##" for w in text]
        rows.append((i, " ".join(text), grade))
    return rows


def test_held_out_grades(spark):
    rows = graded(random.Random(1), 1500)
    docs = spark.createDataFrame([(i, t, "other") for i, t, _ in rows], SCHEMA)
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows[:1000]] + [(None, 1), (3, None)], "doc_id long, grade int")
    model = fit_grades(docs, ratings)
    assert np.all(np.diff(model.thresholds) >= 0)
    got = {r.doc_id: r for r in grade_texts(docs, model).collect()}
    held_out = rows[1000:]
    assert np.mean([round(got[i].expected_grade) == g for i, _, g in held_out]) > 0.97
    kept = select_good(docs, model)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert np.mean([(i in ids) == (g == 2) for i, _, g in held_out]) > 0.97


@pytest.mark.parametrize("rows", [[], [(1, None, "x"), (None, "", None), (1, None, "x"), (2, "w " * 50_000, "y")]])
def test_no_ratings_and_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert select_good(docs, fit_grades(docs, none)).count() == len(rows)
    rated = spark.createDataFrame([(1, 0), (2, 2)], "doc_id long, grade int")
    assert grade_texts(docs, fit_grades(docs, rated)).count() == len(rows)


def test_a_word_of_few_toxic_texts_counts(spark):
    rng = random.Random(7)
    # Made-up ratings: 6 texts of 900 are toxic, all by one word.
    rows = [(i, " ".join(rng.choice("river stone walks quiet morning garden seven".split()) for _ in range(40)) + (" vermin" if i % 150 == 0 else ""))
            for i in range(900)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    model = fit_grades(docs, spark.createDataFrame([(i, 0 if i % 150 == 0 else 2) for i, _ in rows], "doc_id long, grade int"))
    new = spark.createDataFrame([(1, "morning river vermin stone", None), (2, "morning river quiet stone", None)], SCHEMA)
    got = {r.doc_id: r.expected_grade for r in grade_texts(new, model).collect()}
    assert got[1] < 1 < 1.9 < got[2]
