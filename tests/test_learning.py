"""Learning from labels: held-out accuracy of the classifier and the fitted
lexicon weights against a brute-force count."""

import math
from collections import Counter, defaultdict

import pytest

from feedlens.plans import learning
from tests import pymodel as pm
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_beats_the_majority_class_on_held_out_posts(spark, scale):
    rows = learning.train_polarity_classifier(spark, data_dir(scale)).collect()
    assert rows and all(r.id_str[-1] in "01" for r in rows)
    assert {r.predicted for r in rows} <= {"positive", "negative", "neutral"}
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    majority = max(Counter(r.label for r in rows).values()) / len(rows)
    assert accuracy >= 0.6 and accuracy > majority


def test_majority_labels_drop_ties_and_repeats(spark):
    # Made-up labels: post 1 is a tie, post 2 has a repeated label row, post 3 odd case/blanks.
    labels = spark.createDataFrame([
        (1, "1", "r1", "positive"), (2, "1", "r2", "negative"),
        (3, "2", "r1", "neutral"), (3, "2", "r1", "neutral"), (4, "2", "r2", "positive"), (5, "2", "r3", "neutral"),
        (6, "3", "r1", " Negative "), (7, "3", "r2", None), (8, "3", "r3", "maybe"),
    ], "label_id long, id_str string, rater string, label string")
    got = {r.id_str: r.label for r in learning.majority_labels(labels).collect()}
    assert got == {"2": "neutral", "3": "negative"}


def test_fitted_weights_match_a_brute_force_count(spark):
    folder = data_dir("sf0.1")
    fitted = {r.word: r for r in learning.fit_lexicon_weights(spark, folder).collect()}
    examples = {r.id_str: (r.label, r.text) for r in learning.labelled_examples(spark, folder).collect()}
    counts = defaultdict(Counter)
    for label, text in examples.values():
        for w in set(pm.toks(text)):
            counts[w][label] += 1
    labels = Counter(label for label, _ in examples.values())
    share = labels["positive"] / (labels["positive"] + labels["negative"])
    assert set(fitted) == set(counts)
    for word, c in counts.items():
        odds = math.log((c["positive"] + 10 * share) / labels["positive"]) - math.log((c["negative"] + 10 * (1 - share)) / labels["negative"])
        assert fitted[word].weight == max(-5, min(5, round(2.0 * odds))), word
        assert (fitted[word].n_positive, fitted[word].n_negative, fitted[word].n_neutral) == (
            c["positive"], c["negative"], c["neutral"])


def test_saved_classifier_scores_texts(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from feedlens.operators.scoring import Lexicon
    from feedlens.sources import tables

    folder = data_dir("sf0.1")
    examples = learning.labelled_examples(spark, folder)
    model = learning.polarity_pipeline(Lexicon.from_table(tables.lexicon(spark, folder))).fit(examples)
    model.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    # Made-up texts.
    texts = spark.createDataFrame([(1, "great gains, love it"), (2, "terrible scam, total loss"), (3, None)],
                                  "k int, full_text string")
    rows = {r.k: r for r in learning.score_with_classifier(texts, "full_text", loaded).collect()}
    assert rows[1].sentiment.score > 0 > rows[2].sentiment.score
    assert rows[3].sentiment is None
    assert all(-1 <= r.sentiment.score <= 1 and 0 <= r.sentiment.magnitude <= 1 for r in rows.values()
               if r.sentiment is not None)
    assert learning.score_with_classifier(texts, "full_text", loaded).columns == ["k", "full_text", "sentiment"]
