"""Grouping spelling variants: words one edit apart, the rare ones led to the frequent ones.

Near words are found by asymmetric q-chunks (Qin et al., 2011).  One word gives
two disjoint chunks, its halves; the other gives the grams that could lie at their
places.  One edit leaves a half as it was, and moves it by one letter at most, so
near words share a key.  A half may be very common, such as a frequent ending.
The rest of the word then also differs by one edit only, so the key takes in half of
that as well, chosen in the same way.  What shares three quarters of its letters is
compared letter by letter.

A word's form is the most frequent of its near words, if far more frequent than
the word itself.  Forms lead to further forms, up to the root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.workspace import materialize, new_run_dir

#: Letters of words: Latin with accents.  Only A-Z are put in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")
# Distinct words that a task counts before it passes the counts on.
WORDS_A_BATCH = 200_000


def word_counts(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """``word, n``: uses of every word of at least ``least_letters`` letters in all whole texts (null: none)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) >= least_letters]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    # Lower case of bytes changes A-Z only.
                    counts.update(LETTERS.findall(text.encode().lower().decode()))
                if len(counts) > WORDS_A_BATCH:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(length: Column, shift: int) -> Column:
    """Keys that a word shares with words of ``length`` letters, being ``shift`` letters longer.

    With shift 0 these are also the chunks of the word itself.
    """
    word = F.col("word")
    half = F.floor(length / 2).cast("int")
    behind, before = F.floor((length - half) / 2).cast("int"), F.floor(half / 2).cast("int")

    def start(n: Column) -> Column:
        return F.substring(word, F.lit(1), n)

    def end(n: Column) -> Column:
        return F.substring(word, n + shift + 1, F.length(word))

    # First half unchanged, and with it the third or the last quarter; second half unchanged, and the first or second quarter.
    parts = [(start(half + behind), F.lit("")), (start(half), end(half + behind)), (start(before), end(half)), (F.lit(""), end(before))]
    return F.array(*[F.xxhash64(length, F.lit(i), a, b) for i, (a, b) in enumerate(parts)])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every two of the distinct ``words`` (``word, n``) that are one letter apart, both ways round."""
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(_keys(length, 0)).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                         F.explode(F.concat(_keys(length, 0), _keys(length - 1, 1))).alias("key"))
    met = (chunks.join(grams, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
           .select("word", "n", "near", "near_n"))
    # Words of equal length have met both ways already.
    turned = met.where(F.length("word") < F.length("near")).select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.unionByName(turned).distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word, root`` for the words of ``forms`` (``word, root``), whose roots may have roots.

    A round doubles the length of the way that is done.
    """
    step = 0
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = materialize(forms.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                      F.col("further").isNotNull().alias("moved")), f"{folder}/{step}")
        if not forms.where("moved").limit(1).count():
            return forms.drop("moved")
        forms, step = forms.drop("moved"), step + 1


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``words`` with their uses ``n``.

    ``form`` is the near word with the most uses (then the first by code points) if
    it has ``times`` those of the word, else null; ``root`` is where forms lead, the
    word itself without one.  A null word has no near ones.
    """
    folder = new_run_dir(words.sparkSession, "spelling")
    words = materialize(words.select("word", "n"), f"{folder}/words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    used = -F.col("best.less")
    leads = used >= times * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, used).alias("form_n")), f"{folder}/forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_uses: int = 2, times: int = 10) -> DataFrame:
    """:func:`group_variants` of the words in ``docs`` (``text``; other columns are left out)."""
    return group_variants(word_counts(docs, least_letters).where(F.col("n") >= least_uses), times)
