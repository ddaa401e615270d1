"""Learning from human polarity labels.

* :func:`majority_labels` - one strict-majority label per labelled post.
* :func:`lexicon_label_agreement` - confusion counts of the lexicon scorer
  against those labels.
* :func:`train_polarity_classifier` - a Spark ML pipeline (lexicon features
  plus hashed words into a multinomial logistic regression) trained on the
  labels; the fitted pipeline is saved for scoring jobs.
* :func:`fit_lexicon_weights` - word weights re-estimated from the labels
  as smoothed log-odds, in the lexicon's integer range.
* :func:`score_with_classifier` - a saved classifier used as the scorer.
* :func:`score_feed_with_learned_model` - the scorer learned from the words of an
  archive of labelled posts, for feeds without a lexicon.
* :func:`lexicon_coverage_gaps` - words that go with a polarity but are missing
  from the lexicon.

Everything runs as Spark jobs over the label and feed tables; only the
fitted model's coefficients live on the driver, as Spark ML keeps them.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizer, HashingTF, IndexToString, RegexTokenizer, SQLTransformer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.lookup import word_table
from feedlens.functions.sentiment import NEGATORS
from feedlens.functions.text import TOKEN_PATTERN, tokens
from feedlens.operators.filters import language_ok, original_ok
from feedlens.operators.parse import feed_posts, post_text
from feedlens.operators.scoring import Lexicon, score_sentiment
from feedlens.plans.common import load_lexicon, log
from feedlens.schemas import ORIGINALITY_FIELDS
from feedlens.sources import tables
from feedlens.workspace import materialize, new_run_dir

POLARITIES = ("positive", "negative", "neutral")


def majority_labels(labels: DataFrame) -> DataFrame:
    """``(id_str, label)``: each post's strictly most frequent label.

    Rows repeating a ``label_id`` count once; labels are trimmed and
    lower-cased, and anything other than the three polarities is ignored.
    Ties drop the post.  A post has at most three distinct labels, so the
    per-post list is bounded.
    """
    once = labels.dropDuplicates(["label_id"])
    clean = once.select("id_str", F.lower(F.trim("label")).alias("label")).where(
        F.col("label").isin(*POLARITIES) & F.col("id_str").isNotNull())
    counts = clean.groupBy("id_str", "label").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.groupBy("id_str").agg(
        F.sort_array(F.collect_list(F.struct("n", "label")), asc=False).alias("votes"))
    first, second = F.col("votes")[0], F.get(F.col("votes"), 1)
    strict = second.isNull() | (first["n"] > second["n"])
    return ranked.where(strict).select("id_str", first["label"].alias("label"))


def post_texts(lines: DataFrame) -> DataFrame:
    """``(id_str, text)``: long text of top-level feed posts, one row a delivery."""
    p = F.col("post")
    texts = feed_posts(lines, fields=["id_str", "extended_tweet"]).select(
        p["id_str"].alias("id_str"), p["extended_tweet"]["full_text"].alias("text"))
    return texts.where(F.col("id_str").isNotNull() & F.col("text").isNotNull())


def labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = majority_labels(tables.sentiment_labels(spark, tables_dir))
    labelled = post_texts(tables.feed_lines(spark, tables_dir)).join(labels, "id_str")
    # Few posts have labels, so redelivered texts are folded after the join.
    return labelled.groupBy("id_str", "label").agg(F.max("text").alias("text"))


def polarity(score: F.Column) -> F.Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def lexicon_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the lexicon's polarity against majority labels."""
    examples = labelled_examples(spark, tables_dir)
    scored = score_sentiment(examples, F.col("text"), load_lexicon(spark, tables_dir))
    predicted = polarity(F.coalesce(F.col("sentiment")["score"], F.lit(0.0)))
    return scored.groupBy("label", predicted.alias("predicted")).agg(F.count(F.lit(1)).alias("n_posts"))


# ----------------------------------------------------------------- classifier

def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lexicon_feature_stage(lexicon: Lexicon, text_col: str = "text") -> SQLTransformer:
    """An ML stage adding lexicon features (summed weight, positive and
    negative hit counts) computed by the same rules as the scorer.  The
    lexicon is written into the stage."""
    maps = word_table(lexicon.as_dict())
    table = f"from_json({_sql_literal(json.dumps(maps))}, 'array<map<string,int>>')"
    negators = ", ".join(_sql_literal(n) for n in NEGATORS)
    weights = (f"filter(transform(_toks, (t, i) -> IF(i > 0 AND array_contains(array({negators}), "
               f"get(_toks, i - 1)), -1, 1) * try_element_at(get({table}, cast(crc32(t) % {len(maps)} AS int)), t)), x -> x IS NOT NULL)")
    statement = (
        "SELECT *, cast(aggregate(_w, 0, (a, x) -> a + x) AS double) AS lex_sum, "
        "cast(size(filter(_w, x -> x > 0)) AS double) AS lex_pos, "
        "cast(size(filter(_w, x -> x < 0)) AS double) AS lex_neg "
        f"FROM (SELECT *, {weights} AS _w FROM (SELECT *, "
        f"regexp_extract_all(lower(coalesce({text_col}, '')), '{TOKEN_PATTERN}', 0) AS _toks FROM __THIS__))")
    return SQLTransformer(statement=statement)


def polarity_pipeline(lexicon: Lexicon, text_col: str = "text", word_features: bool = False) -> Pipeline:
    """Lexicon features (and, optionally, hashed words) into a multinomial
    logistic regression.

    With few labelled posts the three lexicon features generalise far better
    than a bag of words; ``word_features`` adds hashed word counts for
    label sets large enough to learn vocabulary from.
    """
    inputs = ["lex_sum", "lex_pos", "lex_neg"] + (["tf"] if word_features else [])
    return Pipeline(stages=[
        lexicon_feature_stage(lexicon, text_col),
        RegexTokenizer(inputCol=text_col, outputCol="words", pattern=TOKEN_PATTERN, gaps=False),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                           regParam=0.01, elasticNetParam=0.0, maxIter=100),
    ])


def is_test_post(id_str: F.Column) -> F.Column:
    """Held-out posts: ids ending in 0 or 1."""
    return F.substring(id_str, -1, 1).isin("0", "1")


def train_polarity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the polarity classifier on labelled posts other than the held-out
    ones, save it, and return its predictions for the held-out posts."""
    examples = labelled_examples(spark, tables_dir)
    train = examples.where(~is_test_post(F.col("id_str")))
    test = examples.where(is_test_post(F.col("id_str")))
    model = polarity_pipeline(load_lexicon(spark, tables_dir)).fit(train)
    path = f"{new_run_dir(spark, 'polarity_model')}/model"
    model.write().save(path)
    saved = PipelineModel.load(path)
    indexer = saved.stages[4]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(saved.transform(test)).select("id_str", "label", "predicted")


# ----------------------------------------------------------------- lexicon fitting

def fit_lexicon_weights(spark: SparkSession, tables_dir: str, shrink: float = 10.0, scale: float = 2.0) -> DataFrame:
    """Word weights for the lexicon scorer learned from labelled posts.

    The weight compares how often positive and negative posts use a word: the
    logarithm of the ratio of both rates, times ``scale``, rounded and clipped to
    [-5, 5].  ``shrink`` posts that use the word without regard to the label are
    added to its counts, so that a few posts give little weight.  Words already
    in the lexicon carry their current weight beside the new one.
    """
    examples = labelled_examples(spark, tables_dir)
    words = examples.select("label", F.explode(F.array_distinct(tokens(F.col("text")))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count_if(F.col("label") == "positive").alias("n_positive"),
        F.count_if(F.col("label") == "negative").alias("n_negative"),
        F.count_if(F.col("label") == "neutral").alias("n_neutral"))
    positive, negative = examples.agg(F.count_if(F.col("label") == "positive"), F.count_if(F.col("label") == "negative")).first()
    share = positive / max(1, positive + negative)
    log_odds = (F.log((F.col("n_positive") + shrink * share) / positive) - F.log((F.col("n_negative") + shrink * (1 - share)) / negative)
                if positive and negative else F.lit(0.0))
    weight = F.greatest(F.lit(-5), F.least(F.lit(5), F.round(log_odds * scale).cast("int")))
    current = tables.lexicon(spark, tables_dir).select(F.lower(F.trim("word")).alias("word"),
                                                         F.col("weight").alias("current_weight"))
    fitted = counts.withColumn("weight", weight).join(current, "word", "left")
    return fitted.select("word", "weight", "current_weight", "n_positive", "n_negative", "n_neutral")



# ----------------------------------------------------------------- scoring with the classifier

def score_with_classifier(df: DataFrame, text_col: str, model: PipelineModel, out: str = "sentiment") -> DataFrame:
    """Score ``text_col`` with a fitted polarity pipeline instead of the lexicon.

    ``score`` is P(positive) - P(negative), in [-1, 1]; ``magnitude`` is
    1 - P(neutral).  Rows with null text get a null ``out``.  The pipeline
    runs as ordinary Spark ML stages, so scoring stays in the JVM and needs
    no shuffle.
    """
    labels = list(next(s for s in model.stages if hasattr(s, "labels")).labels)
    # The pipeline reads ``text`` and indexes ``label``; scoring supplies a placeholder label.
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(labels[0]).alias("label"))
    probs = vector_to_array(F.col("probability"))

    def p(name: str) -> F.Column:
        return probs[labels.index(name)] if name in labels else F.lit(0.0)

    score = F.struct((p("positive") - p("negative")).alias("score"), (F.lit(1.0) - p("neutral")).alias("magnitude"))
    scored = model.transform(packed)
    return scored.select("_row.*", F.when(F.col("_row")[text_col].isNotNull(), score).alias(out))


# ----------------------------------------------------------------- a scorer without a lexicon

def clean_labels(posts: DataFrame, kinds: tuple[str, ...] = POLARITIES) -> DataFrame:
    """``text, label`` of English labelled posts whose label, trimmed and lower-cased, is one of ``kinds``."""
    return (posts.where((F.col("lang") == "en") & F.col("full_text").isNotNull())
            .select(F.col("full_text").alias("text"), F.lower(F.trim("label")).alias("label"))
            .where(F.col("label").isin(*kinds)))


def wording_pipeline(least_posts: int = 5, regularise: float = 0.001) -> Pipeline:
    """Words of at least ``least_posts`` posts into a multinomial logistic regression.

    A word right after a negator is a word of its own.
    """
    mark = f"regexp_replace(lower(text), '\\\\b({'|'.join(NEGATORS)})[^a-z0-9_]+(?=[a-z0-9_])', '$1 not_')"
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {mark} AS marked FROM __THIS__"),
        RegexTokenizer(inputCol="marked", outputCol="words", pattern=TOKEN_PATTERN, gaps=False),
        CountVectorizer(inputCol="words", outputCol="features", minDF=float(least_posts), binary=True),
        StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                           regParam=regularise, elasticNetParam=0.0, maxIter=60, standardization=False),
    ])


def original_english_texts(lines: DataFrame) -> DataFrame:
    """``id_str, text`` of original English posts with long text; of repeated posts the first line."""
    read = ["id_str", "lang", "extended_tweet.full_text", *ORIGINALITY_FIELDS.fieldNames()]
    p = F.col("post")
    posts = feed_posts(lines, fields=read).where(language_ok(p["lang"]) & original_ok(p))
    texts = posts.select(p["id_str"].alias("id_str"), p["extended_tweet"]["full_text"].alias("text"), "line_id")
    return (texts.where(F.col("id_str").isNotNull() & F.col("text").isNotNull())
            .groupBy("id_str").agg(F.min_by("text", "line_id").alias("text")))


def score_feed_with_learned_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn polarity from the labelled archive, save the model and score the feed's original English posts.

    ``score`` is the chance of positive less that of negative.  The accuracy
    against raters' majority labels, which take no part in learning, is logged.
    """
    path = f"{new_run_dir(spark, 'wording_model')}/model"
    wording_pipeline().fit(clean_labels(tables.labelled_posts(spark, tables_dir))).write().save(path)
    model = PipelineModel.load(path)
    names = model.stages[3].labels
    posts = original_english_texts(tables.feed_lines(spark, tables_dir)).withColumn("label", F.lit(names[0]))
    chance = vector_to_array(F.col("probability"))
    predicted = F.element_at(F.array(*map(F.lit, names)), F.col("prediction").cast("int") + 1)
    of = {n: chance[names.index(n)] if n in names else F.lit(0.0) for n in POLARITIES}
    scored = materialize(model.transform(posts).select(
        "id_str", predicted.alias("predicted"), (of["positive"] - of["negative"]).alias("score")), f"{path}-scores")
    labels = majority_labels(tables.sentiment_labels(spark, tables_dir))
    right, judged = scored.join(labels, "id_str").agg(F.count_if(F.col("predicted") == F.col("label")), F.count("*")).first()
    log.info("score_feed_with_learned_model: right for %d of %d labelled posts; model in %s", right, judged, path)
    return scored


# ----------------------------------------------------------------- lexicon coverage

def lexicon_coverage_gaps(spark: SparkSession, tables_dir: str, least_share: float = 0.001, deviations: float = 3.0) -> DataFrame:
    """English feed words that lean to positive or negative labels but are missing from the lexicon.

    ``lean`` is the logarithm of the odds that a positive post uses the word over
    the odds that a negative one does, half a post added to each count (Haldane,
    1956).  A word is listed if the feed uses it in at least ``least_share`` of its
    posts and its lean is more than ``deviations`` standard errors away from 0.
    """
    p = F.col("post")
    posts = feed_posts(tables.feed_lines(spark, tables_dir), fields=["id_str", "lang", "text", "extended_tweet.full_text"])
    texts = posts.where(language_ok(p["lang"]) & p["id_str"].isNotNull()).select(
        p["id_str"].alias("id_str"), post_text(p).alias("text"), "line_id")
    feed = materialize(texts.groupBy("id_str").agg(F.min_by("text", "line_id").alias("text")), f"{new_run_dir(spark, 'coverage')}/posts")
    used = (feed.select(F.explode(F.array_distinct(tokens("text"))).alias("word")).groupBy("word")
            .agg(F.count("*").alias("n_feed_posts")).where(F.col("n_feed_posts") >= least_share * feed.count()))
    labelled = clean_labels(tables.labelled_posts(spark, tables_dir), ("positive", "negative"))
    positive, negative = labelled.agg(F.count_if(F.col("label") == "positive"), F.count_if(F.col("label") == "negative")).first()
    counted = (labelled.select("label", F.explode(F.array_distinct(tokens("text"))).alias("word")).groupBy("word")
               .agg(F.count_if(F.col("label") == "positive").alias("n_positive"), F.count_if(F.col("label") == "negative").alias("n_negative")))
    cells = [F.col("n_positive") + 0.5, positive - F.col("n_positive") + 0.5, F.col("n_negative") + 0.5, negative - F.col("n_negative") + 0.5]
    lean = F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])
    variance = sum((1 / c for c in cells[1:]), 1 / cells[0])
    return (used.join(counted, "word").join(tables.lexicon(spark, tables_dir).select("word"), "word", "left_anti")
            .select("word", "n_feed_posts", "n_positive", "n_negative", lean.alias("lean"), variance.alias("variance"))
            .where(F.col("lean") * F.col("lean") > deviations**2 * F.col("variance")).drop("variance"))
