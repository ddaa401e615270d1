"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps;
``run`` writes each result to the shared work folder before the next stage
reads it, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.benchmark_leaks import drop_leaking
from feedlens.llm.mixture import mix_sources
from feedlens.llm.near_copies import drop_near_copies
from feedlens.llm.quality import fit_grades, grades_from_labels, select_good
from feedlens.llm.repeated_lines import remove_repeated_blocks
from feedlens.sources.tables import table_path
from feedlens.workspace import materialize, new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rated ones show to be toxic or poor."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return select_good(docs, fit_grades(docs, grades_from_labels(labels)))


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out blocks of lines that an earlier document has."""
    cleaned = remove_repeated_blocks(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, shingle=3, distance=2)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaking(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_lines),
    ("near-copy dedup", one_of_each),
    ("benchmark decontamination", remove_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{step}")
    return docs
