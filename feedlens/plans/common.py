"""Shared setup for the runnable jobs and reports: configuration tables
(keywords, lexicon) loaded once with their size checked, and job-owned
table names."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Observation, SparkSession

from feedlens.operators.keywords import KeywordSet
from feedlens.operators.scoring import Lexicon
from feedlens.sources import tables
from feedlens.workspace import new_run_dir

log = logging.getLogger("feedlens")


def load_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return Lexicon.from_table(tables.lexicon(spark, tables_dir))


def load_keywords(spark: SparkSession, tables_dir: str) -> KeywordSet:
    return KeywordSet.from_terms(tables.tracked_terms(spark, tables_dir))


def job_table(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh (table name, location) pair for one run of a job."""
    run = new_run_dir(spark, label)
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    return name, f"{run}/table"


def report_metrics(observation: Observation, label: str) -> dict:
    """Log the counters an observed job recorded (empty if none ran)."""
    try:
        metrics = dict(observation.get)
    except Exception:
        metrics = {}
    log.info("%s: %s", label, metrics)
    return metrics

