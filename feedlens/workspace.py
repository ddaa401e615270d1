"""Where jobs keep the files they write for themselves.

Jobs that materialise intermediate tables, keep streaming checkpoints or
write a table of their own place them under the shared folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session;
only when it is unset does the library fall back to the SparkContext's
checkpoint folder and then to the SQL warehouse, which is shared storage
by definition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job-owned files."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run of one job; nothing is created yet."""
    return f"{work_root(spark)}/feedlens/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back.

    This cuts the lineage of iterative jobs and leaves a durable copy on
    shared storage, so a lost executor never forces a recompute from the
    first iteration.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
