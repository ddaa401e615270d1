"""Streaming sources: the project's tables stored as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import TABLE_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None,
                 file_pattern: str | None = None) -> DataFrame:
    """Files of table ``name`` under ``folder``, read as a stream with the
    table's declared schema.

    The table is ``<name>.parquet``, one file or a folder of part files.
    ``file_pattern`` instead selects files right under ``folder`` (``"*"``: all).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if file_pattern is None:
        # Spark takes a plain path for a folder; a pattern may match a single file as well.
        folder = f"{folder.rstrip('/')}/{name}.{{parquet}}"
    elif file_pattern != "*":
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
