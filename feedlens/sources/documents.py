"""Post files: one JSON document per file, possibly pretty-printed over many lines.

Backfills often arrive as folders of exported posts rather than as a feed.
Each file is read whole, so a document spanning many lines stays one row.  A
file's name gives its post's line.

Such folders hold very many small files.  Tasks list them and read them, many in
each task: the driver never holds the list, and a file costs little more than
opening it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text that a reading task hands on at once.
_BATCH_BYTES = 16 << 20


def read_post_files(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """``path`` and ``value`` per file in folder ``path`` and below (``multiline``), or ``value`` per line plus any path keys.

    Hidden and empty files are left out.  Path patterns, single files and stores that
    only Spark can open go through Spark's own reader, which lists files in the driver.
    """
    if not multiline:
        return spark.read.text(path)
    if _is_folder(path):
        return _read_whole(spark, path)
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")


def read_post_documents_by_line(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, value)`` for files named ``<line_id>.json`` in the folders below ``path``."""
    name = F.regexp_extract("path", r"/(-?[0-9]+)\.json$", 1)
    return read_post_files(spark, path, multiline=True).select(name.cast("bigint").alias("line_id"), "value")


def _is_folder(path: str) -> bool:
    try:
        store, root = fs.FileSystem.from_uri(path)
        return store.get_file_info(root).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _read_whole(spark: SparkSession, folder: str) -> DataFrame:
    batch_bytes = _BATCH_BYTES

    # Defined here so that they travel to the Python workers by value.
    def shown(name: str) -> bool:
        return not any(part.startswith(("_", ".")) for part in name.split("/"))

    def list_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for _ in batches:
            found = store.get_file_info(fs.FileSelector(root))
            yield pa.record_batch({"path": pa.array([x.path for x in found if shown(x.base_name)], pa.string())})

    def list_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for top in store.get_file_info(batch["path"].to_pylist()):
                inside = top.type == fs.FileType.Directory
                found = store.get_file_info(fs.FileSelector(top.path, recursive=True)) if inside else [top]
                files = [x.path for x in found if x.is_file and x.size != 0 and shown(x.path[len(top.path) + 1:])]
                yield pa.record_batch({"path": pa.array(files, pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            paths, values, size = [], [], 0
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path) as file:
                    values.append(file.read())
                paths.append(path)
                size += len(values[-1])
                if size >= batch_bytes:
                    yield pa.record_batch({"path": pa.array(paths, pa.string()), "value": pa.array(values, pa.binary())})
                    paths, values, size = [], [], 0
            yield pa.record_batch({"path": pa.array(paths, pa.string()), "value": pa.array(values, pa.binary())})

    # A given number, since the lists are too short for Spark to deal them by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tops = spark.range(1, numPartitions=1).mapInArrow(list_top, "path string").repartition(tasks, "path")
    files = tops.mapInArrow(list_below, "path string").repartition(tasks, "path")
    return files.mapInArrow(read, "path string, value binary").select("path", F.col("value").cast("string").alias("value"))
