"""Writers: the scored table, the topic folder and exports.

The scored table is an ordinary Parquet catalog table.  Two append modes
mirror the two scoring jobs: one creates a missing table from the output
schema, the other refuses to run without it.  Rewrites of the whole table
(deduplication, purges, merges) write a new version beside the old one and
then repoint the table, so readers never see a half-written table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.dates import utc_day
from feedlens.operators.records import to_epoch_seconds
from feedlens.schemas import SCORED_SCHEMA

_TAKEN = "feedlens.taken-batches."


# View property that holds the last batch of each stream in the rows shown.
_SHOWN = "feedlens.shown_batches"


class TableMissingError(RuntimeError):
    """The target table of an append-only job does not exist."""


def create_table(spark: SparkSession, name: str, location: str, schema: T.StructType = SCORED_SCHEMA,
                 buckets: int | None = None, bucket_col: str = "id_str") -> None:
    """Create an empty Parquet table at ``location`` unless ``name`` exists.

    With ``buckets`` the table is bucketed and sorted by ``bucket_col``: the
    merges, purges and deduplication by post identity then read it already
    clustered and shuffle only their (smaller) other side.
    """
    if spark.catalog.tableExists(name):
        return
    if buckets:
        empty = spark.createDataFrame([], schema)
        (empty.write.bucketBy(buckets, bucket_col).sortBy(bucket_col)
         .option("path", location).saveAsTable(name))
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def table_buckets(spark: SparkSession, name: str) -> tuple[int, list[str]] | None:
    """``(number of buckets, bucket columns)`` of a catalog table, or None."""
    info = {r["col_name"]: r["data_type"] for r in
            spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
                F.col("col_name").isin("Num Buckets", "Bucket Columns")).collect()}
    if "Num Buckets" not in info:
        return None
    cols = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",") if c.strip()]
    return int(info["Num Buckets"]), cols


def _in_table_order(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    cols = [f.name for f in spark.table(name).schema.fields]
    return df.select(*cols)


def append_or_create(df: DataFrame, name: str, location: str, buckets: int | None = None) -> None:
    """Append ``df`` to table ``name``, creating it at ``location`` if missing."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        create_table(spark, name, location, df.schema, buckets)
    _in_table_order(spark, df, name).write.insertInto(name)


def append_existing(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table; never create one."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        raise TableMissingError(f"table {name} does not exist; this job never creates it")
    _in_table_order(spark, df, name).write.insertInto(name)


def batch_appender(spark: SparkSession, name: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch to table ``name`` once.

    A batch is written to a folder of its own below the table's, named for the
    stream and the batch, so a batch that is repeated after a failure takes the
    place of its first attempt.  Rows written in any other way stay as they are.
    If the table was rewritten in between (:func:`replace_table`), it holds the
    first attempt already and the repeated batch is left out.  For rewrites while
    the stream runs, use :mod:`feedlens.sources.live_tables`.
    The table is set to read the folders below its own; that rules out bucketed
    and partitioned tables.
    """
    if any(c.isBucket or c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"table {name} is bucketed or partitioned; streams append to plain tables only")
    spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")

    def append(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps the stream's id, which outlasts restarts, in its checkpoint.
        stream = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        location = table_location(spark, name)
        if batch_id <= _taken_batches(spark, name, location).get(stream, -1):
            return
        folder = f"{location}/stream-{stream}/{batch_id}"
        _in_table_order(spark, batch, name).write.mode("overwrite").parquet(folder)
        spark.catalog.refreshTable(name)

    return append


def _taken_batches(spark: SparkSession, name: str, location: str) -> dict[str, int]:
    """The last batch of each stream that the rewrite at ``location`` took in."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return json.loads(properties.get(_TAKEN + location.rsplit("/", 1)[-1], "{}"))


def _streamed_batches(spark: SparkSession, name: str) -> dict[str, int]:
    """The last batch of each stream that table ``name`` holds."""
    last = _taken_batches(spark, name, table_location(spark, name))
    for stream, batch in re.findall(r"/stream-([^/]+)/(\d+)/", "\n".join(spark.table(name).inputFiles())):
        last[stream] = max(last.get(stream, -1), int(batch))
    return last


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds a catalog table's files."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return described[-1]["data_type"].rstrip("/")


def replace_table(spark: SparkSession, name: str, df: DataFrame, versions_dir: str) -> str:
    """Replace the contents of table ``name`` with ``df``.

    The new contents are written completely to a fresh version folder and
    only then does the table point at it - one metadata change - so a failed
    write leaves the table as it was.  ``df`` may read from the table itself.
    A bucketed table keeps its bucketing.  Returns the new location.
    """
    version = f"v{uuid.uuid4().hex[:12]}"
    location = f"{versions_dir.rstrip('/')}/{version}"
    rows = _in_table_order(spark, df, name)
    if taken := _streamed_batches(spark, name):
        # Set before the switch and read only at the new location, so both change at once.
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_TAKEN}{version}' = '{json.dumps(taken)}')")
    spec = table_buckets(spark, name)
    if spec:
        staging = f"{name}_{version}"
        (rows.write.bucketBy(spec[0], *spec[1]).sortBy(*spec[1])
         .option("path", location).saveAsTable(staging))
        spark.sql(f"DROP TABLE {staging}")
    else:
        rows.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return location


def show_version(spark: SparkSession, view: str, df: DataFrame, versions_dir: str, batches: dict[str, int] | None = None) -> None:
    """Let ``view`` show ``df``: written completely first, then switched to in one catalog change.

    ``batches`` names the last batch of each stream that ``df`` includes, for :func:`shown_batches`.
    """
    location = f"{versions_dir.rstrip('/')}/v{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_SHOWN}' = '{json.dumps(batches or {})}') "
              f"AS SELECT * FROM parquet.`{location}`")


def shown_batches(spark: SparkSession, view: str) -> dict[str, int]:
    """The last batch of each stream that a view of :func:`show_version` includes."""
    found = spark.sql(f"SHOW TBLPROPERTIES {view}").where(F.col("key") == _SHOWN).collect()
    return json.loads(found[0]["value"]) if found else {}


def write_text(df: DataFrame, path: str, value_col: str = "value", mode: str = "append") -> None:
    """Publish ``value`` as text files, one message per line."""
    df.select(F.col(value_col).alias("value")).write.mode(mode).text(path)


def publish_raw(df: DataFrame, path: str, value_col: str = "value", max_per_file: int | None = None) -> None:
    """Publish payloads unchanged to a topic folder, one file a task, or files of at
    most ``max_per_file`` messages for a reader that needs small ones."""
    writer = df.select(F.col(value_col).alias("value")).write.mode("append")
    if max_per_file:
        writer = writer.option("maxRecordsPerFile", max_per_file)
    writer.text(path)


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested records become ``parent_child`` columns, in table order.

    A null record gives nulls in all its columns.
    """
    cols: list[Column] = []

    def walk(c: Column, dtype: T.DataType, name: str) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(c[f.name], f.dataType, f"{name}{sep}{f.name}")
        else:
            cols.append(c.alias(name))

    for field in df.schema.fields:
        walk(F.col(f"`{field.name}`"), field.dataType, field.name)
    return df.select(*cols)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` flattened as CSV with a header; values are kept verbatim.

    Quotes are doubled, fields with separators or newlines are quoted, a null
    is an empty field and an empty text is ``""``, so a reader with the same
    options and ``multiLine`` gets the same rows back.
    """
    flatten(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` with its flat schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def epoch_export(scored: DataFrame) -> DataFrame:
    """Scored rows with both timestamps as whole epoch seconds."""
    return scored.select(
        "id_str", "id",
        to_epoch_seconds(F.col("created_at")).alias("created_at_epoch"),
        to_epoch_seconds(F.col("user")["created_at"]).alias("user_created_at_epoch"),
        F.col("sentiment")["score"].alias("sentiment_score"),
        F.col("sentiment")["magnitude"].alias("sentiment_magnitude"),
    )


def archive_by_day(scored: DataFrame, path: str, time_col: str = "created_at") -> None:
    """Rewrite rows as a folder partitioned by the UTC day of ``time_col``.

    The archive is replaced as a whole.  Rows are clustered by day first so
    each task writes few day folders; the rebalance hint lets adaptive
    execution split a day that holds a large share of the rows.
    """
    with_day = scored.withColumn("day", utc_day(F.col(time_col)))
    (with_day.hint("rebalance", "day")
     .write.mode("overwrite").partitionBy("day").parquet(path))


def read_archive(spark: SparkSession, path: str, schema: T.StructType = SCORED_SCHEMA) -> DataFrame:
    """Read a day-partitioned archive back, ``day`` from the folder names."""
    full = T.StructType(list(schema.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(full).parquet(path)
