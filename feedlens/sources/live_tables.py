"""Tables that streams append to while other jobs rewrite them.

A live table is a catalog view over plain Parquet folders: one *version*, which
a rewrite produced as a whole, and the *arrivals* since then, one folder for each
appended batch.  The view states which version counts and up to which batch of
each writer the version already holds.  Replacing the view is one change to the
catalog, so readers see the old contents or the new ones, never a mixture, and:

* a batch that arrives during a rewrite stays visible after it;
* a batch repeated after a failure is written over its first attempt, or stays
  hidden if a rewrite has taken it in meanwhile;
* a rewrite that fails changes nothing.

Writers need no lock.  One rewrite runs at a time.  Folders that the view no
longer reads are left to the storage's expiry rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STATE = "feedlens.state"
# Always there, so that the folder of arrivals can be read before the first one.
_NOBODY = "nobody"


def create(spark: SparkSession, name: str, folder: str, rows: DataFrame, partition_by: str | None = None) -> None:
    """Create live table ``name`` in ``folder`` with ``rows`` as its first contents.

    Versions are stored by ``partition_by``, a column of ``rows``.
    """
    state = {"folder": folder.rstrip("/"), "versions": [], "taken": {}, "partition_by": partition_by}
    rows.limit(0).coalesce(1).write.mode("overwrite").parquet(_arrival(state, _NOBODY, 0))
    _finish(spark, state, _NOBODY, 0)
    _publish(spark, name, _new_version(state, rows, {}), rows.schema)


def is_live(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and _STATE in _properties(spark, name)


def append(rows: DataFrame, name: str, writer: str | None = None, batch: int = 0) -> None:
    """Append ``rows`` as batch number ``batch`` of ``writer``.

    The same batch again takes the place of the first; a writer's numbers ascend.
    Without a ``writer`` the rows are a batch of their own.
    """
    spark = rows.sparkSession
    state = _state(spark, name)
    writer = writer or uuid.uuid4().hex
    if batch <= state["taken"].get(writer, -1):
        return
    rows.select(*spark.table(name).columns).write.mode("overwrite").parquet(_arrival(state, writer, batch))
    _finish(spark, state, writer, batch)


def stream_appender(spark: SparkSession, name: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch to live table ``name`` once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps the stream's id, which outlasts restarts, in its checkpoint.
        append(batch, name, spark.read.json(f"{checkpoint}/metadata").first()["id"], batch_id)

    return run


def rewrite(spark: SparkSession, name: str, change: Callable[[DataFrame, str], DataFrame]) -> str:
    """Replace the contents of ``name`` with what ``change`` makes of them; returns the new version's folder.

    ``change`` gets the present rows and the folder of the new version, where it
    may write tables beside the contents (:func:`beside` reads them); they count
    only if the rewrite succeeds.
    """
    state = _state(spark, name)
    # One number for each writer.
    finished = (spark.read.schema("writer string, batch long").json(f"{state['folder']}/finished/*")
                .groupBy("writer").agg(F.max("batch").alias("batch")).collect())
    taken = state["taken"] | {r.writer: r.batch for r in finished}
    schema = spark.table(name).schema
    present = spark.sql(_contents(state, schema, upto=taken))
    changed = _new_version(state, lambda folder: change(present, folder).select(*schema.names), taken)
    _publish(spark, name, changed, schema)
    return f"{changed['folder']}/{changed['versions'][-1]}"


def beside(spark: SparkSession, name: str, table: str) -> DataFrame | None:
    """All rows that rewrites of ``name`` have written to ``<version folder>/<table>``; None before the first."""
    state = _state(spark, name)
    folders = [f"{state['folder']}/{v}/{table}" for v in state["versions"][1:]]
    return spark.read.parquet(*folders) if folders else None


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _state(spark: SparkSession, name: str) -> dict:
    return json.loads(_properties(spark, name)[_STATE])


def _arrival(state: dict, writer: str, batch: int) -> str:
    # The letter keeps Spark from reading a writer's name as a number.
    return f"{state['folder']}/arrivals/writer=w{writer}/batch={batch}"


def _finish(spark: SparkSession, state: dict, writer: str, batch: int) -> None:
    """Note that a batch is complete; a rewrite takes in no other."""
    note = spark.createDataFrame([(writer, batch)], "writer string, batch long")
    note.coalesce(1).write.mode("overwrite").json(f"{state['folder']}/finished/{writer}-{batch}")


def _new_version(state: dict, rows, taken: dict[str, int]) -> dict:
    version = f"version-{len(state['versions']):06d}-{uuid.uuid4().hex[:8]}"
    folder = f"{state['folder']}/{version}"
    rows = rows(folder) if callable(rows) else rows
    by = state["partition_by"]
    # The hint gathers each partition in few tasks and lets Spark split one that holds much of the table.
    writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
    writer.mode("errorifexists").parquet(f"{folder}/rows")
    return state | {"versions": [*state["versions"], version], "taken": taken}


def _contents(state: dict, schema, upto: dict[str, int] | None = None) -> str:
    """SQL for the present version and the arrivals it doesn't hold; with ``upto``, only those up to these batches."""
    def within(batches: dict[str, int]) -> str:
        return " OR ".join(["false", *(f"(writer = 'w{w}' AND batch <= {b})" for w, b in batches.items())])

    # A partition column gets its type from folder names, which tell none if all are null.
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" if f.name == state["partition_by"]
                        else f"`{f.name}`" for f in schema.fields)
    return (f"SELECT {columns} FROM parquet.`{state['folder']}/{state['versions'][-1]}/rows` UNION ALL "
            f"SELECT {columns} FROM parquet.`{state['folder']}/arrivals` "
            f"WHERE NOT ({within(state['taken'])}) AND ({'true' if upto is None else within(upto)})")


def _publish(spark: SparkSession, name: str, state: dict, schema) -> None:
    kept = json.dumps(state).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_STATE}' = '{kept}') AS {_contents(state, schema)}")
