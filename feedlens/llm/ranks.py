"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.workspace import materialize


def ranked(rows: DataFrame, within: str | None, order: list[str], folder: str) -> DataFrame:
    """Add ``rank``, from 0 in ``order`` among the rows with the same ``within`` (nulls first), however many those are.

    Rows are sorted across tasks; each task's rows then follow those that earlier
    tasks counted.
    """
    keys = ([within] if within else []) + order
    rows = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    rows = materialize(rows, folder).withColumn("_task", F.shiftright("_at", 33))
    group = F.col(within) if within else F.lit(0)
    counted = rows.groupBy("_task", group.alias("_group")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(F.col("_task").alias("_of"), "_group", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (rows.join(starts, (F.col("_task") == F.col("_of")) & group.eqNullSafe(F.col("_group")))
            .withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_task", "_of", "_group", "_first", "_before"))
