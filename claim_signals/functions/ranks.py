"""Row numbers in groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claim_signals.sources.tables import stored


def numbered(rows: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their place, from 1, in the ``order`` of their group; the order must leave no ties.

    Rows are sorted over as many tasks as they need, and a row's place is its
    place within its task plus the rows of the group in the tasks before.
    """
    sorted_ = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    placed = stored(sorted_.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_at", 33)
    tasks = placed.groupBy(group, task.alias("_task")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_task")) - F.col("_rows")  # one row per task
    tasks = tasks.select(F.col(group).alias("_group"), "_task", "_first", before.alias("_before"))
    place = (F.col("_at") - F.col("_first") + F.col("_before") + 1).cast("int")
    return placed.join(tasks, F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task"))).select(*rows.columns, place.alias(name))
