"""Numbering the rows of a sorted table over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import written

_BITS = 33  # a row's place in its task, in the ids that Spark gives


def numbered(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """``df`` with each row's place, from 0, in the order given, as the column ``name``.

    Rows are dealt to tasks by ranges of the order and counted there; only the number of
    rows of each task is added up in one place. Equal rows may lie in several tasks, so no
    frequent value fills one. The result is read from a written table. ``df`` is computed
    twice, as for every sort, so it should be cheap to compute or written.
    """
    rows = df.withColumn("_tie", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    rows = written(rows.withColumn("_id", F.monotonically_increasing_id()), "numbered-rows")
    task = F.shiftright("_id", _BITS).alias("_task")
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy(task).agg(F.count("*").alias("_rows")).select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    place = F.col("_first") + F.col("_id").bitwiseAND((1 << _BITS) - 1)
    return rows.withColumn("_task", task).join(F.broadcast(tasks), "_task").select(*df.columns, place.alias(name))  # a row per task
