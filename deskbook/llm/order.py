"""Put rows in order across tasks, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskbook.session import written

TASK_BITS = 33  # of monotonically_increasing_id: above them stands the task, below the row in it


def ordered(rows: DataFrame, *order: str) -> DataFrame:
    """A written table of the rows with a column ``row`` that rises in the given order, nulls first.

    Rows are dealt out by ranges of the order, so a group that holds a third of them spreads over
    many tasks. Numbers are unique and have gaps between tasks.
    """
    dealt = rows.drop("row").repartitionByRange(*order).sortWithinPartitions(*order)
    return written(dealt.withColumn("row", F.monotonically_increasing_id()), "ordered")


def placed(rows: DataFrame, group: str) -> DataFrame:
    """Ordered rows with their ``place`` in their group, from 0, and the group's ``size``.

    ``group`` is the first column of the order and is never null. Only one count for each group and
    task is brought together.
    """
    task = F.shiftright("row", TASK_BITS).alias("_task")
    runs = rows.groupBy(group, task).agg(F.min("row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_task")) - F.col("_rows")
    runs = runs.select(group, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    return rows.drop("place", "size").withColumn("_task", task).join(runs, [group, "_task"]) \
        .withColumn("place", F.col("row") + F.col("_shift")).drop("_task", "_shift")
