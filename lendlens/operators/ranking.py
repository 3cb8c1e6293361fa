"""Places of rows in one order over a whole table, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.workspace import new_run_dir


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1, as ``name``; ``order`` should leave no ties.

    The rows are sorted over many tasks and written.  A row's place is its place
    within its task's rows plus the number of rows in the tasks before.
    """
    path = new_run_dir(df.sparkSession, "numbered")
    # The id holds the task's number above its lower 33 bits and the row's below.
    df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_id", 33))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    tasks = tasks.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id") - F.shiftleft("_task", 33) + 1
    return rows.join(F.broadcast(tasks), "_task").select(*df.columns, place.alias(name))
