"""Connected components of a table of links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens import workspace


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared folder, which cuts its lineage and survives lost executors."""
    path = workspace.new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the columns ``a`` and ``b``, numbers or texts; direction, repeats and
    links of an id with itself don't matter, and a link with a null end is
    none.  Returns ``id`` and ``component`` for each id that has a link.

    Each pass hangs every id's larger neighbours, then its smaller ones, onto
    the smallest id next to it.  Links stay in written tables between passes;
    only their number and a checksum reach the driver.  A very popular id is
    pre-aggregated before the shuffle, and its joins are split by adaptive
    execution.
    """
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    down = down.where("u > v and a is not null and b is not null").distinct()
    down, before = written(down, "links"), None
    while True:
        # Larger neighbours of each id go to the smallest id around it.
        both = down.union(down.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = down.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u")
        up = larger.select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()
        up = written(up, "links")
        # Smaller neighbours, and the id itself, go to the smallest of them.
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        smaller = up.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = smaller.where("u > v").union(least.select("u", F.col("m").alias("v"))).distinct()
        down = written(down, "links")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return down.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        down.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
