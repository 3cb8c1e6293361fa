"""Join helpers: broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.components import written

# Largest row count a side may have to be broadcast on purpose.  Larger sides
# are left to the optimizer, which shuffles them (or broadcasts at run time
# when adaptive execution measures them small enough).
BROADCAST_MAX_ROWS = 100_000
# The same for a table of two narrow columns, a key and a number.
BROADCAST_MAX_KEYS = 1_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, size_of: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The size is checked with a bounded count (``limit(max_rows + 1)``), so a
    large side is never counted in full nor shipped to every executor.
    ``size_of`` names a cheaper frame with at least as many rows as ``df``
    (such as the table it was projected from) to count instead.
    """
    n = (size_of if size_of is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_ids(rows: DataFrame, ids: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` joined to ``ids``, a table of one column, which ``rows`` has too, without moving ``rows``.

    ``keys`` is a cheap frame with at least the ids in ``rows``.  Most ids stand
    in one row of their table, and then the join changes nothing.  So only the
    others, missing or repeated, are found, from distinct ids, and compared with ``rows``.
    """
    (key,) = ids.columns
    counts = ids.groupBy(key).agg(F.count("*").alias("_times"))
    found = keys.select(key).where(F.col(key).isNotNull()).distinct().join(counts, key, "left")
    others = found.select(F.col(key).alias("_other"), F.coalesce("_times", F.lit(0)).alias("_times")).where("_times <> 1")
    others = broadcast_if_small(written(others, "other-ids"), BROADCAST_MAX_KEYS)
    times = F.coalesce("_times", F.lit(1).cast("bigint"))
    matched = rows.where(F.col(key).isNotNull()).join(others, F.col(key) == F.col("_other"), "left").where(times > 0)
    return matched.select(*rows.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), times)).alias("_time")).drop("_time")
