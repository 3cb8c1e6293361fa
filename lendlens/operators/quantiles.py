"""Exact quantiles by linear interpolation, computed from frequency tables.

Rows are first reduced to one row per group and distinct value with its
count (a partially aggregated shuffle), and cumulative counts then run over
those distinct values only.  The work per group is bounded by the number of
distinct values, not by the number of rows: a page count or a loan length in
days has a few thousand distinct values whatever the number of loans.

Quantile p of n sorted values x0..x(n-1) sits at position h = (n-1)p and is
x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequencies(df: DataFrame, group_cols: Sequence[str], value: str | Column, name: str = "value") -> DataFrame:
    """One row per group and non-null value with its row count ``cnt``."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.where(v.isNotNull())
        .groupBy(*group_cols, v.alias(name))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def with_cumulative(freq: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """Add ``cum_before`` (rows with a smaller value), ``cum_through`` and group size ``n``."""
    order = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    return (
        freq.withColumn("cum_through", F.sum("cnt").over(order))
        .withColumn("cum_before", F.col("cum_through") - F.col("cnt"))
        .withColumn("n", F.sum("cnt").over(whole))
    )


def exact_quantiles(
    freq: DataFrame,
    group_cols: Sequence[str],
    probs: dict[str, float],
    value: str = "value",
) -> DataFrame:
    """Interpolated quantiles per group from a frequency table.

    Returns the group columns, ``n`` and one double column per entry of
    ``probs`` (output name -> probability).
    """
    cum = with_cumulative(freq, group_cols, value)
    aggs = [F.max("n").alias("n")]
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(float(p))
        lo_idx = F.floor(h)
        hi_idx = F.least(lo_idx + 1, F.col("n") - 1)
        hit_lo = (F.col("cum_before") <= lo_idx) & (lo_idx < F.col("cum_through"))
        hit_hi = (F.col("cum_before") <= hi_idx) & (hi_idx < F.col("cum_through"))
        aggs += [
            F.max(F.when(hit_lo, F.col(value))).alias(f"_{name}_lo"),
            F.max(F.when(hit_hi, F.col(value))).alias(f"_{name}_hi"),
        ]
    out = cum.groupBy(*group_cols).agg(*aggs)
    cols = [*group_cols, "n"]
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return out.select(*cols)


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group with a mergeable sketch.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most n / ``accuracy``; the default keeps it within 0.01% of
    each group.  The sketch aggregates partially on every task, so a group
    holding a third of all rows costs no more than any other.
    """
    names = list(probs)
    arr = F.percentile_approx(value, [float(probs[n]) for n in names], accuracy).alias("_q")
    out = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), arr)
    return out.select(*group_cols, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
