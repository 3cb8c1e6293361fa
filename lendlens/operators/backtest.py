"""How well the book-pages model would have predicted each month, fitted on what was known by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.operators.joins import broadcast_if_small
from lendlens.operators.logit import fit_logit_1d, sigmoid
from lendlens.workspace import new_run_dir


def late_model_backtest(facts: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Per month of checkout: the model fitted on earlier loans, tested on the month's.

    A loan's outcome is known once it is out longer than the limit, so a month's
    training rows were checked out more than that many days before its first
    day.  The loans are scanned once, into counts per day and page count; all
    months are fitted together on those counts.

    ``auc`` is the share of pairs of a late and another loan in which the late
    one scores higher, ties counting half.  ``mean_score`` and ``auc`` are null
    where the fit has no finite maximum.
    """
    limit = (cfg or StudyConfig()).late_after_days
    counts = facts.where(F.col("book_pages").isNotNull()).groupBy(F.col("date_checkout").alias("day"), F.col("book_pages").cast("double").alias("x"))
    counts = counts.agg(F.count("*").alias("n"), F.count_if("late_return").alias("k"))
    path = new_run_dir(facts.sparkSession, "daily-page-counts")
    counts.write.parquet(path)
    counts = facts.sparkSession.read.parquet(path)

    month = F.trunc("day", "month").alias("month")
    test = counts.groupBy(month, "x").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    # Counts train every later month of the year whose first day is more than the limit away.
    known, last = F.trunc(F.add_months(F.date_add("day", limit), 1), "month"), F.make_date(F.year("day"), F.lit(12), F.lit(1))
    train = counts.where(known <= last).withColumn("month", F.explode(F.sequence(known, last, F.expr("interval 1 month"))))
    train = train.groupBy("month", "x").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    fits = fit_logit_1d(train, ["month"]).select("month", "intercept", "slope", F.col("rows_used").alias("train_rows"))

    scored = test.join(broadcast_if_small(fits), "month", "left").withColumn("score", sigmoid(F.col("intercept") + F.col("slope") * F.col("x")))
    scored = scored.groupBy("month", "train_rows", "score").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    below = F.coalesce(F.sum(F.col("n") - F.col("k")).over(Window.partitionBy("month").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = F.col("k") * (below + (F.col("n") - F.col("k")) / 2)
    n, k = F.sum("n"), F.sum("k")
    return scored.withColumn("ahead", ahead).groupBy("month").agg(
        F.coalesce(F.max("train_rows"), F.lit(0)).alias("train_rows"),
        n.alias("test_rows"),
        (k / n).alias("proportion_late"),
        (F.sum(F.col("n") * F.col("score")) / n).alias("mean_score"),
        F.when(F.max("score").isNotNull() & (k > 0) & (k < n), F.sum("ahead") / k / (n - k)).alias("auc"),
    ).select(F.month("month").alias("checkout_month"), "train_rows", "test_rows", "proportion_late", "mean_score", "auc")
