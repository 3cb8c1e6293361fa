"""Whether earlier returns of borrower and book help to predict a late one."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.components import written
from lendlens.operators.history import HISTORY, with_history
from lendlens.operators.logit import sigmoid

MODELS = {"pages": ("book_pages",), "pages_history": ("book_pages", *HISTORY)}


def fit_logit(counts: DataFrame, predictors: Sequence[str], max_steps: int = 30, tol: float = 1e-8) -> Column | None:
    """Log-odds of a late return by unpenalized maximum likelihood, or None without a finite maximum.

    ``counts`` has loans (``n``) and late ones (``k``) per combination of
    ``predictors``.  Each of Newton's steps is one aggregation of it; only sums
    per pair of predictors reach the driver.  Without a finite maximum the
    log-odds of some rows keep moving by about 1 a step, so the steps never
    become small.
    """
    ends = [f(x) for x in predictors for f in (F.min, F.max)]
    n, k, *ends = counts.agg(F.sum("n"), F.sum("k"), *ends).first()
    if not n or not 0 < k < n:
        return None
    ranges = [(x, low, high) for x, low, high in zip(predictors, ends[::2], ends[1::2]) if low < high]
    terms = [F.lit(1.0), *[(F.col(x) - low) / (high - low) for x, low, high in ranges]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]

    def products(weight: Column) -> list[Column]:
        return [F.sum(weight * terms[i] * terms[j]) for i, j in pairs]

    def matrix(values: Sequence[float]) -> np.ndarray:
        out = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, values):
            out[i, j] = out[j, i] = value
        return out

    def log_odds(weights: np.ndarray) -> Column:
        return sum((float(w) * term for w, term in zip(weights[1:], terms[1:])), F.lit(float(weights[0])))

    # Directions in which the predictors vary, scaled alike: those that depend on others drop out.
    size, axes = np.linalg.eigh(matrix(counts.agg(*products(F.col("n"))).first()) / n)
    axes = axes[:, size > 1e-12] / np.sqrt(size[size > 1e-12])
    at, step, best = np.zeros(axes.shape[1]), np.zeros(axes.shape[1]), -np.inf
    for _ in range(max_steps):
        odds = log_odds(axes @ (at + step))
        p = sigmoid(odds)
        rest = F.col("k") - F.col("n") * p
        sums = counts.agg(-F.sum(log_loss(odds)), *[F.sum(rest * t) for t in terms], *products(F.col("n") * p * (1 - p))).first()
        if sums[0] < best - 1e-9 * abs(best):
            step = step / 2
            continue
        at, best = at + step, sums[0]
        slope, bend = axes.T @ np.array(sums[1 : len(terms) + 1]), axes.T @ matrix(sums[len(terms) + 1 :]) @ axes
        step = np.linalg.lstsq(bend, slope, rcond=None)[0]
        if np.abs(step).max() < tol:
            return log_odds(axes @ (at + step))
    return None


def log_loss(odds: Column) -> Column:
    """Minus the logarithm of the probability given to ``n`` outcomes, ``k`` of them late, summed."""
    return F.col("n") * (F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))) - F.col("k") * odds


def share_ahead(scored: DataFrame) -> float | None:
    """The share of pairs of a late and another loan in which the late one has the higher ``score``, ties counting half.

    Scores are sorted over many tasks.  The other loans below a score are those
    below it in its own task and all in the tasks before.
    """
    scores = scored.groupBy("score").agg(F.sum("k").cast("double").alias("late"), F.sum(F.col("n") - F.col("k")).cast("double").alias("other"))
    scores = written(scores.orderBy("score").withColumn("task", F.shiftright(F.monotonically_increasing_id(), 33)), "scores")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    tasks = scores.groupBy("task").agg(F.sum("other").alias("all"))
    tasks = tasks.select("task", F.coalesce(F.sum("all").over(before.orderBy("task")), F.lit(0.0)).alias("earlier"))
    below = F.coalesce(F.sum("other").over(before.partitionBy("task").orderBy("score")), F.lit(0.0))
    # One row per task of the sort.
    ahead = scores.withColumn("below", below).join(F.broadcast(tasks), "task")
    ahead, late, other = ahead.agg(F.sum(F.expr("late * (earlier + below + other / 2)")), F.sum("late"), F.sum("other")).first()
    return ahead / late / other if late and other else None


def late_model_with_history(split: DataFrame) -> DataFrame:
    """The page count alone, and with the earlier returns of borrower and book, as predictors of a late return.

    ``split`` has the loan facts with ``is_test``.  Both models are fitted on
    the other rows and compared on the test rows, always one row per model.
    Loans without a page count are left out, but known as history.
    """
    rows = with_history(split, "is_test", "book_pages", "late_return").where(F.col("book_pages").isNotNull())
    keys = ["is_test", *MODELS["pages_history"]]
    counts = written(rows.groupBy(*keys).agg(F.count("*").alias("n"), F.count_if("late_return").alias("k")), "history-counts")
    sizes = dict(counts.groupBy("is_test").agg(F.sum("n")).collect())
    results = []
    for model, predictors in MODELS.items():
        own = counts.groupBy("is_test", *predictors).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        odds, test = fit_logit(written(own.where("not is_test"), "training-counts"), predictors), own.where("is_test")
        area = loss = None
        if odds is not None and sizes.get(True):
            area = share_ahead(test.withColumn("score", sigmoid(odds)))
            loss = test.agg(F.sum(log_loss(odds))).first()[0] / sizes[True]
        results.append((model, sizes.get(False, 0), sizes.get(True, 0), area, loss))
    return split.sparkSession.createDataFrame(results, "model string, train_rows bigint, test_rows bigint, auc double, log_loss double")
