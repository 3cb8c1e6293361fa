"""Logistic models of late return, fitted on aggregated training rows.

Training rows are first reduced to one row per (group, predictor value) with
the row count and the late count.  Every Newton step is then one Spark
aggregate over that table, which is bounded by the number of distinct
predictor values, and many groups (segments) are fitted in the same jobs.
The driver only holds one coefficient pair per group between steps.

A one-predictor logistic model with an intercept has a finite maximum
likelihood estimate exactly when both classes are present and their predictor
ranges overlap (min of one class below max of the other, both ways); without
it the fit is reported as not converged with null coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.workspace import ensure_checkpoint_dir


def sigmoid(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def predictor_counts(
    train: DataFrame, x: str, label: str, group_cols: Sequence[str] = (), times: str = "1"
) -> DataFrame:
    """Rows and late rows per group and non-null predictor value; a row of ``train`` stands for ``times`` rows."""
    return (
        train.where(F.col(x).isNotNull() & F.col(label).isNotNull())
        .groupBy(*group_cols, F.col(x).cast("double").alias("x"))
        .agg(F.expr(f"sum({times})").alias("n"), F.expr(f"sum(if({label}, {times}, 0))").alias("k"))
    )


def _groups_key(row, group_cols):
    return tuple(row[c] for c in group_cols)


def fit_logit_1d(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    max_iter: int = 100,
    tol: float = 1e-10,
) -> DataFrame:
    """Maximum-likelihood intercept and slope per group from ``predictor_counts``.

    Returns the group columns with ``intercept``, ``slope``, ``rows_used`` and
    ``converged``; coefficients are null where no finite maximum exists or
    Newton's method did not reach it.
    """
    spark = counts.sparkSession
    group_cols = list(group_cols)
    # The counts hold one row per group and predictor value, however many
    # training rows there are; writing them once into the shared folder keeps
    # every Newton step from aggregating the training rows again.
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint()
    summary = counts.groupBy(*group_cols).agg(
        F.sum("n").alias("rows_used"),
        F.sum("k").alias("late"),
        F.min(F.when(F.col("k") > 0, F.col("x"))).alias("min_x1"),
        F.max(F.when(F.col("k") > 0, F.col("x"))).alias("max_x1"),
        F.min(F.when(F.col("k") < F.col("n"), F.col("x"))).alias("min_x0"),
        F.max(F.when(F.col("k") < F.col("n"), F.col("x"))).alias("max_x0"),
    ).collect()

    state: dict[tuple, list] = {}
    info: dict[tuple, tuple] = {}
    for r in summary:
        g = _groups_key(r, group_cols)
        n, k = int(r["rows_used"]), int(r["late"])
        finite = (
            0 < k < n
            and r["min_x1"] < r["max_x0"]
            and r["min_x0"] < r["max_x1"]
        )
        info[g] = (n, finite)
        if finite:
            state[g] = [math.log(k / (n - k)), 0.0]

    converged: dict[tuple, bool] = {g: False for g in state}
    active = set(state)
    it = 0
    while active and it < max_iter:
        it += 1
        if group_cols:
            # One coefficient pair per active group: bounded by the number of segments.
            coef_rows = [(*g, state[g][0], state[g][1]) for g in active]
            coef_schema = ", ".join(
                [*(f"`{c}` {counts.schema[c].dataType.simpleString()}" for c in group_cols), "b0 double", "b1 double"]
            )
            coefs = spark.createDataFrame(coef_rows, coef_schema)
            joined = counts.join(F.broadcast(coefs), group_cols)
        else:
            (b0, b1), = [state[g] for g in active]
            joined = counts.withColumns({"b0": F.lit(b0), "b1": F.lit(b1)})
        p = sigmoid(F.col("b0") + F.col("b1") * F.col("x"))
        w = F.col("n") * p * (F.lit(1.0) - p)
        resid = F.col("k") - F.col("n") * p
        steps = joined.groupBy(*group_cols).agg(
            F.sum(resid).alias("g0"),
            F.sum(resid * F.col("x")).alias("g1"),
            F.sum(w).alias("h00"),
            F.sum(w * F.col("x")).alias("h01"),
            F.sum(w * F.col("x") * F.col("x")).alias("h11"),
        ).collect()
        for r in steps:
            g = _groups_key(r, group_cols)
            det = r["h00"] * r["h11"] - r["h01"] * r["h01"]
            if not det or not math.isfinite(det):
                active.discard(g)
                continue
            d0 = (r["h11"] * r["g0"] - r["h01"] * r["g1"]) / det
            d1 = (r["h00"] * r["g1"] - r["h01"] * r["g0"]) / det
            b = state[g]
            b[0] += d0
            b[1] += d1
            if abs(d0) <= tol * (1 + abs(b[0])) and abs(d1) <= tol * (1 + abs(b[1])):
                converged[g] = True
                active.discard(g)
            elif not (math.isfinite(b[0]) and math.isfinite(b[1])):
                active.discard(g)

    rows = []
    for g, (n, finite) in info.items():
        ok = finite and converged.get(g, False)
        b0, b1 = (state[g] if ok else (None, None))
        rows.append((*g, b0, b1, n, ok))
    schema = ", ".join(
        [*(f"`{c}` {counts.schema[c].dataType.simpleString()}" for c in group_cols),
         "intercept double", "slope double", "rows_used bigint", "converged boolean"]
    )
    return spark.createDataFrame(rows, schema)


def level_rates(train: DataFrame, level: str, label: str, times: str = "1") -> DataFrame:
    """Fitted probabilities of a one-factor logistic model: each level's training late share.

    A row of ``train`` stands for ``times`` rows.
    """
    return (
        train.where(F.col(level).isNotNull())
        .groupBy(level)
        .agg(F.expr(f"sum({times})").alias("rows"), F.expr(f"sum(if({label}, {times}, 0))").alias("late_rows"))
        .withColumn("fitted_probability", F.col("late_rows") / F.col("rows"))
    )


def fit_logit_glm(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    flags: Sequence[str],
    max_iter: int = 100,
    tol: float = 1e-10,
) -> DataFrame:
    """One logistic model on several predictors, with MLlib's GLM on aggregated rows.

    Rows are reduced to one per distinct predictor combination, with the late
    share as label and the row count as weight, which gives the same
    estimates as fitting every row.  Each categorical column is coded by
    indicators for every level but its baseline, the first level in ascending
    code-point order; a flag is coded by its ``true`` indicator.  Returns one
    row per term; all coefficients are null when the fit does not converge.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    spark = train.sparkSession
    keys = [*numeric, *categorical, *flags]
    complete = train.where(F.col(label).isNotNull())
    for c in keys:
        complete = complete.where(F.col(c).isNotNull())
    agg = complete.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_w"), F.avg(F.col(label).cast("double")).alias("_rate")
    )
    levels = {
        c: [r[0] for r in complete.select(c).distinct().orderBy(c).collect()] for c in categorical
    }
    terms, exprs = [], []
    for c in numeric:
        terms.append(c)
        exprs.append(F.col(c).cast("double").alias(c))
    for c in categorical:
        for lv in levels[c][1:]:
            name = f"{c}={lv}"
            terms.append(name)
            exprs.append(F.when(F.col(c) == F.lit(lv), 1.0).otherwise(0.0).alias(name))
    for c in flags:
        name = f"{c}=true"
        terms.append(name)
        exprs.append(F.col(c).cast("double").alias(name))
    data = agg.select(*exprs, "_w", "_rate")
    coefs: list[float | None] = [None] * (len(terms) + 1)
    rows_total = agg.agg(F.sum("_w")).collect()[0][0] or 0
    if rows_total > 0:
        assembled = VectorAssembler(inputCols=terms, outputCol="_features").transform(data)
        glm = GeneralizedLinearRegression(
            family="binomial", link="logit", featuresCol="_features", labelCol="_rate",
            weightCol="_w", maxIter=max_iter, tol=tol, regParam=0.0, fitIntercept=True,
        )
        try:
            model = glm.fit(assembled)
            iters = model.summary.numIterations
            values = [model.intercept, *model.coefficients.toArray().tolist()]
            if iters < max_iter and all(math.isfinite(v) for v in values):
                coefs = values
        except (IllegalArgumentException, Py4JJavaError) as failure:
            # Weights that vanish or a singular matrix mean that there is no finite maximum.
            if isinstance(failure, Py4JJavaError) and "SingularMatrixException" not in str(failure):
                raise
    names = ["intercept", *terms]
    return spark.createDataFrame(list(zip(names, coefs)), "term string, coefficient double")
