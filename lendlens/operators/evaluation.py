"""ROC curves, thresholds, confusion counts and metrics for scored loans.

Everything starts from late and on-time counts per model and score, so the
windows below run over distinct scores per model, never over loans.  A one-factor
model has a handful of distinct scores and a pages model one per distinct
page count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.quantiles import exact_quantiles

INF = float("inf")


def outcomes(loans: DataFrame, keys: Sequence[str], label: str = "late_return", times: str = "1") -> DataFrame:
    """Late (``pos``) and on-time (``neg``) loans per combination of ``keys``; a row stands for ``times`` loans."""
    pos, neg = F.expr(f"sum(if({label}, {times}, 0))"), F.expr(f"sum(if(not {label}, {times}, 0))")
    return loans.groupBy(*keys).agg(pos.alias("pos"), neg.alias("neg"))


def directions(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """``<`` when the on-time median score is at most the late median, else ``>``."""
    long = counts.select(*by, "score", F.lit(True).alias("_late"), F.col("pos").alias("cnt")).unionByName(
        counts.select(*by, "score", F.lit(False).alias("_late"), F.col("neg").alias("cnt"))
    ).where(F.col("cnt") > 0)
    med = exact_quantiles(long, [*by, "_late"], {"median": 0.5}, value="score")
    wide = med.groupBy(*by).agg(
        F.max(F.when(F.col("_late"), F.col("median"))).alias("_late_median"),
        F.max(F.when(~F.col("_late"), F.col("median"))).alias("_ontime_median"),
    )
    return wide.select(
        *by,
        F.when(F.col("_ontime_median") <= F.col("_late_median"), "<")
        .when(F.col("_ontime_median") > F.col("_late_median"), ">")
        .otherwise("<")
        .alias("direction"),
    )


def roc_points(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every ROC threshold per model with the counts on each side.

    Thresholds are minus infinity, the midpoints between consecutive distinct
    scores and plus infinity.  ``pos_le`` and ``neg_le`` count late and on-time
    rows scoring below the threshold; ``P`` and ``N`` are the class totals.
    """
    order = Window.partitionBy(*by).orderBy("score")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    cum = counts.select(
        *by,
        "score",
        F.sum("pos").over(running).alias("pos_le"),
        F.sum("neg").over(running).alias("neg_le"),
        F.sum("pos").over(whole).alias("P"),
        F.sum("neg").over(whole).alias("N"),
        F.lead("score").over(order).alias("_next"),
    )
    upper = cum.select(
        *by,
        F.when(F.col("_next").isNull(), F.lit(INF))
        .otherwise((F.col("score") + F.col("_next")) / 2)
        .alias("threshold"),
        "pos_le",
        "neg_le",
        "P",
        "N",
    )
    lowest = counts.groupBy(*by).agg(
        F.lit(-INF).alias("threshold"),
        F.lit(0).cast("bigint").alias("pos_le"),
        F.lit(0).cast("bigint").alias("neg_le"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return lowest.unionByName(upper)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def roc_curve(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per model and threshold: direction, sensitivity and specificity, and the counts behind them."""
    pts = roc_points(counts, by).join(F.broadcast(directions(counts, by)), list(by), "left")
    lt = F.col("direction") == "<"
    tp_side = F.when(lt, F.col("P") - F.col("pos_le")).otherwise(F.col("pos_le"))
    tn_side = F.when(lt, F.col("neg_le")).otherwise(F.col("N") - F.col("neg_le"))
    return pts.select(
        *by,
        "threshold",
        "direction",
        _ratio(tp_side, F.col("P")).alias("sensitivity"),
        _ratio(tn_side, F.col("N")).alias("specificity"),
        tp_side.alias("_hit_pos"),
        tn_side.alias("_hit_neg"),
        "P",
        "N",
    )


def auc(roc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Area under each model's ROC curve by the trapezoid rule; null without both classes."""
    w = Window.partitionBy(*by).orderBy("threshold")
    x = F.lit(1.0) - F.col("specificity")
    y = F.col("sensitivity")
    seg = roc.select(
        *by,
        "direction",
        x.alias("x"),
        y.alias("y"),
        F.lag(x).over(w).alias("px"),
        F.lag(y).over(w).alias("py"),
    )
    area = F.abs(F.col("x") - F.col("px")) * (F.col("y") + F.col("py")) / 2
    return seg.groupBy(*by).agg(
        F.first("direction").alias("direction"),
        F.when(F.count("x") == F.count(F.lit(1)), F.sum(area)).alias("auc"),
    )


def best_thresholds(roc: DataFrame, by: Sequence[str]) -> DataFrame:
    """The threshold closest to the top-left corner per model, ties to the smallest.

    With sensitivity a/P and specificity b/N the distance compares exactly as
    ((P - a) N)^2 + ((N - b) P)^2.  Both terms are squared in two parts of
    twelve digits, so classes of up to 10^12 rows don't overflow.  A model
    whose rows are all of one class has no threshold: its values are null.
    """
    d, part = "decimal(38,0)", 10**12
    x = ((F.col("P") - F.col("_hit_pos")).cast(d) * F.col("N").cast(d)).cast(d)
    y = ((F.col("N") - F.col("_hit_neg")).cast(d) * F.col("P").cast(d)).cast(d)
    ranked = roc.select("*", x.alias("_x"), y.alias("_y")).selectExpr(
        "*",
        *(f"cast(_{v} div {part} as {d}) as _{v}1" for v in "xy"),
        *(f"cast(_{v} % {part} as {d}) as _{v}0" for v in "xy"),
    )
    ranked = ranked.selectExpr(
        "*",
        f"cast(_x0 * _x0 + _y0 * _y0 as {d}) as _low",
        f"cast(2 * (_x1 * _x0 + _y1 * _y0) as {d}) as _mid",
        f"cast(_x1 * _x1 + _y1 * _y1 as {d}) as _high",
    ).selectExpr("*", f"cast(_mid + _low div {part} as {d}) as _carried")
    distance = F.struct(
        F.expr(f"cast(_high + _carried div {part} as {d})"), F.expr(f"_carried % {part}"), F.expr(f"_low % {part}"), "threshold"
    )
    defined = (F.col("P") > 0) & (F.col("N") > 0)
    best = ranked.groupBy(*by).agg(
        F.min_by(F.struct("threshold", "direction", "sensitivity", "specificity"), F.when(defined, distance)).alias("b")
    )
    return best.select(
        *by,
        F.col("b.threshold").alias("best_threshold"),
        F.col("b.direction").alias("direction"),
        F.col("b.sensitivity").alias("sensitivity"),
        F.col("b.specificity").alias("specificity"),
    )


def confusion(counts: DataFrame, thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Counts per model at its best threshold; a row is predicted late when its score is above it.

    ``counts`` has late and on-time rows per score.  ``thresholds`` has one row per model, so it is broadcast.  A model without
    a threshold predicts no row late, so the four counts always add up to its
    scored rows.
    """
    rows = counts.join(F.broadcast(thresholds.select(*by, "best_threshold")), list(by), "left")
    late = F.coalesce(F.col("score") > F.col("best_threshold"), F.lit(False))
    return rows.groupBy(*by).agg(
        F.sum(F.when(late, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(late, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(late, 0).otherwise(F.col("pos"))).alias("fn"),
        F.sum(F.when(late, 0).otherwise(F.col("neg"))).alias("tn"),
    )


def metrics(conf: DataFrame, convention: str = "study") -> DataFrame:
    """Accuracy, sensitivity, specificity, precision, recall and F1 from the four counts.

    ``study`` keeps the original study's labels, which read the matrix
    transposed: its sensitivity and recall are tp/(tp+fp), its specificity
    tn/(tn+fn) and its precision tp/(tp+fn).  ``standard`` gives textbook
    values.  A zero denominator gives null.
    """
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    acc = _ratio(tp + tn, tp + fp + fn + tn)
    if convention == "study":
        sens = _ratio(tp, tp + fp)
        spec = _ratio(tn, tn + fn)
        prec = _ratio(tp, tp + fn)
        rec = sens
    elif convention == "standard":
        sens = _ratio(tp, tp + fn)
        spec = _ratio(tn, tn + fp)
        prec = _ratio(tp, tp + fp)
        rec = sens
    else:
        raise ValueError(f"unknown convention {convention!r}")
    f1 = _ratio(2 * prec * rec, prec + rec)
    return conf.select(
        "*",
        acc.alias("accuracy"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        prec.alias("precision"),
        rec.alias("recall"),
        f1.alias("f1"),
    )
