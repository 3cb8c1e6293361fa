"""ROC direction, best threshold, confusion counts and metrics on the small worked cases."""

import math

from lendlens.operators import evaluation as ev
from lendlens.plans.models import evaluate


def scored(spark, scores, labels):
    rows = [("m", s, bool(y)) for s, y in zip(scores, labels)]
    return spark.createDataFrame(rows, "model string, score double, late_return boolean")


def summary(spark, scores, labels, convention="study"):
    out = evaluate(ev.outcomes(scored(spark, scores, labels), ["model", "score"]), ["model"], convention)
    best = out["best"].collect()[0]
    m = out["metrics"].collect()[0]
    return best, m, out


SCORES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
LABELS = [0, 0, 0, 0, 1, 0, 1, 1]


def test_best_threshold_and_counts(spark):
    best, m, _ = summary(spark, SCORES, LABELS)
    assert best["direction"] == "<"
    assert math.isclose(best["best_threshold"], 0.45)
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (3, 1, 0, 4)


def test_study_metric_labels(spark):
    _, m, _ = summary(spark, SCORES, LABELS, "study")
    assert math.isclose(m["accuracy"], 0.875)
    assert math.isclose(m["sensitivity"], 0.75) and math.isclose(m["recall"], 0.75)
    assert math.isclose(m["specificity"], 1.0) and math.isclose(m["precision"], 1.0)
    assert math.isclose(m["f1"], 0.857142857, rel_tol=1e-6)


def test_standard_metrics(spark):
    _, m, _ = summary(spark, SCORES, LABELS, "standard")
    assert math.isclose(m["sensitivity"], 1.0) and math.isclose(m["specificity"], 0.8)
    assert math.isclose(m["precision"], 0.75) and math.isclose(m["recall"], 1.0)


def test_inverted_labels_flip_direction(spark):
    best, m, _ = summary(spark, SCORES, [1 - y for y in LABELS])
    assert best["direction"] == ">"
    assert math.isclose(best["best_threshold"], 0.45)
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (1, 3, 4, 0)


def test_tied_thresholds_take_the_smallest(spark):
    best, _, _ = summary(spark, [0.1, 0.2, 0.3, 0.4], [0, 1, 0, 1])
    assert math.isclose(best["best_threshold"], 0.15)


def test_constant_scores(spark):
    best, m, _ = summary(spark, [0.3] * 4, [0, 1, 0, 1])
    assert best["best_threshold"] == -math.inf
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 2, 0, 0)
    assert m["specificity"] is None


def test_auc_equals_pair_share(spark):
    scores = [0.1, 0.4, 0.35, 0.8, 0.4, 0.2, 0.9, 0.35]
    labels = [0, 0, 1, 1, 1, 0, 1, 0]
    _, _, out = summary(spark, scores, labels)
    auc = out["auc"].collect()[0]["auc"]
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    pairs = [(1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg]
    assert math.isclose(auc, sum(pairs) / len(pairs))


def test_roc_has_all_cuts(spark):
    counts = ev.outcomes(scored(spark, SCORES, LABELS), ["model", "score"])
    roc = ev.roc_curve(counts, ["model"]).collect()
    assert len(roc) == len(SCORES) + 1
    ends = {r["threshold"]: (r["sensitivity"], r["specificity"]) for r in roc}
    assert ends[-math.inf] == (1.0, 0.0) and ends[math.inf] == (0.0, 1.0)


def test_one_class_has_a_row_without_threshold(spark):
    best, m, _ = summary(spark, SCORES, [0] * 8)
    assert best["best_threshold"] is None
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (0, 0, 0, 8)


def test_best_threshold_of_very_large_classes(spark):
    n = 10**11
    rows = [("m", 0.1, "<", 1.0, 0.5, n, n // 2), ("m", 0.2, "<", 0.9, 0.9, n - n // 10, n - n // 10)]
    rows += [("m", 0.3, "<", 0.9, 0.9, n - n // 10 + 1, n - n // 10), ("m", 0.4, "<", 0.5, 1.0, n // 2, n)]
    roc = spark.createDataFrame(
        [(*row, n, n) for row in rows],
        "model string, threshold double, direction string, sensitivity double, specificity double,"
        " _hit_pos long, _hit_neg long, P long, N long",
    )
    assert ev.best_thresholds(roc, ["model"]).first()["best_threshold"] == 0.3
