"""The late-return model jobs, worked out again in plain Python from the rows of the split."""

import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from lendlens.plans.catalog import JOBS
from lendlens.plans.models import METRIC_COLUMNS, SCORE_KEY, ModelStudy
from lendlens.plans.study import LoanStudy
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_catalogue_and_readers import logit
from tests.test_circulation import fitted

LEVELS = ("customer_education", "customer_occupation", "portland_postal_code")


def halves(spark, scale="sf0.001", fraction=None):
    rows = ModelStudy(LoanStudy(spark, data_dir(scale)), fraction).split().collect()
    return [x for x in rows if not x.is_test], [x for x in rows if x.is_test]


def pages_model(train):
    model = fitted([(x.book_pages, x.late_return) for x in train if x.book_pages is not None])
    return lambda pages: None if model is None or pages is None else 1 / (1 + math.exp(-model[0] - model[1] * pages))


def models(train):
    """The score that each of the four models gives a loan."""
    pages = pages_model(train)
    scores = [lambda x: pages(x.book_pages)]
    for column in LEVELS:
        late = defaultdict(list)
        for x in train:
            late[x[column]].append(x.late_return)
        rates = {level: sum(own) / len(own) for level, own in late.items() if level is not None}
        scores.append(lambda x, column=column, rates=rates: rates.get(x[column]))
    return scores


def ratio(a, b):
    return None if a is None or not b else a / b


def compared(name, scored, study=True):
    """One line of the comparison table from pairs of score and outcome."""
    scored = [(s, y) for s, y in scored if s is not None]
    late, other = ([s for s, y in scored if y == outcome] for outcome in (True, False))
    best = None
    if late and other:
        cuts = sorted({s for s, _ in scored})
        cuts = [-math.inf, *[(a + b) / 2 for a, b in zip(cuts, cuts[1:])], math.inf]
        up = median(other) <= median(late)

        def distance(cut):
            missed = sum((s < cut) == up for s in late), sum((s > cut) == up for s in other)
            return (missed[0] * len(other)) ** 2 + (missed[1] * len(late)) ** 2, cut

        best = min(map(distance, cuts))[1]
    above = [best is not None and s > best for s, _ in scored]
    tp, fp, fn, tn = (sum(p == guess and y == truth for p, (_, y) in zip(above, scored)) for guess, truth in ((True, True), (True, False), (False, True), (False, False)))
    if study:
        found, clear, exact = ratio(tp, tp + fp), ratio(tn, tn + fn), ratio(tp, tp + fn)
    else:
        found, clear, exact = ratio(tp, tp + fn), ratio(tn, tn + fp), ratio(tp, tp + fp)
    f1 = None if found is None or exact is None else ratio(2 * exact * found, exact + found)
    return name, ratio(tp + tn, len(scored)), found, clear, exact, found, f1, best, tp, fp, fn, tn


@pytest.mark.parametrize("job, fraction", [("model_comparison", None), ("model_comparison_standard", 0.2)])
def test_model_comparison(spark, job, fraction):
    train, test = halves(spark, fraction=fraction)
    want = [compared(f"Model {k + 1}", [(score(x), x.late_return) for x in test], fraction is None) for k, score in enumerate(models(train))]
    assert_same(JOBS[job](spark, data_dir("sf0.001")), want, METRIC_COLUMNS)
    assert all(x[7] is not None for x in want)


def test_late_scores_and_scored_loans(spark):
    train, test = halves(spark)
    scores = models(train)
    assert_same(JOBS["late_scores"](spark, data_dir("sf0.001")), [(*[x[c] for c in SCORE_KEY], *[score(x) for score in scores]) for x in test])
    cut = compared("", [(scores[0](x), x.late_return) for x in test])[7]
    want = [(*[x[c] for c in SCORE_KEY[:5]], x.book_pages, scores[0](x), None if x.book_pages is None else scores[0](x) > cut) for x in train + test]
    assert_same(JOBS["score_loans"](spark, data_dir("sf0.001")), want)


def test_education_segment_models(spark):
    train, test = halves(spark, "sf0.01")
    want = []
    for level in {x.customer_education for x in train} - {None}:
        score = pages_model([x for x in train if x.customer_education == level])
        want.append(compared(f"Model {level}", [(score(x.book_pages), x.late_return) for x in test if x.customer_education == level]))
    assert_same(JOBS["education_segment_models"](spark, data_dir("sf0.01")), want, METRIC_COLUMNS)
    assert any(x[7] is not None for x in want)


def test_combined_predictor_model(spark):
    names = ("book_pages", *LEVELS)
    train = [x for x in halves(spark, "sf0.01")[0] if all(x[c] is not None for c in names)]
    terms = [("intercept", lambda x: 1), ("book_pages", lambda x: x.book_pages / 1000)]
    for column in LEVELS[:2]:
        for level in sorted({x[column] for x in train})[1:]:
            terms.append((f"{column}={level}", lambda x, column=column, level=level: x[column] == level))
    terms.append(("portland_postal_code=true", lambda x: x.portland_postal_code))
    weights = logit(np.array([[f(x) for _, f in terms] for x in train], float), np.array([x.late_return for x in train], float))
    weights[1] /= 1000
    assert_same(JOBS["combined_predictor_model"](spark, data_dir("sf0.01")), [(name, float(w)) for (name, _), w in zip(terms, weights)])
