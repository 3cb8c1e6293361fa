"""Logistic fits on aggregated rows, checked against closed forms."""

import math

from lendlens.operators.logit import fit_logit_1d, level_rates, predictor_counts


def frame(spark, rows):
    return spark.createDataFrame(rows, "x double, late_return boolean, seg string")


def test_two_point_fit_matches_closed_form(spark):
    rows = [(0.0, True, "a")] + [(0.0, False, "a")] * 3 + [(1.0, True, "a")] * 3 + [(1.0, False, "a")]
    fit = fit_logit_1d(predictor_counts(frame(spark, rows), "x", "late_return")).collect()[0]
    assert fit["converged"] and fit["rows_used"] == 8
    assert math.isclose(fit["intercept"], -math.log(3), abs_tol=1e-9)
    assert math.isclose(fit["slope"], 2 * math.log(3), abs_tol=1e-9)


def test_separated_data_has_no_fit(spark):
    rows = [(0.0, False, "a"), (1.0, False, "a"), (2.0, True, "a"), (3.0, True, "a")]
    fit = fit_logit_1d(predictor_counts(frame(spark, rows), "x", "late_return")).collect()[0]
    assert not fit["converged"] and fit["intercept"] is None and fit["slope"] is None


def test_single_class_has_no_fit(spark):
    rows = [(0.0, False, "a"), (1.0, False, "a")]
    fit = fit_logit_1d(predictor_counts(frame(spark, rows), "x", "late_return")).collect()[0]
    assert not fit["converged"]


def test_groups_fit_independently(spark):
    a = [(0.0, True, "a")] + [(0.0, False, "a")] * 3 + [(1.0, True, "a")] * 3 + [(1.0, False, "a")]
    b = [(0.0, False, "b"), (1.0, True, "b")]
    fits = {r["seg"]: r for r in fit_logit_1d(predictor_counts(frame(spark, a + b), "x", "late_return", ["seg"]), ["seg"]).collect()}
    assert fits["a"]["converged"] and not fits["b"]["converged"]
    assert math.isclose(fits["a"]["slope"], 2 * math.log(3), abs_tol=1e-9)


def test_level_rates_are_training_shares(spark):
    rows = [(0.0, True, "a"), (0.0, False, "a"), (0.0, False, "b"), (0.0, True, None)]
    got = {r["seg"]: r["fitted_probability"] for r in level_rates(frame(spark, rows), "seg", "late_return").collect()}
    assert got == {"a": 0.5, "b": 0.0}


def test_home_area_segment_models_cover_each_area(spark):
    from pyspark.sql import functions as F

    from lendlens.plans.models import ModelStudy, home_area_segment_models
    from lendlens.plans.study import LoanStudy
    from tests.conftest import data_dir

    tables_dir = data_dir("sf0.01")
    got = {r["model"]: r for r in home_area_segment_models(spark, tables_dir).collect()}
    assert set(got) == {"Model true", "Model false"}
    test = ModelStudy(LoanStudy(spark, tables_dir)).test().where(
        F.col("portland_postal_code").isNotNull() & F.col("book_pages").isNotNull()
    )
    sizes = {f"Model {str(r[0]).lower()}": r[1] for r in test.groupBy("portland_postal_code").count().collect()}
    for name, r in got.items():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == sizes[name]
        for metric in ("accuracy", "sensitivity", "specificity"):
            assert 0.0 <= r[metric] <= 1.0
