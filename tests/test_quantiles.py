"""Exact quantiles, the pages summary and box-plot statistics on small inputs."""

from lendlens.operators import profiling

FACT_COLUMNS = "book_pages double, late_return boolean"


def test_pages_summary_interpolates(spark):
    rows = [(v, False) for v in (100.0, 200.0, 300.0, 400.0, 500.0, 2000.0)] + [(None, False)]
    r = profiling.pages_summary(spark.createDataFrame(rows, FACT_COLUMNS)).collect()[0]
    assert (r["min"], r["q1"], r["median"], r["q3"], r["max"], r["missing"]) == (100.0, 225.0, 350.0, 475.0, 2000.0, 1)
    assert abs(r["mean"] - 583.333333) < 1e-6


def test_pages_summary_without_pages(spark):
    r = profiling.pages_summary(spark.createDataFrame([(None, True)], FACT_COLUMNS)).collect()[0]
    assert r["min"] is None and r["q1"] is None and r["missing"] == 1


def test_boxplot_whiskers_and_outliers(spark):
    rows = [(v, False) for v in (100.0, 200.0, 300.0, 400.0, 500.0, 2000.0)]
    df = spark.createDataFrame(rows, FACT_COLUMNS)
    s = profiling.pages_boxplot_stats(df).collect()[0]
    assert (s["lower_whisker"], s["upper_whisker"], s["outliers"], s["n"]) == (100.0, 500.0, 1, 6)
    o = profiling.pages_boxplot_outliers(df).collect()
    assert [(r["book_pages"], r["rows"]) for r in o] == [(2000.0, 1)]


def test_repeated_values_weigh_by_loans(spark):
    rows = [(300.0, True)] * 3 + [(100.0, True)]
    r = profiling.pages_summary(spark.createDataFrame(rows, FACT_COLUMNS)).collect()[0]
    assert r["median"] == 300.0 and r["q1"] == 250.0
