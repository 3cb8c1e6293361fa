"""Results where tables are empty, numbers too large or models without a score."""

import pytest

from lendlens.functions.cleaning import parse_decimal
from lendlens.operators.facts import orphan_checkouts
from lendlens.plans.models import evaluate
from lendlens.plans.preparation import raw_column_profile, read_csv_exports
from lendlens.plans.study import LoanStudy
from lendlens.sources.exports import REQUIRED_COLUMNS, TABLE_NAMES, table_path
from lendlens.workspace import new_run_dir, table_done
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def empty_exports(spark):
    folder = new_run_dir(spark, "test_empty")
    for name in TABLE_NAMES:
        spark.read.parquet(table_path(data_dir("sf0.001"), name)).limit(0).write.parquet(table_path(folder, name))
    return folder


def test_empty_exports(spark, empty_exports):
    assert {tuple(x) for x in read_csv_exports(spark, empty_exports).collect()} == {(name, 0, 0) for name in TABLE_NAMES}
    profile = {tuple(x) for x in raw_column_profile(spark, empty_exports).collect()}
    assert profile == {(name, column, 0, 0, 0, 0, None) for name in TABLE_NAMES for column in REQUIRED_COLUMNS[name]}
    orphans = orphan_checkouts(LoanStudy(spark, empty_exports).tables).collect()
    assert {tuple(x) for x in orphans} == {(kind, 0, 0, 0) for kind in ("library", "book", "customer")}


def test_numbers_too_large_are_none(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e308",), ("NaN",), ("12",)], "x string")
    assert [x[0] for x in rows.select(parse_decimal("x")).collect()] == [None, None, 1e308, None, 12.0]


def test_every_model_has_an_area(spark):
    counts = [("a", 0.1, 1, 3), ("a", 0.9, 3, 1), ("b", None, 5, 5), ("c", 0.5, 0, 2)]
    result = evaluate(spark.createDataFrame(counts, "model string, score double, pos long, neg long"), ["model"])
    assert {x.model: x.auc for x in result["auc"].collect()} == {"a": 0.75, "b": None, "c": None}


def test_a_store_that_cannot_be_read_is_an_error(spark):
    with pytest.raises(Exception, match="nowhere"):
        table_done(spark, "nowhere://host/table")
