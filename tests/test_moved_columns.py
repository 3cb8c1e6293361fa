"""Joins and shuffles carry no more than a result needs."""

import pytest
from pyspark.sql import functions as F

from lendlens.operators import coverage, facts, history, profiling
from lendlens.plans import models, reports
from lendlens.plans.full_study import run_study
from lendlens.plans.study import _WRITTEN, LoanStudy
from lendlens.workspace import list_dirs, new_run_dir
from tests.conftest import data_dir
from tests.test_incremental import copy_tables


def joined_columns(df):
    """Per join of the plan, the last first: the columns of its left side."""
    node, found = df._jdf.queryExecution().optimizedPlan(), []
    while node.children().size():
        left = node.children().apply(0)
        if node.nodeName() == "Join":
            found.append([left.output().apply(i).name() for i in range(left.output().size())])
        node = left
    return found


@pytest.mark.parametrize("report", [reports.late_by_borrower_age, reports.page_based_loan_limits, models.best_thresholds])
def test_a_report_does_not_write_whole_loan_facts(spark, report):
    folder = new_run_dir(spark, "test_exports")
    copy_tables(spark, folder, 5)
    study = LoanStudy(spark, folder)
    before = sorted(map(tuple, report(spark, folder).collect()), key=repr)
    assert study._key("loan_facts") not in _WRITTEN
    study.facts()
    assert sorted(map(tuple, report(spark, folder).collect()), key=repr) == before


def test_branches_are_joined_last(spark):
    tables = LoanStudy(spark, data_dir("sf0.001")).tables
    assert all("library_name" not in columns for columns in joined_columns(facts.loan_facts(tables)))


def test_quarantine_joins_carry_each_value_once(spark):
    study = LoanStudy(spark, data_dir("sf0.001"))
    assert len(joined_columns(facts.loan_quarantine(study.raw("checkouts"), study.tables))[-1]) == 5


def test_orphans_are_looked_up_per_key(spark):
    # As for tables too large to broadcast.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    plan = facts.orphan_checkouts(LoanStudy(spark, data_dir("sf0.001")).tables)._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.set(limit, before)
    assert "Aggregate [key_kind" in plan.split("Join LeftAnti")[1].splitlines()[1]


def test_picks_join_nothing(spark, monkeypatch):
    rows = [("a", "x"), ("a", "y"), ("a", "y"), ("b", "y"), ("c", "z"), ("b", "x")]
    loans = spark.createDataFrame(rows, "book_id string, customer_id string")
    monkeypatch.setattr(type(loans), "join", None)
    assert [tuple(r)[:4] for r in coverage.widest_reach(loans).collect()] == [(1, "a", 2, 2), (2, "c", 1, 1)]


def test_history_finds_distinct_loans_once(spark):
    loans = LoanStudy(spark, data_dir("sf0.001")).facts()
    assert not set(history.loan_history(loans.where(F.col("late_return"))).inputFiles()) & set(loans.inputFiles())


def test_quarantine_leaves_checkouts_in_place(spark):
    # As for tables too large to broadcast.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    study = LoanStudy(spark, data_dir("sf0.001"))
    plan = facts.loan_quarantine(study.raw("checkouts"), study.tables)._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_study_writes_titles_once(spark):
    place = new_run_dir(spark, "test_study")
    run_study(spark, data_dir("sf0.001"), place)
    written = {name: spark.read.parquet(f"{place}/{name}/*").columns for name in list_dirs(spark, place)}
    assert {name for name, columns in written.items() if "book_title" in columns} == {"loan_facts", "top_late_titles"}


def test_only_slices_that_differ_are_compared_by_row(spark):
    rows = [("a", None), ("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("d", "e")]
    left = spark.createDataFrame(rows, "x string, y string")
    right = spark.createDataFrame([("a", None), ("b", "c"), ("b", "c"), ("d", "e"), ("a", "a")], "x string, y string")
    found = profiling.unpaired_rows(left, right)
    assert sorted(map(tuple, found.collect()), key=repr) == [("a", None), (None, "a")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") == 2
    assert profiling.unpaired_rows(left, left).count() == 0


@pytest.mark.parametrize("report, unread", [
    (reports.late_by_education_occupation, "books"),
    (reports.return_partner_branches, "books"),
    (reports.loan_return_curves, "customers"),
    (reports.due_loan_risks, "customers"),
])
def test_loans_are_not_joined_to_a_table_of_which_nothing_is_read(spark, report, unread):
    folder = new_run_dir(spark, "test_exports")
    copy_tables(spark, folder, 5)
    assert not [file for file in report(spark, folder).inputFiles() if f"/{unread}/" in file]


def test_history_moves_loans_once_per_book_and_borrower(spark):
    # As for tables too large to broadcast.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    rows = history.with_history(LoanStudy(spark, data_dir("sf0.001")).facts(), "late_return")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(limit, before)
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_history_model_does_not_move_loans_for_card_holders(spark):
    folder = new_run_dir(spark, "test_exports")
    copy_tables(spark, folder, 5)
    study = LoanStudy(spark, folder)
    models.late_model_with_history(spark, folder)
    written = [spark.read.parquet(path).columns for key, path in _WRITTEN.items() if key[1] in ("loan_facts", "model_rows") and key[3] == study._key("")[3]]
    assert len(written) == 1 and "customer_education" not in written[0]


def test_models_do_not_write_the_loans_again(spark):
    folder = new_run_dir(spark, "test_exports")
    copy_tables(spark, folder, 5)
    study = LoanStudy(spark, folder)
    models.model_auc(spark, folder)
    assert not study.has("model_rows", study.cfg.test_fraction)
    counts = models.ModelStudy(study).counts(is_test=True)
    assert counts.agg(F.sum("times")).first()[0] == models.ModelStudy(study).test().count()
