"""Merging, streaming and resuming give the same loan facts as one batch run."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.operators.facts import LOAN_FACT_COLUMNS, loan_facts
from lendlens.plans.full_study import STUDY_OUTPUTS, current_output, refresh_study, resumable_study, run_study
from lendlens.plans.study import LoanStudy
from lendlens.sources.exports import table_path
from lendlens.workspace import new_run_dir
from tests.compare import assert_same
from tests.conftest import data_dir


def same_rows(a, b):
    a, b = a.select(*LOAN_FACT_COLUMNS), b.select(*LOAN_FACT_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_study_resumes_with_completed_outputs(spark):
    out_dir = new_run_dir(spark, "test_study")
    first = {r[0]: r[1] for r in run_study(spark, data_dir("sf0.001"), out_dir).collect()}
    assert set(first) == set(STUDY_OUTPUTS)
    listing = sorted(os.listdir(os.path.join(out_dir.replace("file:", ""), "loan_facts")))
    second = {r[0]: r[1] for r in run_study(spark, data_dir("sf0.001"), out_dir).collect()}
    assert first == second
    assert sorted(os.listdir(os.path.join(out_dir.replace("file:", ""), "loan_facts"))) == listing


def copy_tables(spark, folder, share):
    """The exports with only a share of the checkouts."""
    for name in ("checkouts", "libraries", "books", "customers"):
        table = spark.read.parquet(table_path(data_dir("sf0.001"), name))
        table = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(10)) < share) if name == "checkouts" else table
        table.write.mode("append").parquet(table_path(folder, name))


def test_study_sees_changed_exports_and_keeps_its_date(spark):
    folder, cfg = new_run_dir(spark, "test_exports"), StudyConfig(as_of=dt.date(2020, 1, 1))
    copy_tables(spark, folder, 2)
    first = {r[0]: r[1] for r in resumable_study(spark, folder, cfg).collect()}
    later = {r[0]: r[1] for r in resumable_study(spark, folder, cfg.with_(as_of=dt.date(2018, 1, 2))).collect()}
    assert later == first
    more = spark.read.parquet(table_path(data_dir("sf0.001"), "checkouts"))
    more.write.mode("append").parquet(table_path(folder, "checkouts"))
    changed = {r[0]: r[1] for r in resumable_study(spark, folder, cfg).collect()}
    assert changed["loan_facts"] > first["loan_facts"]
    assert LoanStudy(spark, folder, cfg).facts().count() == changed["loan_facts"]


def test_refreshed_study_shows_only_the_current_exports(spark):
    exports, place, fresh = (new_run_dir(spark, "test_refresh") for _ in range(3))
    cfg = StudyConfig(as_of=dt.date(2020, 1, 1))
    copy_tables(spark, exports, 5)
    refresh_study(spark, exports, place, cfg)
    before = {name: current_output(spark, place, name) for name in STUDY_OUTPUTS}

    # Unchanged exports rewrite nothing, also on a later day.
    refresh_study(spark, exports, place, cfg.with_(as_of=dt.date(2018, 2, 1)))
    assert before == {name: current_output(spark, place, name) for name in STUDY_OUTPUTS}

    more = spark.read.parquet(table_path(data_dir("sf0.001"), "checkouts"))
    more.write.mode("append").parquet(table_path(exports, "checkouts"))
    # A refresh that stopped while it wrote: its version isn't complete and doesn't count.
    more.limit(1).write.parquet(f"{place}/late_by_pages/00000002-stopped")
    os.remove(f"{place}/late_by_pages/00000002-stopped/_SUCCESS")
    assert current_output(spark, place, "late_by_pages") == before["late_by_pages"]
    refresh_study(spark, exports, place, cfg)
    refresh_study(spark, exports, fresh, cfg)
    for name in STUDY_OUTPUTS:
        now = current_output(spark, place, name)
        assert now != before[name]
        assert_same(spark.read.parquet(now), [tuple(x) for x in spark.read.parquet(current_output(spark, fresh, name)).collect()])
