"""Each job with reference SQL returns the same rows as DuckDB over the same exports."""

import pytest

from lendlens.plans.catalog import JOBS
from lendlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir

ORDERED = {"late_by_pages", "top_late_titles", "late_by_category", "late_by_education_area_pages"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    df = JOBS[name](spark, tables_dir)
    rows = duck(tables_dir).execute(REFERENCE_SQL[name]).fetchall()
    assert_same(df, rows)
    if name in ORDERED:
        got = [tuple(r) for r in df.collect()]
        assert [g[0] for g in got] == [r[0] for r in rows]
