"""Preparation jobs: staging, cleaning, loan facts and the checks around them.

Each job has the form ``job(spark, tables_dir) -> DataFrame`` and reads the
four exports in ``tables_dir``.  Jobs that the study writes (staged tables,
loan facts, quarantine) return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import dimensions as dims
from lendlens.operators import facts as facts_ops
from lendlens.operators import profiling
from lendlens.operators.categories import tidy_categories
from lendlens.operators.editions import book_editions
from lendlens.operators.publication import PUBLISHED_FROM, publishable_loans
from lendlens.plans.study import LoanStudy
from lendlens.sources.csv_exports import read_csv_export, write_csv_export
from lendlens.sources.exports import (
    REQUIRED_COLUMNS,
    TABLE_NAMES,
    read_raw,
    read_table,
    stage_tables,
)
from lendlens.workspace import new_run_dir


def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check, normalize and write one staged table per export; rows and null ids per table."""
    staging = new_run_dir(spark, "staged")
    fresh = {n: read_table(spark, tables_dir, n) for n in TABLE_NAMES}
    summary = stage_tables(fresh, staging)
    rows = summary.collect()
    return spark.createDataFrame(rows, "table_name string, rows bigint, null_ids bigint")


def read_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the exports through the delivery CSV format.

    Each export is written as it is, padding and missing markers included,
    with columns in reverse order to show that reading binds by header name,
    then read back and normalized.  ``mismatched`` counts read-back rows left
    over after pairing them one-to-one with equal rows of the normalized table.
    """
    folder = new_run_dir(spark, "csv_exports")
    parts = []
    for name in TABLE_NAMES:
        table, raw = read_table(spark, tables_dir, name), read_raw(spark, tables_dir, name)
        path = f"{folder}/{name}"
        write_csv_export(raw.select(*reversed(raw.columns)), path)
        back = read_csv_export(spark, name, path)
        cols = list(REQUIRED_COLUMNS[name])
        left = profiling.unpaired_rows(back.select(*cols), table.select(*cols))
        tally = back.select(F.lit(1).alias("r"), F.lit(0).alias("m")).unionByName(
            left.select(F.lit(0).alias("r"), F.lit(1).alias("m"))
        )
        parts.append(
            tally.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("mismatched"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.clean_libraries(LoanStudy(spark, tables_dir).tables["libraries"])


def clean_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.clean_books(LoanStudy(spark, tables_dir).tables["books"])


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.clean_customers(LoanStudy(spark, tables_dir).tables["customers"])


def checkout_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.checkout_dates(LoanStudy(spark, tables_dir).tables["checkouts"])


def loan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written loan facts table of the default study."""
    return LoanStudy(spark, tables_dir).facts()


def loan_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout rows yielding no loan fact, with their first failing reason; written beside the facts."""
    study = LoanStudy(spark, tables_dir)
    return study.written(
        "loan_quarantine",
        lambda: facts_ops.loan_quarantine(study.raw("checkouts"), study.tables, study.cfg),
    )


def recovered_loan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans lost only to badly written dates, in the form of the loan facts; written beside them."""
    study = LoanStudy(spark, tables_dir)
    return study.written("recovered_loan_facts", lambda: facts_ops.recovered_loan_facts(study.tables, study.cfg))


def orphan_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts_ops.orphan_checkouts(LoanStudy(spark, tables_dir).tables)


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = {n: read_raw(spark, tables_dir, n) for n in TABLE_NAMES}
    return facts_ops.duplicate_dimension_keys(raw)


def repeated_checkout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repeated_checkout_rows(read_raw(spark, tables_dir, "checkouts"))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.raw_column_profile({n: read_raw(spark, tables_dir, n) for n in TABLE_NAMES})


def unparsed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.unparsed_values(LoanStudy(spark, tables_dir).tables)


def entry_errors_by_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    study = LoanStudy(spark, tables_dir)
    t = study.tables
    return profiling.entry_errors_by_library(t["checkouts"], t["libraries"], study.cfg)


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_spelling_variants(LoanStudy(spark, tables_dir).tables["books"])


def approx_distinct_patrons_by_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_patrons_by_library(LoanStudy(spark, tables_dir).tables["checkouts"])


def open_overdue_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans still out more than 28 days at the run date."""
    study = LoanStudy(spark, tables_dir)
    return profiling.open_overdue_loans(study.tables["checkouts"], study.cfg.as_of, study.cfg.late_after_days)


def tidy_book_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written table of books and their categories, each under its most frequent spelling."""
    study = LoanStudy(spark, tables_dir)
    return study.written("book_categories", lambda: tidy_categories(study.tables["books"]))


def group_book_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written table of books and the work that each is an edition of."""
    study = LoanStudy(spark, tables_dir)
    return study.written("book_editions", lambda: book_editions(study.tables["books"]))


def publishable_loan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written table of loans to publish, in which no card holder stands out."""
    study = LoanStudy(spark, tables_dir)
    return study.written("publishable_loan_facts", lambda: publishable_loans(study.facts(*PUBLISHED_FROM)))
