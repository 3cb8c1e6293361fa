"""Distribution jobs over the loan facts: page counts, box plots and loan lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators import profiling
from lendlens.plans.study import LoanStudy


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LoanStudy(spark, tables_dir).facts("book_pages", "book_pages_range", "date_diff", "late_return")


def pages_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.pages_summary(_facts(spark, tables_dir))


def pages_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.pages_boxplot_stats(_facts(spark, tables_dir))


def pages_boxplot_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.pages_boxplot_outliers(_facts(spark, tables_dir))


def loan_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.loan_duration_histogram(_facts(spark, tables_dir))


def loan_days_quantiles_by_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.loan_days_quantiles_by_pages(_facts(spark, tables_dir))


def approx_loan_days_quantiles_by_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_loan_days_quantiles_by_pages(_facts(spark, tables_dir))
