"""Ready-made report jobs: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the four exports in ``tables_dir``, joins the loan facts of the
default study (or reuses the written ones) and returns one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.cleaning import zip5
from lendlens.operators import circulation, coverage, history, rates, return_curves
from lendlens.plans.study import LoanStudy
from lendlens.sources.exports import read_scans


def _facts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The loan facts; a report that reads them more than once names its columns, which are then written."""
    study = LoanStudy(spark, tables_dir)
    return study.facts(*columns) if columns else study.facts_once()


def _joined(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The loan facts for a report that reads ``columns`` of them once and leaves out books or card holders."""
    return LoanStudy(spark, tables_dir).facts_once(*columns)


def late_by_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Are longer books returned late more often?  Late share per book-length bucket."""
    return rates.late_by_pages(_facts(spark, tables_dir))


def top_late_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 titles with the highest late share."""
    return rates.top_late_titles(_facts(spark, tables_dir))


def late_by_occupation_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_occupation_pages(_facts(spark, tables_dir))


def late_by_education_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_education_pages(_facts(spark, tables_dir))


def late_by_education_area_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_education_area_pages(_facts(spark, tables_dir))


def late_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_category(_facts(spark, tables_dir))


def category_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.category_rank(rates.late_by_category(_facts(spark, tables_dir, "book_categories", "late_return")))


def late_by_area_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_area_pages(_facts(spark, tables_dir))


def late_by_education_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_education_occupation(_joined(spark, tables_dir, "customer_education", "customer_occupation", "late_return"))


def late_by_postal_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_postal_pair(_joined(spark, tables_dir, "library_postal_code", "customer_postal_code", "late_return"))


def late_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_publisher(_facts(spark, tables_dir))


def late_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_author(_facts(spark, tables_dir))


def late_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_gender(_joined(spark, tables_dir, "customer_gender", "late_return"))


def late_by_birth_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_birth_decade(_joined(spark, tables_dir, "customer_birth_date", "late_return"))


def late_by_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_library(_facts(spark, tables_dir))


def late_by_checkout_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_checkout_month(_facts(spark, tables_dir))


def late_by_library_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_by_library_month(_facts(spark, tables_dir))


def late_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do loans started on some days of the week run long more often?"""
    return rates.late_by_weekday(_facts(spark, tables_dir))


def late_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do costlier books come back late less often?  Late share per price band."""
    return rates.late_by_price_band(_facts(spark, tables_dir))


def late_by_title_and_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share per title within each branch, to tell a slow title from a slow branch."""
    return rates.late_by_title_and_branch(_facts(spark, tables_dir))


def late_by_publication_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do older books come back late more often?  Late share per publication decade."""
    return rates.late_by_publication_decade(_facts(spark, tables_dir))


def late_by_borrower_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share per card-holder age at checkout, a finer cut than the birth decade."""
    return rates.late_by_borrower_age(_facts(spark, tables_dir))


def overdue_days_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far past the limit late loans come back, for sizing a fine schedule."""
    return rates.overdue_days_distribution(_facts(spark, tables_dir))


def repeat_late_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card holders who are late on most of their many loans: the list behind reminder letters."""
    return rates.repeat_late_borrowers(_facts(spark, tables_dir))


def late_rate_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_rate_cube(_facts(spark, tables_dir))


def home_area_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.home_area_summary(_joined(spark, tables_dir, "portland_postal_code"))


def customer_late_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.customer_late_history(_facts(spark, tables_dir))


def book_late_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.book_late_history(_facts(spark, tables_dir))


def late_same_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share where branch and card holder share a five-digit postal code.

    The loan facts carry cleaned codes (the customer code has lost a digit),
    so this job rebuilds each loan's raw postal texts by joining the valid
    loans to the normalized branch and card-holder exports.
    """
    study = LoanStudy(spark, tables_dir)
    return rates.late_same_postal_code(_facts_with_zip5(study))


def _facts_with_zip5(study: LoanStudy) -> DataFrame:
    from lendlens.operators.dimensions import checkout_dates
    from lendlens.operators.joins import broadcast_if_small, join_ids

    t = study.tables
    loans = checkout_dates(t["checkouts"], study.cfg).where(F.col("valid")).select("book_id", "customer_id", "library_id", "late_return")
    libs = broadcast_if_small(t["libraries"].select(F.col("id").alias("library_id"), zip5("postal_code").alias("library_zip5")))
    books = t["books"].select(F.col("id").alias("book_id"))
    custs = t["customers"].select(F.col("id").alias("customer_id"), zip5("zipcode").alias("customer_zip5"))
    return join_ids(loans.join(libs, "library_id"), books, t["checkouts"].select(F.col("id").alias("book_id"))).join(custs, "customer_id")


def late_by_checkout_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Are loans begun at certain hours late more often?  Late share per hour of the desk scans."""
    return circulation.late_by_checkout_hour(_facts(spark, tables_dir), read_scans(spark, tables_dir))


def peak_copies_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many copies of a book a branch needs: the most it had out at once."""
    return circulation.peak_copies_out(_facts(spark, tables_dir))


def page_based_loan_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan limit that makes longer books late no more often than the shortest ones are today."""
    return circulation.loan_limits(_facts(spark, tables_dir, "book_pages_range", "date_diff"))


def return_partner_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches whose books are borrowed by people who live next to another branch."""
    study = LoanStudy(spark, tables_dir)
    return circulation.return_partners(_facts_with_zip5(study), study.tables["libraries"])


def late_factor_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attributes of book, borrower and branch matter for late returns, and how much."""
    return circulation.factor_strength(_facts(spark, tables_dir, *circulation.FACTORS, "late_return"))


def loan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about borrower and book when each loan began, the basis for predicting its return."""
    return history.loan_history(_facts(spark, tables_dir))


def loan_return_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long books of each length stay out, counting the loans still out."""
    return return_curves.return_curves(return_curves.followed_loans(LoanStudy(spark, tables_dir).tables))


def due_loan_risks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans still out and not overdue, with their risk of coming back late: whom to remind in time."""
    return return_curves.due_loan_risks(return_curves.followed_loans(LoanStudy(spark, tables_dir).tables))


def digital_edition_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The books to offer in digital form so that most students who return late find one of theirs."""
    late_students = _facts(spark, tables_dir).where((F.col("customer_education") == "college") & F.col("late_return"))
    return coverage.widest_reach(late_students)
