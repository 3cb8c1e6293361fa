"""How long books stay out, counting the loans that are still out.

Late-return rates only see loans that came back.  Here a loan that is still out
counts for as long as it has been out, and leaves the comparison after that
(the Kaplan-Meier estimate).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.functions.cleaning import parse_leading_date
from lendlens.operators.dimensions import clean_books
from lendlens.operators.joins import broadcast_if_small, join_ids


def followed_loans(tables: Mapping[str, DataFrame], as_of: dt.date | None = None, cfg: StudyConfig | None = None) -> DataFrame:
    """The study year's loans as they stood on ``as_of`` (default: the year's last day).

    ``returned`` tells whether a loan was back by then, ``days`` how long it
    had been out.  A loan without a return date, or with one after ``as_of``, is
    still out.  Rows with an unreadable return date, or one before checkout, are
    left out, as are rows without a branch, book or card holder.
    """
    cfg = cfg or StudyConfig()
    last = F.lit(as_of or dt.date(cfg.study_year, 12, 31))
    loans = tables["checkouts"].select(
        F.col("id").alias("book_id"),
        F.col("patron_id").alias("customer_id"),
        "library_id",
        parse_leading_date("date_checkout").alias("date_checkout"),
        parse_leading_date("date_returned").alias("back"),
        F.col("date_returned").isNull().alias("missing"),
    )
    loans = loans.where((F.year("date_checkout") == cfg.study_year) & (F.col("date_checkout") <= last) & (F.col("missing") | (F.col("back") >= F.col("date_checkout"))))
    returned = F.coalesce(F.col("back") <= last, F.lit(False))
    days = F.datediff(F.when(returned, F.col("back")).otherwise(last), "date_checkout")
    loans = loans.select("book_id", "customer_id", "library_id", "date_checkout", returned.alias("returned"), days.alias("days"))
    libraries = broadcast_if_small(tables["libraries"].select(F.col("id").alias("library_id")))
    books = clean_books(tables["books"], cfg).select("book_id", "book_pages_range")
    customers = tables["customers"].select(F.col("id").alias("customer_id"))
    loans = join_ids(loans.join(libraries, "library_id"), customers, tables["checkouts"].select(F.col("patron_id").alias("customer_id")))
    return loans.join(books, "book_id")


def shares_out(loans: DataFrame) -> DataFrame:
    """Per book-length bucket and number of days that any loan has: the share of loans out for longer."""
    days = loans.groupBy("book_pages_range", "days").agg(F.count("*").alias("rows"), F.count_if("returned").alias("returned"))
    bucket = Window.partitionBy("book_pages_range")
    days = days.withColumn("at_risk", F.sum("rows").over(bucket.orderBy(F.desc("days"))))
    stay = F.product(1 - F.col("returned") / F.col("at_risk"))
    return days.select("book_pages_range", "days", "at_risk", "returned", stay.over(bucket.orderBy("days")).alias("share_out"))


def return_curves(loans: DataFrame) -> DataFrame:
    """``shares_out`` at the numbers of days after which some loan came back, where the share falls."""
    return shares_out(loans).where("returned > 0")


def due_loan_risks(loans: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Loans still out within the limit, each with the chance that it comes back late.

    That is the share of loans out longer than the limit among those out longer
    than this one so far, for books of its length.
    """
    limit = (cfg or StudyConfig()).late_after_days
    # At most one row per bucket and day within the limit.
    curve = shares_out(loans).where(F.col("days") <= limit)
    # No loan is still out where the share is 0.
    risk = F.try_divide(F.min("share_out").over(Window.partitionBy("book_pages_range")), "share_out")
    risks = F.broadcast(curve.select(F.col("book_pages_range").alias("bucket"), F.col("days").alias("days_out"), risk.alias("late_risk")))
    due = loans.where(~F.col("returned") & (F.col("days") < limit))
    same = due["book_pages_range"].eqNullSafe(risks["bucket"]) & (due["days"] == risks["days_out"])
    return due.join(risks, same).select(
        "book_id", "customer_id", "library_id", "date_checkout", F.date_add("date_checkout", limit).alias("due_date"), "days_out", "late_risk"
    )
