"""Cleaning each export once, before any join.

Cleaning a dimension table before joining it to the checkouts means each
branch, book and card holder is cleaned once rather than once per loan, and
the join carries only the cleaned columns.  Inputs are normalized exports
(see ``lendlens.sources.exports``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.functions.cleaning import (
    birth_year,
    clean_label,
    collapse_whitespace,
    digits_to_number,
    drop_last_digit,
    in_set_or_false,
    page_bucket,
    parse_decimal,
    parse_leading_date,
    strip_brackets,
    title_case,
)

LIBRARY_COLUMNS = (
    "library_id", "library_name", "library_street_address", "library_city",
    "library_region", "library_postal_code",
)

BOOK_COLUMNS = (
    "book_id", "book_title", "book_authors", "book_publisher", "published_date",
    "book_categories", "book_price", "book_pages", "book_pages_range",
)

CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "customer_street_address", "customer_city",
    "customer_state", "customer_postal_code", "customer_birth_date", "customer_gender",
    "customer_education", "customer_occupation", "portland_postal_code",
)

CHECKOUT_COLUMNS = (
    "book_id", "customer_id", "library_id", "date_checkout", "date_returned",
    "date_diff", "late_return", "valid",
)


def clean_libraries(libraries: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Branches with name, city, region and postal code in their cleaned forms."""
    cfg = cfg or StudyConfig()
    return libraries.select(
        F.col("id").alias("library_id"),
        clean_label("name").alias("library_name"),
        F.col("street_address").alias("library_street_address"),
        title_case("city", cfg.title_small_words).alias("library_city"),
        F.upper(collapse_whitespace("region")).alias("library_region"),
        digits_to_number("postal_code").alias("library_postal_code"),
    )


def clean_books(books: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Book catalogue with parsed date, price and pages and the book-length bucket."""
    cfg = cfg or StudyConfig()
    pages = parse_decimal("pages")
    return books.select(
        F.col("id").alias("book_id"),
        clean_label("title").alias("book_title"),
        strip_brackets("authors").alias("book_authors"),
        F.col("publisher").alias("book_publisher"),
        parse_leading_date("publishedDate").alias("published_date"),
        strip_brackets("categories").alias("book_categories"),
        parse_decimal("price").alias("book_price"),
        pages.alias("book_pages"),
        page_bucket(pages, cfg.page_buckets).alias("book_pages_range"),
    )


def clean_customers(customers: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Card holders with cleaned city and levels, shortened postal code and home-area flag.

    The postal code keeps the study's rule of dropping its last digit, which
    repairs a code exported as ``97212.0`` but shortens a clean ``97212``.
    """
    cfg = cfg or StudyConfig()
    postal = drop_last_digit(digits_to_number("zipcode"))
    return customers.select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        F.col("street_address").alias("customer_street_address"),
        title_case("city", cfg.title_small_words).alias("customer_city"),
        F.col("state").alias("customer_state"),
        postal.alias("customer_postal_code"),
        birth_year("birth_date").alias("customer_birth_date"),
        F.lower("gender").alias("customer_gender"),
        clean_label("education").alias("customer_education"),
        clean_label("occupation").alias("customer_occupation"),
        in_set_or_false(postal, cfg.home_postal_codes).alias("portland_postal_code"),
    )


def with_parsed_dates(rows: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
    """``rows`` with the date that each of ``texts`` leads with, by column name.

    A filter on a computed column computes it again at every mention.  Dates are
    costly to parse, so they come out of a generator, which runs once a row.
    """
    dates = F.struct(*[parse_leading_date(text).alias(name) for name, text in texts.items()])
    return rows.select("*", F.inline(F.array(dates)))


def checkout_dates(checkouts: DataFrame, cfg: StudyConfig | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsed loan dates, loan length, late flag and whether the row passes the date checks.

    A loan is valid when both dates parse, the return is not before the
    checkout, neither date lies after ``cfg.as_of`` and the checkout falls in
    ``cfg.study_year``.  Columns named in ``carry`` pass through unchanged.
    """
    cfg = cfg or StudyConfig()
    parsed = with_parsed_dates(checkouts, {"_out": F.col("date_checkout"), "_back": F.col("date_returned")})
    out, back = F.col("_out"), F.col("_back")
    diff = F.datediff(back, out)
    as_of = F.lit(cfg.as_of).cast("date")
    # A non-negative difference needs both dates, and puts the checkout no
    # later than the return, so the return bound also bounds the checkout.
    valid = (diff >= 0) & (back <= as_of) & (F.year(out) == cfg.study_year)
    return parsed.select(
        F.col("id").alias("book_id"),
        F.col("patron_id").alias("customer_id"),
        "library_id",
        out.alias("date_checkout"),
        back.alias("date_returned"),
        diff.alias("date_diff"),
        (diff > cfg.late_after_days).alias("late_return"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *carry,
    )
