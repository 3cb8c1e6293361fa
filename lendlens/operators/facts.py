"""The loan facts table and the checks around it.

Loan facts join each valid checkout to its branch, book and card holder.
Keys compare exactly after normalizing; a null or unmatched key drops the
row, and a repeated checkout row or dimension id multiplies rows, as in the
original study.  The date checks run on the checkouts before any join, so
the joins only carry valid loans.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.functions.cleaning import normalize_text, parse_entered_date
from lendlens.operators.components import written
from lendlens.operators.dimensions import (
    LIBRARY_COLUMNS,
    checkout_dates,
    clean_books,
    clean_customers,
    clean_libraries,
    with_parsed_dates,
)
from lendlens.operators.joins import broadcast_if_small, join_ids
from lendlens.sources.exports import REQUIRED_COLUMNS, check_columns

LOAN_FACT_COLUMNS: tuple[str, ...] = (
    "customer_id", "customer_name", "customer_street_address", "customer_city",
    "customer_state", "customer_postal_code", "customer_birth_date", "customer_gender",
    "customer_education", "customer_occupation",
    "book_id", "book_title", "book_authors", "book_publisher", "published_date",
    "book_categories", "book_price", "book_pages",
    "library_id", "date_checkout", "date_returned",
    "library_name", "library_street_address", "library_city", "library_region",
    "library_postal_code",
    "date_diff", "late_return", "book_pages_range", "portland_postal_code",
)

QUARANTINE_REASONS: tuple[str, ...] = (
    "no_library", "no_book", "no_customer", "bad_checkout", "bad_return",
    "returned_before_checkout", "after_as_of", "not_2018",
)

#: Columns of a book that are wider than all that is usually read of a card holder.
WIDE_BOOK_COLUMNS = {"book_title", "book_authors", "book_publisher", "book_categories"}

#: Keys of a checkout: what they name, their column, and the table that they are the ids of.
KEY_KINDS = (("library", "library_id", "libraries"), ("book", "id", "books"), ("customer", "patron_id", "customers"))
#: The most keys without a row that are sent to every task, some tens of megabytes.
MAX_UNKNOWN_KEYS = 1_000_000


def loan_facts(
    tables: Mapping[str, DataFrame],
    cfg: StudyConfig | None = None,
    carry: tuple[str, ...] = (),
    together: str | None = None,
    columns: tuple[str, ...] = LOAN_FACT_COLUMNS,
) -> DataFrame:
    """Valid loans of the study year joined to cleaned branches, books and card holders.

    ``tables`` holds the normalized exports.  Branches are a small fixed table
    and are broadcast after a size check; books and card holders grow with the
    data and are left to the optimizer.  Books, the widest, are joined after card
    holders, so that no shuffle carries titles and authors, and the loans of a
    book lie together, where its values take little room once written.  Where only
    their narrow columns are read, they are joined before.  Branches
    come last, so that no shuffle carries their names and addresses.  Checkout columns named in ``carry``
    are appended to the output.  ``together`` names a column whose equal values
    are brought into few partitions, for writing.  With ``columns``, only those
    are returned, and loans don't move for a table of which none is read.
    """
    cfg = cfg or StudyConfig()
    for name in REQUIRED_COLUMNS:
        check_columns(name, tables[name])
    loans = (
        checkout_dates(tables["checkouts"], cfg, carry)
        .where(F.col("valid"))
        .drop("valid")
    )
    libraries = broadcast_if_small(clean_libraries(tables["libraries"], cfg), size_of=tables["libraries"])
    books = clean_books(tables["books"], cfg)
    customers = clean_customers(tables["customers"], cfg)
    joined, moving = loans, []
    if not set(columns) & set(LIBRARY_COLUMNS[1:]):
        joined = joined.join(libraries.select("library_id"), "library_id", "inner")
    for table, key, exported in ((customers, "customer_id", "patron_id"), (books, "book_id", "id")):
        if set(columns) & (set(table.columns) - {key}):
            moving.append((table, key))
        else:
            joined = join_ids(joined, table.select(key), tables["checkouts"].select(F.col(exported).alias(key)))
    if not set(columns) & WIDE_BOOK_COLUMNS:
        moving.reverse()
    for table, key in moving:
        joined = joined.join(table, key, "inner")
    if together:
        # Rebalancing gives a value few partitions, yet splits a very large one over tasks.
        joined = joined.hint("rebalance", together)
    if set(columns) & set(LIBRARY_COLUMNS[1:]):
        joined = joined.join(libraries, "library_id", "inner")
    return joined.select(*columns, *carry)


def recovered_loan_facts(tables: Mapping[str, DataFrame], cfg: StudyConfig | None = None) -> DataFrame:
    """Loan facts of the checkouts that fail the date checks only for how their dates were written.

    Their dates are read anew, in any usual order and in this century, and must
    then pass all checks.  Missing dates stay missing.
    """
    cfg = cfg or StudyConfig()
    written = ("written_checkout", "written_return")
    checkouts = tables["checkouts"].withColumns({written[0]: F.col("date_checkout"), written[1]: F.col("date_returned")})
    failed = checkout_dates(checkouts, cfg, written).where(~F.col("valid"))
    again = failed.select(
        F.col("book_id").alias("id"),
        F.col("customer_id").alias("patron_id"),
        "library_id",
        parse_entered_date(written[0]).cast("string").alias("date_checkout"),
        parse_entered_date(written[1]).cast("string").alias("date_returned"),
    )
    return loan_facts({**tables, "checkouts": again}, cfg)


def _unknown_keys(checkouts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Checkout rows (``n``) per ``key_kind`` and normalized ``key`` that names no row of its table, null included.

    Rows are counted per key first: the tables are compared with keys, not with every checkout.
    """
    keys = F.array(*[F.struct(F.lit(kind).alias("key_kind"), normalize_text(key).alias("key")) for kind, key, _ in KEY_KINDS])
    keys = checkouts.select(F.inline(keys)).groupBy("key_kind", "key").agg(F.count("*").alias("n"))
    known = [tables[name].select(F.lit(kind).alias("key_kind"), F.col("id").alias("key")) for kind, _, name in KEY_KINDS]
    return keys.join(reduce(DataFrame.union, known), ["key_kind", "key"], "left_anti")


def with_key_matches(checkouts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``has_library``, ``has_book`` and ``has_customer`` to checkouts, whose keys are compared normalized.

    The few keys that name no row are found once; checkouts are then only
    compared with those, and don't move unless there are very many.
    """
    unknown = written(_unknown_keys(checkouts, tables).where(F.col("key").isNotNull()).select("key_kind", "key"), "unknown-keys")
    out, flags = checkouts, []
    for kind, key, _ in KEY_KINDS:
        of_kind = unknown.where(F.col("key_kind") == kind).select(F.col("key").alias(f"unknown_{kind}"))
        of_kind = broadcast_if_small(of_kind, MAX_UNKNOWN_KEYS)
        out = out.join(of_kind, normalize_text(checkouts[key]) == of_kind[f"unknown_{kind}"], "left")
        flags.append((normalize_text(key).isNotNull() & F.col(f"unknown_{kind}").isNull()).alias(f"has_{kind}"))
    return out.select(*checkouts.columns, *flags)


def loan_quarantine(
    raw_checkouts: DataFrame, tables: Mapping[str, DataFrame], cfg: StudyConfig | None = None
) -> DataFrame:
    """Every checkout row that yields no loan fact, with the first reason it fails.

    ``raw_checkouts`` is the export as stored; its five columns come back
    unchanged.  Keys and dates are judged on normalized values, and dates are
    only read after the joins, which then don't carry them twice.
    """
    cfg = cfg or StudyConfig()
    check_columns("checkouts", raw_checkouts)
    raw_cols = REQUIRED_COLUMNS["checkouts"]
    raw = raw_checkouts.select(*[F.col(c).cast("string").alias(c) for c in raw_cols])
    dates = {"out": normalize_text("date_checkout"), "back": normalize_text("date_returned")}
    flagged = with_parsed_dates(with_key_matches(raw, tables), dates)
    out, back = F.col("out"), F.col("back")
    as_of = F.lit(cfg.as_of).cast("date")
    reason = (
        F.when(~F.col("has_library"), "no_library")
        .when(~F.col("has_book"), "no_book")
        .when(~F.col("has_customer"), "no_customer")
        .when(out.isNull(), "bad_checkout")
        .when(back.isNull(), "bad_return")
        .when(F.datediff(back, out) < 0, "returned_before_checkout")
        .when((out > as_of) | (back > as_of), "after_as_of")
        .when(F.year(out) != cfg.study_year, "not_2018")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*raw_cols, "reason")
    )


def orphan_checkouts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per key kind: checkout rows with a null key, with an unmatched key, and distinct unmatched keys."""
    keys = _unknown_keys(tables["checkouts"], tables)
    unmatched = F.col("key").isNotNull()
    counts = keys.groupBy("key_kind").agg(
        F.sum(F.when(~unmatched, F.col("n"))).alias("null_rows"),
        F.sum(F.when(unmatched, F.col("n"))).alias("unmatched_rows"),
        F.count("key").alias("unmatched_keys"),
    )
    named = keys.sparkSession.createDataFrame([(kind,) for kind, *_ in KEY_KINDS], "key_kind string")
    return named.join(counts, "key_kind", "left").na.fill(0)


def duplicate_dimension_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Ids occurring in two or more rows of branches, books or card holders.

    Values compare exactly, as stored.  ``loans`` counts checkout rows whose
    raw key equals the id; the checkouts are aggregated per key first, so the
    join only sees one row per key.
    """
    checkouts = raw["checkouts"]
    link = {"libraries": "library_id", "books": "id", "customers": "patron_id"}
    parts = []
    for name, key in link.items():
        df = raw[name]
        dup = df.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
        distinct_rows = df.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("distinct_rows"))
        loans = (
            checkouts.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("id"))
            .agg(F.count(F.lit(1)).alias("loans"))
        )
        parts.append(
            dup.join(distinct_rows, "id", "inner")
            .join(loans, "id", "left")
            .select(
                F.lit(name).alias("table_name"),
                F.col("id").cast("string").alias("id"),
                "rows",
                "distinct_rows",
                F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
