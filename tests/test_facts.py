"""Loan facts and the quarantine on small hand-built exports, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.operators.dimensions import checkout_dates
from lendlens.operators.facts import loan_facts, loan_quarantine, orphan_checkouts
from lendlens.sources.exports import REQUIRED_COLUMNS, normalize

CFG = StudyConfig(as_of=dt.date(2024, 1, 1))


def tables(spark):
    lib = [("L1", "Main  Library", "1 A St", "port of the bay", " or ", "#97212"), ("L2", "b", None, None, None, None)]
    # made-up books: one id twice, one with padding
    books = [
        ("B1", "The  Book", "['A']", "P", "2001-5-7", "['Fiction']", "$12", "320"),
        ("B2", None, "[]", None, "2001", None, "12.5", "1001"),
        ("B2", "again", None, None, None, None, None, "150"),
        (" B3 ", "x", None, None, None, None, None, "NA"),
    ]
    custs = [
        ("C1", "N", None, "lake  alder", "OR", "97212.0", "1984-06-01", "Female", "High  School", "Sales"),
        ("C2", None, None, None, None, None, "unknown", None, None, None),
    ]
    # made-up checkouts: repeats, null keys, unmatched keys, bad and out-of-range dates
    ck = [
        ("B1", "C1", "L1", "2018-01-05", "2018-02-10"),
        ("B1", "C1", "L1", "2018-01-05", "2018-02-10"),
        ("B2", "C1", "L1", "2018-1-5", "2018-01-05"),
        ("B3", "C2", "L2", " 2018-03-01 ", "2018-03-29"),
        (None, "C1", "L1", "2018-01-05", "2018-01-06"),
        ("B1", "C9", "L1", "2018-01-05", "2018-01-06"),
        ("B1", "C1", "unknown", "2018-01-05", "2018-01-06"),
        ("B1", "C1", "L1", "2018/01/05", "2018-01-06"),
        ("B1", "C1", "L1", "2018-01-05", None),
        ("B1", "C1", "L1", "2018-01-05", "2017-12-31"),
        ("B1", "C1", "L1", "2018-12-30", "2109-01-01"),
        ("B1", "C1", "L1", "1817-01-05", "2017-01-06"),
        ("B1", "C1", "NA", "2018-01-05", "2018-01-06"),
    ]
    raw = {
        "libraries": spark.createDataFrame(lib, ", ".join(f"{c} string" for c in REQUIRED_COLUMNS["libraries"])),
        "books": spark.createDataFrame(books, ", ".join(f"{c} string" for c in REQUIRED_COLUMNS["books"])),
        "customers": spark.createDataFrame(custs, ", ".join(f"{c} string" for c in REQUIRED_COLUMNS["customers"])),
        "checkouts": spark.createDataFrame(ck, ", ".join(f"{c} string" for c in REQUIRED_COLUMNS["checkouts"])),
    }
    return raw, {n: normalize(n, df) for n, df in raw.items()}


def test_loan_facts_rows(spark):
    _, t = tables(spark)
    facts = loan_facts(t, CFG).collect()
    keys = sorted(((r["book_id"], r["customer_id"], r["date_diff"], r["book_pages_range"]) for r in facts), key=str)
    assert keys == sorted([
        ("B1", "C1", 36, "200-400"), ("B1", "C1", 36, "200-400"),
        ("B2", "C1", 0, ">1000"), ("B2", "C1", 0, None),
        ("B3", "C2", 28, None),
    ], key=str)
    b1 = [r for r in facts if r["book_id"] == "B1"][0]
    assert b1["late_return"] is True and b1["book_price"] is None and b1["library_city"] == "Port of the Bay"
    assert b1["customer_postal_code"] == 97212 and b1["portland_postal_code"] is True
    assert b1["customer_education"] == "high school" and b1["library_region"] == "OR"
    c2 = [r for r in facts if r["customer_id"] == "C2"][0]
    assert c2["portland_postal_code"] is False and c2["late_return"] is False


def test_every_checkout_is_a_fact_or_quarantined(spark):
    raw, t = tables(spark)
    q = loan_quarantine(raw["checkouts"], t, CFG)
    reasons = sorted(r["reason"] for r in q.collect())
    assert reasons == sorted([
        "no_book", "no_customer", "no_library", "bad_checkout", "bad_return",
        "returned_before_checkout", "after_as_of", "not_2018", "no_library",
    ])
    facts_sources = loan_facts({**t, "checkouts": t["checkouts"]}, CFG, carry=()).count()
    # B2 matches two book rows, so its one checkout yields two facts.
    assert q.count() + facts_sources - 1 == raw["checkouts"].count()


def test_orphans(spark):
    _, t = tables(spark)
    got = {r["key_kind"]: (r["null_rows"], r["unmatched_rows"], r["unmatched_keys"]) for r in orphan_checkouts(t).collect()}
    assert got == {"library": (1, 1, 1), "book": (1, 0, 0), "customer": (0, 1, 1)}


def _dates_parsed(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(")


def test_each_date_is_parsed_once_a_row(spark, tmp_path):
    """Parsing dates is the costliest step over checkouts, so filters on dates don't repeat it."""
    columns = "id string, patron_id string, library_id string, date_checkout string, date_returned string"
    spark.createDataFrame([("b", "c", "l", "2018-01-02", "2018-01-05")], columns).write.parquet(f"{tmp_path}/checkouts")
    checkouts = spark.read.parquet(f"{tmp_path}/checkouts")
    known = {name: spark.createDataFrame([(key,)], "id string") for name, key in (("libraries", "l"), ("books", "b"), ("customers", "c"))}
    assert _dates_parsed(checkout_dates(checkouts).where("valid")) == 2
    assert _dates_parsed(loan_quarantine(checkouts, known)) == 2


def test_fewer_columns_give_the_same_loans(spark):
    """A repeated id still repeats its loans, and an unknown or missing one drops them, if nothing else of its table is read."""
    _, exports = tables(spark)
    whole = loan_facts(exports, CFG)
    for columns in (("customer_education", "late_return"), ("book_pages", "book_id"), ("library_name",), ("customer_id", "date_diff")):
        some = loan_facts(exports, CFG, columns=columns)
        assert some.columns == list(columns)
        assert sorted(some.collect(), key=repr) == sorted(whole.select(*columns).collect(), key=repr)
