"""Loan histories, return curves and recovered loans, compared with plain Python over the same rows."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from lendlens.operators.history import loan_history
from lendlens.operators.return_curves import due_loan_risks, return_curves
from lendlens.functions.cleaning import parse_entered_date
from lendlens.plans.catalog import JOBS
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_circulation import FOLDERS, clean, loans_of, rows_of

LAST = dt.date(2018, 12, 31)


def histories(loans):
    loans, mine, its = set(loans), defaultdict(list), defaultdict(list)
    for book, person, _, _, back, late in loans:
        mine[person].append((back, late))
        its[book].append((back, late))
    for loan in loans:
        known = [[late for back, late in own if back < loan[3]] for own in (mine[loan[1]], its[loan[0]])]
        yield (*loan, *[x for own in known for x in (sum(own), len(own) - sum(own))])


@FOLDERS
def test_loan_history(spark, scale):
    loans = [(x.book_id, x.customer_id, x.library_id, x.date_checkout, x.date_returned, x.late_return) for x in loans_of(spark, scale)]
    want = list(histories(loans))
    assert_same(JOBS["loan_history"](spark, data_dir(scale)), want)
    assert any(x[6] for x in want) and any(x[9] for x in want)


def test_a_return_on_the_day_of_checkout_is_not_known(spark):
    d = [dt.date(2018, 1, 1) + dt.timedelta(k) for k in range(60)]
    rows = [("b", "p", "x", d[0], d[40], True), ("b", "p", "y", d[40], d[41], False), ("b", "P", "x", d[41], d[42], False), ("b", "p", "x", d[42], d[43], False)]
    facts = spark.createDataFrame([*rows, *rows[:2]], "book_id string, customer_id string, library_id string, date_checkout date, date_returned date, late_return boolean")
    got = {x.date_checkout: tuple(x)[6:] for x in loan_history(facts).collect()}
    assert got == {d[0]: (0, 0, 0, 0), d[40]: (0, 0, 0, 0), d[41]: (0, 0, 1, 0), d[42]: (1, 1, 1, 1)}


def leading_date(text):
    found = re.match("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return found and dt.date(*map(int, found.groups()))
    except ValueError:
        return None


def followed(spark, scale):
    """Range, key, first day, whether it came back, and days, of each joined checkout of the year."""
    ids = {name: Counter(clean(x.id) for x in rows_of(spark, scale, name)) for name in ("libraries", "customers")}
    ranges = defaultdict(list)
    for x in JOBS["clean_books"](spark, data_dir(scale)).collect():
        ranges[x.book_id].append(x.book_pages_range)
    for x in rows_of(spark, scale, "checkouts"):
        book, person, library, back = (clean(v) for v in (x.id, x.patron_id, x.library_id, x.date_returned))
        out, day = leading_date(clean(x.date_checkout)), leading_date(back)
        if None in (book, person, library) or not out or out.year != 2018 or (back and (not day or day < out)):
            continue
        home = bool(day and day <= LAST)
        for bucket in ranges.get(book, []) * ids["libraries"][library] * ids["customers"][person]:
            yield bucket, (book, person, library), out, home, ((day if home else LAST) - out).days


def curve(loans):
    """Share out after each number of days at which a loan of the bucket came back."""
    days, share, found = Counter(loans), 1.0, []
    for day in sorted({d for home, d in days if home}):
        at_risk, back = sum(n for (_, d), n in days.items() if d >= day), days[True, day]
        share *= 1 - back / at_risk
        found.append((day, at_risk, back, share))
    return found


@FOLDERS
def test_return_curves_and_due_loans(spark, scale):
    loans, buckets = list(followed(spark, scale)), defaultdict(list)
    for bucket, _, _, home, days in loans:
        buckets[bucket].append((home, days))
    curves = {bucket: curve(own) for bucket, own in buckets.items()}
    assert_same(JOBS["loan_return_curves"](spark, data_dir(scale)), [(bucket, *x) for bucket, own in curves.items() for x in own])

    def share(bucket, day):
        return min([x[3] for x in curves[bucket] if x[0] <= day], default=1.0)

    want = [
        (*key, out, out + dt.timedelta(28), days, share(bucket, 28) / share(bucket, days))
        for bucket, key, out, home, days in loans
        if not home and days < 28
    ]
    assert_same(JOBS["due_loan_risks"](spark, data_dir(scale)), want)


def test_curves_where_all_came_back_or_none_did(spark):
    day = dt.date(2018, 12, 1)
    rows = [("a", True, 3), ("a", True, 5), ("b", False, 4), ("b", False, 30), (None, True, 2), (None, False, 2), (None, True, 28), (None, False, 9)]
    loans = spark.createDataFrame([("x", "y", "z", day, *r) for r in rows], "book_id string, customer_id string, library_id string, date_checkout date, book_pages_range string, returned boolean, days int")
    assert_same(return_curves(loans), [("a", 3, 2, 1, 0.5), ("a", 5, 1, 1, 0.0), (None, 2, 4, 1, 0.75), (None, 28, 1, 1, 0.0)])
    assert sorted((x.days_out, x.late_risk) for x in due_loan_risks(loans).collect()) == [(2, 0.0), (4, 1.0), (9, 0.0)]
    assert due_loan_risks(loans.limit(0)).count() == return_curves(loans.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text, day",
    [
        ("1818-03-05", "2018-03-05"), ("2118/3/5", "2018-03-05"), ("3/5/2018 noon", "2018-03-05"), ("2018-3-123", "2018-03-12"),
        ("2018-3/5", None), ("13/5/2018", None), ("2018-02-30", None), ("5.3.2018", None), ("3/5/18", None), ("x2018-03-05", None), (None, None),
        ("2018/03/05\nlate", "2018-03-05"), ("02/29/1916", "2016-02-29"),
    ],
)
def test_entered_dates(spark, text, day):
    got = spark.createDataFrame([(text,)], "x string").select(parse_entered_date("x").cast("string")).first()[0]
    assert got == day


def entered(text):
    """The date in any usual order, in this century, as text."""
    for pattern, order in ((r"\d\d(\d\d)-(\d\d?)-(\d\d?)", "123"), (r"\d\d(\d\d)/(\d\d?)/(\d\d?)", "123"), (r"(\d\d?)/(\d\d?)/\d\d(\d\d)", "312")):
        found = re.match(pattern, text or "", re.ASCII)
        if found:
            year, month, day = (int(found[int(k)]) for k in order)
            try:
                return dt.date(2000 + year, month, day)
            except ValueError:
                return None


@FOLDERS
def test_recovered_loan_facts(spark, scale):
    got = JOBS["recovered_loan_facts"](spark, data_dir(scale))
    assert got.columns == JOBS["loan_facts"](spark, data_dir(scale)).columns
    copies = {name: Counter(clean(x.id) for x in rows_of(spark, scale, name)) for name in ("libraries", "books", "customers")}
    want = []
    for x in JOBS["loan_quarantine"](spark, data_dir(scale)).collect():
        out, back = entered(clean(x.date_checkout)), entered(clean(x.date_returned))
        if x.reason.startswith("no_") or not out or not back or not out <= back <= dt.date.today() or out.year != 2018:
            continue
        book, person, library = clean(x.id), clean(x.patron_id), clean(x.library_id)
        n = copies["libraries"][library] * copies["books"][book] * copies["customers"][person]
        want += [(book, person, library, out, back, (back - out).days, (back - out).days > 28)] * n
    assert want
    assert_same(got, want, ["book_id", "customer_id", "library_id", "date_checkout", "date_returned", "date_diff", "late_return"])
