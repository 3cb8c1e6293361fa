"""Reports on circulation, categories and the backtest, compared with plain Python over the same loans."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from lendlens.operators.categories import tidy_categories
from lendlens.operators.circulation import factor_strength, loan_limits, peak_copies_out, return_partners
from lendlens.plans.catalog import JOBS
from lendlens.plans.study import LoanStudy
from tests.compare import assert_same
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def loans_of(spark, scale):
    return LoanStudy(spark, data_dir(scale)).facts().collect()


def clean(value):
    value = (value or "").strip(" \t")
    return None if value in ("", "NA") else value


def rows_of(spark, scale, name):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").collect()


@FOLDERS
def test_peak_copies_out(spark, scale):
    out, loans = defaultdict(Counter), Counter()
    for book, _, library, first, last in {(x.book_id, x.customer_id, x.library_id, x.date_checkout, x.date_returned) for x in loans_of(spark, scale)}:
        loans[library, book] += 1
        for k in range((last - first).days + 1):
            out[library, book][first + dt.timedelta(k)] += 1
    want = []
    for key, days in out.items():
        most = max(days.values())
        want.append((*key, loans[key], most, min(day for day, n in days.items() if n == most)))
    assert_same(JOBS["peak_copies_out"](spark, data_dir(scale)), want)


def test_a_copy_is_out_on_its_last_day(spark):
    d = [dt.date(2018, 1, k) for k in range(1, 9)]
    rows = [("b", "p", "x", d[1], d[3]), ("b", "p", "x", d[1], d[3]), ("b", "q", "x", d[3], d[3]), ("b", "r", "x", d[4], d[5])]
    facts = spark.createDataFrame(rows, "book_id string, customer_id string, library_id string, date_checkout date, date_returned date")
    assert [tuple(x) for x in peak_copies_out(facts).collect()] == [("x", "b", 3, 2, d[3])]


def limits(loans):
    days = defaultdict(list)
    for bucket, diff in loans:
        if bucket is not None:
            days[bucket].append(diff)
    target = days.get("200-400")
    for bucket, own in days.items():
        limit = 28
        while target and sum(x > limit for x in own) * len(target) > len(own) * sum(x > 28 for x in target):
            limit += 1
        now = sum(x > 28 for x in own)
        yield bucket, len(own), now, limit if target else None, sum(x > limit for x in own) if target else None


@FOLDERS
def test_page_based_loan_limits(spark, scale):
    want = list(limits((x.book_pages_range, x.date_diff) for x in loans_of(spark, scale)))
    assert_same(JOBS["page_based_loan_limits"](spark, data_dir(scale)), want)


def test_loan_limits_where_shares_are_equal_and_without_a_target(spark):
    short, long = [("200-400", 29), ("200-400", 5), ("200-400", 6)], [(">1000", k) for k in (1, 1, 33, 33, 40, 50)]
    for loans in ([*short, *long], long, [*short[1:], *long], [*short, (">1000", 2)], []):
        facts = spark.createDataFrame(loans, "book_pages_range string, date_diff int")
        assert_same(loan_limits(facts), list(limits(loans)))
    # Two of six longer loans above 33 days are the target of one in three exactly.
    assert dict((x[0], x[3]) for x in limits([*short, *long])) == {"200-400": 28, ">1000": 33}


@FOLDERS
def test_return_partner_branches(spark, scale):
    def zips(name, column):
        out = defaultdict(list)
        for row in rows_of(spark, scale, name):
            found = re.search("[0-9]{5}", clean(row[column]) or "")
            out[clean(row["id"])].append(found[0] if found else None)
        return out

    branches = {library: own[0] for library, own in zips("libraries", "postal_code").items()}
    people, pairs = zips("customers", "zipcode"), defaultdict(list)
    # A loan fact stands for one row of its card holder; count each holder row once per distinct loan.
    loans = Counter((x.customer_id, x.library_id, x.late_return) for x in loans_of(spark, scale))
    for (person, library, late), n in loans.items():
        codes = people[person]
        for code in codes:
            for home, its in branches.items():
                if code is not None and its == code != branches[library]:
                    pairs[library, home] += [late] * (n // len(codes))
    want = [(*key, len(x), sum(x), sum(x) / len(x)) for key, x in pairs.items()]
    assert_same(JOBS["return_partner_branches"](spark, data_dir(scale)), want)


def test_branches_with_one_postal_code_both_count(spark):
    loans = spark.createDataFrame(
        [("a", True, "97001", "97002"), ("a", False, None, "97002"), ("a", True, "97001", "97001"), ("b", True, "97002", None)],
        "library_id string, late_return boolean, library_zip5 string, customer_zip5 string",
    )
    branches = spark.createDataFrame([("a", "97001"), ("b", "97002"), ("c", "OR 97002"), ("d", None)], "id string, postal_code string")
    assert_same(return_partners(loans, branches), [("a", "b", 2, 1, 0.5), ("a", "c", 2, 1, 0.5)])


def strengths(loans, factors):
    for factor in factors:
        own = [(x[factor], x["late_return"]) for x in loans if x[factor] is not None]
        n, levels, late = len(own), Counter(x for x, _ in own), sum(y for _, y in own)
        if not 0 < late < n:
            yield factor, n, len(levels), None, None
            continue
        cells, chi = Counter(own), 0.0
        for level, size in levels.items():
            for outcome, total in ((True, late), (False, n - late)):
                expected = size * total / n
                chi += (cells[level, outcome] - expected) ** 2 / expected
        yield factor, n, len(levels), chi, math.sqrt(max(chi / n - (len(levels) - 1) / (n - 1), 0))


@FOLDERS
def test_late_factor_strength(spark, scale):
    factors = ("book_pages_range", "book_categories", "book_publisher", "customer_education")
    factors += ("customer_occupation", "customer_gender", "portland_postal_code", "library_id")
    assert_same(JOBS["late_factor_strength"](spark, data_dir(scale)), list(strengths(loans_of(spark, scale), factors)))


def test_factor_strength_without_levels_or_outcomes(spark):
    rows = [(True, "a", None, "x"), (False, "a", None, None), (True, "b", None, "y")]
    facts = spark.createDataFrame(rows, "late_return boolean, f string, g string, h string")
    assert_same(factor_strength(facts, ("f", "g", "h")), list(strengths([x.asDict() for x in facts.collect()], ("f", "g", "h"))))


@FOLDERS
def test_late_by_checkout_hour(spark, scale):
    scans, hours = {}, defaultdict(list)
    for row in rows_of(spark, scale, "checkout_times"):
        found = re.match(r"(\d{4}-\d\d-\d\d)[ T](\d\d):(\d\d)", clean(row.scanned_at) or "", re.ASCII)
        if found and int(found[2]) < 24 and int(found[3]) < 60:
            key = (clean(row.id), clean(row.patron_id), clean(row.library_id), found[1])
            scans[key] = min(int(found[2]), scans.get(key, 24))
    for x in loans_of(spark, scale):
        hours[scans.get((x.book_id, x.customer_id, x.library_id, str(x.date_checkout)))].append(x.late_return)
    want = [(hour, len(late), sum(late) / len(late)) for hour, late in hours.items()]
    assert_same(JOBS["late_by_checkout_hour"](spark, data_dir(scale)), want)
    assert len(want) > 5 and sum(x[1] for x in want) == len(loans_of(spark, scale))


def fitted(rows):
    """Intercept and slope by Newton's method, row by row; none without a finite maximum."""
    late, other = ([x for x, y in rows if y == outcome] for outcome in (True, False))
    if not late or not other or min(late) >= max(other) or min(other) >= max(late):
        return None
    a = b = 0.0
    for _ in range(60):
        g0 = g1 = h00 = h01 = h11 = 0.0
        for x, y in rows:
            p = 1 / (1 + math.exp(-a - b * x))
            g0, g1 = g0 + y - p, g1 + (y - p) * x
            h00, h01, h11 = h00 + p * (1 - p), h01 + p * (1 - p) * x, h11 + p * (1 - p) * x * x
        d = h00 * h11 - h01 * h01
        a, b = a + (h11 * g0 - h01 * g1) / d, b + (h00 * g1 - h01 * g0) / d
    return a, b


def test_late_model_backtest(spark):
    loans = [(x.date_checkout, x.book_pages, x.late_return) for x in loans_of(spark, "sf0.001") if x.book_pages is not None]
    want = []
    for month in sorted({day.month for day, *_ in loans}):
        first = dt.date(2018, month, 1)
        train = [(x, y) for day, x, y in loans if (first - day).days > 28]
        test, model = [(x, y) for day, x, y in loans if day.month == month], fitted(train)
        mean = auc = None
        if model:
            scores = [(1 / (1 + math.exp(-model[0] - model[1] * x)), y) for x, y in test]
            late, other = ([s for s, y in scores if y == outcome] for outcome in (True, False))
            mean = sum(s for s, _ in scores) / len(scores)
            auc = sum((a > b) + (a == b) / 2 for a in late for b in other) / len(late) / len(other) if late and other else None
        want.append((month, len(train), len(test), sum(y for _, y in test) / len(test), mean, auc))
    assert_same(JOBS["late_model_backtest"](spark, data_dir("sf0.001")), want)
    assert want[0][1] == 0 and want[-1][5] is not None


def category_entries(text):
    found, k = [], 0
    while k < len(text):
        end = text.find(text[k], k + 1) if text[k] in "'\"" else -1
        if end >= 0:
            found.append(text[k + 1 : end])
            k = end
        k += 1
    return found or [text.replace("[", "").replace("]", "")]


def tidy(books):
    entries = [(book, x) for book, text in books if text is not None for x in category_entries(text)]
    votes = defaultdict(Counter)
    for _, x in entries:
        votes["".join(x.lower().split())][" ".join(x.split())] += 1
    names = {key: min(own, key=lambda x: (-own[x], x)) for key, own in votes.items()}
    return {(book, names["".join(x.lower().split())]) for book, x in entries if x.split()}


@FOLDERS
def test_tidy_book_categories(spark, scale):
    want = tidy([(clean(x.id), clean(x.categories)) for x in rows_of(spark, scale, "books")])
    assert_same(JOBS["tidy_book_categories"](spark, data_dir(scale)), list(want))


def test_category_lists_with_odd_quotes(spark):
    texts = ["['Art', \"Kid's  art\"]", "['art' 'ART']", "[Art]", "[]", None, "['Open, 'x']", "['one", "\" 'two'", "['', ' ']", "['KIDS ART', \"kid's art\"]", "É 'é'"]
    books = list(enumerate(texts))
    got = tidy_categories(spark.createDataFrame([(str(k), x, "c") for k, x in books], "id string, categories string, category string"))
    assert_same(got, [(str(k), x) for k, x in tidy(books)])
