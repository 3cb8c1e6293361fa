"""Editions, digital picks, publishable loans and the history model, compared with plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np

from lendlens.operators.coverage import widest_reach
from lendlens.operators.editions import book_editions
from lendlens.operators.history_model import fit_logit, late_model_with_history, share_ahead
from lendlens.operators.publication import TRAITS, publishable_loans
from lendlens.plans.catalog import JOBS
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_circulation import FOLDERS, category_entries, clean, loans_of, rows_of
from tests.test_history import histories


def key(text):
    return "".join((text or "").lower().split())


def works(books):
    """Smallest id and size of each book's work, by merging sets of books."""
    groups, own = defaultdict(set), {}
    for book, title, authors in books:
        if book is not None:
            own[book] = {book}
            for author in category_entries(authors or ""):
                if key(title) and key(author):
                    groups[key(title), key(author)].add(book)
    for group in groups.values():
        merged = set().union(*[own[book] for book in group])
        for book in merged:
            own[book] = merged
    return [(book, min(work), len(work)) for book, work in own.items()]


@FOLDERS
def test_group_book_editions(spark, scale):
    want = works([(clean(x.id), clean(x.title), clean(x.authors)) for x in rows_of(spark, scale, "books")])
    assert_same(JOBS["group_book_editions"](spark, data_dir(scale)), want)


def test_editions_are_linked_through_others_but_not_by_title_alone(spark):
    books = [
        ("d", "The  Sea", "['Ann Lee', 'Bo']"), ("c", "the sea", "['bo', 'Cy']"), ("b", "THE SEA", "[CY]"), ("a", "the sea", "['Di']"),
        ("e", "Land", "['Bo']"), ("f", None, "['Bo']"), ("g", None, "['Bo']"), ("h", "land", None), ("i", "land", "['', ' ']"), ("j", "land", "[]"),
        ("e", "Isle", "['Ed']"), ("k", "isle", "['ED']"), ("k", "isle", "['ED']"), (None, "isle", "['Ed']"),
    ]
    got = book_editions(spark.createDataFrame(books, "id string, title string, authors string"))
    assert_same(got, works(books))
    assert {x.book_id: x.work_id for x in got.collect()} == dict(zip("abcdefghijk", "abbbefghije"))


def picks(pairs, most):
    readers, reached, everyone = defaultdict(set), set(), {person for _, person in pairs}
    for book, person in pairs:
        readers[book].add(person)
    for place in range(1, most + 1):
        if reached == everyone:
            return
        book = min(readers, key=lambda x: (-len(readers[x] - reached), x))
        new = len(readers[book] - reached)
        reached |= readers[book]
        yield place, book, len(readers[book]), new, len(reached) / len(everyone)


@FOLDERS
def test_digital_edition_picks(spark, scale):
    late = [(x.book_id, x.customer_id) for x in loans_of(spark, scale) if x.customer_education == "college" and x.late_return]
    assert_same(JOBS["digital_edition_picks"](spark, data_dir(scale)), list(picks(late, 20)))


def test_picks_end_once_everyone_is_reached(spark):
    pairs = [("b", 1), ("b", 2), ("a", 2), ("a", 3), ("c", 3), ("c", 3), ("d", 1)]
    for rows, most in ((pairs, 20), (pairs, 1), ([], 20)):
        assert_same(widest_reach(spark.createDataFrame(rows, "book_id string, customer_id int"), most), list(picks(rows, most)))


def published(loans, least):
    """Loans by rounds, each hiding one more trait of those left."""
    left = []
    for x in loans:
        decade = None if x["customer_birth_date"] is None else x["customer_birth_date"] // 10 * 10
        traits = [x["customer_gender"], decade, x["customer_occupation"], x["customer_education"], x["portland_postal_code"]]
        left.append((traits, x["customer_id"], (x["book_pages"], x["book_categories"], x["date_checkout"].month, x["date_diff"], x["late_return"])))
    for hidden in range(6):
        people = defaultdict(set)
        for traits, person, _ in left:
            traits[:hidden] = [None] * hidden
            people[tuple(traits)].add(person)
        yield from ((*traits, *rest) for traits, _, rest in left if len(people[tuple(traits)]) >= least)
        left = [x for x in left if len(people[tuple(x[0])]) < least]


@FOLDERS
def test_publishable_loan_facts(spark, scale):
    want = list(published([x.asDict() for x in loans_of(spark, scale)], 10))
    assert_same(JOBS["publishable_loan_facts"](spark, data_dir(scale)), want)


def test_every_number_of_hidden_traits(spark):
    columns = "customer_id int, customer_gender string, customer_birth_date bigint, customer_occupation string, customer_education string, portland_postal_code boolean"
    people = [
        (1, "f", 1980, "a", "x", True), (2, "f", 1985, "a", "x", True), (3, "m", 1981, "a", "x", True), (4, None, 1982, "a", "x", True), (5, "f", 1970, "b", "x", True),
        (6, "m", 1961, "b", "x", True), (7, "m", None, "c", "y", False), (8, "f", 1950, "d", "y", False), (9, "f", 1950, "d", "z", True), (10, "f", 1950, "d", None, None),
    ]
    loans = [(*p, 300.0 + p[0], "art", dt.date(2018, 5, 1), 3, False) for p in [*people, people[9], people[4]]]
    for rows in (loans, loans[:-3], loans[:1], []):
        facts = spark.createDataFrame(rows, columns + ", book_pages double, book_categories string, date_checkout date, date_diff int, late_return boolean")
        got = publishable_loans(facts, 2)
        assert got.columns[:5] == list(TRAITS)
        assert_same(got, list(published([x.asDict() for x in facts.collect()], 2)))


def logit(x, y):
    """Log-odds weights by Newton's method, row by row."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.pinv((x.T * (p * (1 - p))) @ x) @ (x.T @ (y - p))
    return w


def test_late_model_with_history(spark):
    split = JOBS["train_test_split"](spark, data_dir("sf0.01")).collect()
    loan = lambda x: (x.book_id, x.customer_id, x.library_id, x.date_checkout, x.date_returned)
    known = {x[:5]: x[6:] for x in histories([(*loan(x), x.late_return) for x in split])}
    rows = [(x.is_test, x.late_return, 1.0, x.book_pages / 1000, *known[loan(x)]) for x in split if x.book_pages is not None]
    train, test = (np.array([x[1:] for x in rows if x[0] == which], float) for which in (False, True))
    want = []
    for model, last in (("pages", 3), ("pages_history", 7)):
        p = 1 / (1 + np.exp(-test[:, 1:last] @ logit(train[:, 1:last], train[:, 0])))
        late, other = np.round(p[test[:, 0] == 1], 12), np.sort(np.round(p[test[:, 0] == 0], 12))
        auc = (np.searchsorted(other, late) + np.searchsorted(other, late, "right")).sum() / 2 / len(late) / len(other)
        want.append((model, len(train), len(test), float(auc), float(-np.log(np.where(test[:, 0] == 1, p, 1 - p)).mean())))
    assert_same(JOBS["late_model_with_history"](spark, data_dir("sf0.01")), want)


def test_fits_with_dependent_predictors_and_without_a_maximum(spark):
    rows = [(x, 2 * x + 1, 7, n, k) for x, n, k in ((0, 10, 2), (1, 10, 5), (3, 10, 6))]
    counts = spark.createDataFrame(rows, "x int, twice int, same int, n int, k int")
    one, both = (counts.select(fit_logit(counts, names)).collect() for names in (["x"], ["x", "twice", "same"]))
    assert np.allclose(one, both, atol=1e-7)
    w = logit(np.array([[1, x] for x, *_, n, _ in rows for _ in range(n)], float), np.array([i < k for *_, n, k in rows for i in range(n)], float))
    assert np.allclose([x for x, in one], [w[0] + w[1] * x for x, *_ in rows], atol=1e-7)
    for apart in ([(0, 5, 0), (1, 5, 5)], [(0, 5, 0), (1, 5, 2)], [(0, 5, 5)], []):
        assert fit_logit(spark.createDataFrame(apart, "x int, n int, k int"), ["x"]) is None


def test_pairs_in_order(spark):
    scores = [(0.1, 4, 1), (0.3, 2, 2), (0.3, 3, 0), (0.7, 1, 1), (0.7, 5, 2)]
    late, other = ([s for s, n, k in scores for _ in range(m(n, k))] for m in (lambda n, k: k, lambda n, k: n - k))
    want = sum((a > b) + (a == b) / 2 for a in late for b in other) / len(late) / len(other)
    assert math.isclose(share_ahead(spark.createDataFrame(scores, "score double, n int, k int")), want)
    assert share_ahead(spark.createDataFrame(scores[1:2], "score double, n int, k int")) is None


def test_both_models_are_listed_without_loans(spark):
    split = JOBS["train_test_split"](spark, data_dir("sf0.001"))
    assert_same(late_model_with_history(split.limit(0)), [("pages", 0, 0, None, None), ("pages_history", 0, 0, None, None)])
    assert Counter(x.auc for x in late_model_with_history(split.where("is_test")).collect()) == {None: 2}
