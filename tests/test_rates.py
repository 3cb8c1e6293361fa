"""Late-rate reports over small loan facts built here, checked against plain Python counts."""

import datetime as dt
from collections import defaultdict

import pytest

from lendlens.config import StudyConfig
from lendlens.operators import rates

SCHEMA = (
    "customer_id string, customer_name string, customer_birth_date bigint, library_id string, "
    "book_price double, date_checkout date, date_diff int, late_return boolean"
)


def _loan(cust, lib, price, out, days, born=1980, name=None):
    return (cust, name or f"name {cust}", born, lib, price, out, days, days > 28)


# Made-up loans: a heavy holder, a holder with too few loans, a null price,
# a price on a band edge, a negative price, an unknown birth year and loans
# on the 28-day limit and just past it.
ROWS = [
    _loan("c1", "L1", 10.0, dt.date(2018, 1, 1), 29),
    _loan("c1", "L2", 9.99, dt.date(2018, 1, 2), 40),
    _loan("c1", "L1", None, dt.date(2018, 1, 3), 28),
    _loan("c1", "L3", 25.5, dt.date(2018, 1, 7), 10),
    _loan("c1", "L2", -3.0, dt.date(2018, 3, 4), 60),
    _loan("c1", "L2", 0.0, dt.date(2018, 5, 6), 29),
    _loan("c2", "L1", 15.0, dt.date(2018, 6, 1), 100, born=None),
    _loan("c2", "L1", 15.0, dt.date(2018, 6, 1), 100, born=None),
    _loan("c3", "L3", 99.0, dt.date(2018, 12, 31), 5, born=2000),
    _loan("c3", "L3", 99.0, dt.date(2018, 12, 30), 1, born=2000),
    _loan("c3", "L3", 99.0, dt.date(2018, 12, 29), 2, born=2000),
    _loan("c3", "L1", 99.0, dt.date(2018, 12, 28), 30, born=2000),
    _loan("c3", "L2", 99.0, dt.date(2018, 12, 27), 31, born=2000),
]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _rates_by(key_of):
    groups = defaultdict(list)
    for r in ROWS:
        groups[key_of(r)].append(r[7])
    return {k: (len(v), sum(v) / len(v)) for k, v in groups.items()}


def _same(got, want):
    assert set(got) == set(want)
    for k, (n, share) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(share), k


def _as_dict(df, key):
    return {r[key]: (r["number_of_checkouts"], r["proportion_late"]) for r in df.collect()}


def test_weekday_is_iso(facts):
    got = _as_dict(rates.late_by_weekday(facts), "checkout_weekday")
    _same(got, _rates_by(lambda r: r[5].isoweekday()))
    assert set(got) <= set(range(1, 8))


def test_price_bands(facts):
    df = rates.late_by_price_band(facts, StudyConfig(price_band_width=10.0))
    rows = df.collect()
    want = _rates_by(lambda r: None if r[4] is None else float((r[4] // 10) * 10))
    _same({r["price_band_low"]: (r["number_of_checkouts"], r["proportion_late"]) for r in rows}, want)
    for r in rows:
        if r["price_band_low"] is None:
            assert r["price_band_high"] is None
        else:
            assert r["price_band_high"] == r["price_band_low"] + 10.0
    assert -10.0 in want and 10.0 in want and 0.0 in want


def test_borrower_age(facts):
    got = _as_dict(rates.late_by_borrower_age(facts), "age_at_checkout")
    _same(got, _rates_by(lambda r: None if r[2] is None else r[5].year - r[2]))


def test_overdue_days_distribution(facts):
    rows = rates.overdue_days_distribution(facts).orderBy("days_overdue").collect()
    counts = defaultdict(int)
    for r in ROWS:
        if r[7]:
            counts[r[6] - 28] += 1
    assert [(r["days_overdue"], r["loans"]) for r in rows] == sorted(counts.items())
    total, running = sum(counts.values()), 0
    for r, (_, n) in zip(rows, sorted(counts.items())):
        running += n
        assert r["cumulative_share"] == pytest.approx(running / total)
    assert min(counts) == 1


def test_repeat_late_borrowers(facts):
    cfg = StudyConfig(min_repeat_loans=5, repeat_late_share=0.5)
    got = {r["customer_id"]: r for r in rates.repeat_late_borrowers(facts, cfg).collect()}
    # c1: 6 loans, 4 late; c2: too few loans; c3: 5 loans, 2 late.
    assert set(got) == {"c1"}
    r = got["c1"]
    assert (r["loans"], r["late_loans"]) == (6, 4)
    assert r["proportion_late"] == pytest.approx(4 / 6)
    assert r["library_ids"] == ["L1", "L2", "L3"]
    looser = rates.repeat_late_borrowers(facts, cfg.with_(repeat_late_share=0.4))
    assert {x["customer_id"] for x in looser.collect()} == {"c1", "c3"}


def test_category_positions_over_many_tasks(spark):
    rows = [(f"category {k * 7919 % 1000:03}", k % 5 / 5) for k in range(1000)]
    table = spark.createDataFrame(rows, "book_categories string, proportion_late double")
    got = {r["book_categories"]: r["position"] for r in rates.category_rank(table.repartition(5)).collect()}
    assert got == {name: k for k, (name, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}
    assert rates.category_rank(table.limit(0)).count() == 0
