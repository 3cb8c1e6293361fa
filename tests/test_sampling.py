"""The stratified split against a brute-force sort of the same keys."""

import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F

from lendlens.operators.sampling import split_key, stratified_split
from lendlens.workspace import new_run_dir

SCHEMA = "book_id string, customer_id string, library_id string, date_checkout date, date_returned date, book_pages double, late_return boolean"


def table(spark, data, parts=2):
    """The rows as a written table of several files."""
    path = new_run_dir(spark, "test_split")
    spark.createDataFrame(data, SCHEMA).repartition(parts).write.parquet(path)
    return spark.read.parquet(path)


def rows():
    out = []
    d = dt.date(2018, 1, 1)
    for i in range(300):
        pages = None if i % 13 == 0 else float(100 + (i * 37) % 900) + 0.5
        out.append((f"b{i % 40}", f"c{i % 23}", "L1", d + dt.timedelta(days=i % 200), d + dt.timedelta(days=i % 200 + i % 45), pages, i % 45 > 28))
    # a hot group: many identical rows in one class
    out += [("hot", "c0", "L1", d, d + dt.timedelta(days=40), 500.0, True)] * 120
    return out


def brute_force_test_keys(data, seed="123", fraction=0.8):
    def key(r):
        pages = "" if r[5] is None else str(math.floor(r[5]))
        text = "|".join([seed, r[0], r[1], r[2], r[3].isoformat(), r[4].isoformat(), pages])
        return hashlib.md5(text.encode("utf-8")).hexdigest()

    chosen = []
    for cls in (False, True):
        keys = sorted(key(r) for r in data if r[6] == cls)
        chosen += keys[: math.ceil(fraction * len(keys))]
    return sorted(chosen)


def test_split_matches_brute_force_under_any_partitioning(spark):
    data = rows()
    expected = brute_force_test_keys(data)
    for parts in (1, 3, 8):
        out = stratified_split(table(spark, data, parts), "late_return", "123", 0.8)
        got = sorted(r[0] for r in out.where("is_test").select(split_key("123")).collect())
        assert got == expected
        assert out.count() == len(data)


def test_class_sizes_are_exact(spark):
    data = rows()
    out = stratified_split(table(spark, data), "late_return", "123", 0.2)
    sizes = {(r[0], r[1]): r[2] for r in out.groupBy("late_return", "is_test").count().collect()}
    for cls in (False, True):
        n = sum(1 for r in data if r[6] == cls)
        assert sizes[(cls, True)] == math.ceil(0.2 * n)
        assert sizes.get((cls, False), 0) == n - math.ceil(0.2 * n)


def test_small_classes(spark):
    d = dt.date(2018, 3, 1)
    data = [(f"b{i}", "c", "L", d, d, 300.0, i < 6) for i in range(17)]
    out = stratified_split(table(spark, data), "late_return", "123", 0.8)
    sizes = {(r[0], r[1]): r[2] for r in out.groupBy("late_return", "is_test").count().collect()}
    assert sizes == {(False, True): 9, (False, False): 2, (True, True): 5, (True, False): 1}
    assert out.select(F.col("is_test").isNull().alias("n")).where("n").count() == 0


def test_a_class_of_equal_rows_is_cut_at_its_share(spark):
    d = dt.date(2018, 3, 1)
    data = [("b", "c", "L", d, d, None, flag) for flag in [True] * 501 + [None] * 7]
    out = stratified_split(table(spark, data, 3), "late_return", "123", 0.2)
    sizes = {(r[0], r[1]): r[2] for r in out.groupBy("late_return", "is_test").count().collect()}
    assert sizes == {(True, True): 101, (True, False): 400, (None, True): 2, (None, False): 5}
    assert stratified_split(table(spark, data[:0]), "late_return", "123", 0.2).count() == 0
