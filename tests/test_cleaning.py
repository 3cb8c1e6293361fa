"""Cleaning and parsing rules on small exact cases."""

import datetime as dt

from pyspark.sql import functions as F

from lendlens.config import HOME_POSTAL_CODES
from lendlens.functions import cleaning as c


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    got = one_col(spark, ["NA", "", "  q  ", "\t NA \t", "na", None, "a\tb"], c.normalize_text)
    assert got == [None, None, "q", None, "na", None, "a\tb"]


def test_collapse_whitespace_keeps_ends(spark):
    assert one_col(spark, ["a\t b  "], c.collapse_whitespace) == ["a b "]


def test_title_case(spark):
    got = one_col(
        spark,
        ["the city of milton-freewater", "port of the bay", "milbrook-on-the-sound", "PORT  OF\tTHE BAY", "of mice", None],
        c.title_case,
    )
    assert got == [
        "The City of Milton-Freewater", "Port of the Bay", "Milbrook-on-the-Sound",
        "Port of the Bay", "Of Mice", None,
    ]


def test_digits_and_last_digit(spark):
    assert one_col(spark, ["#97212", "-97212", "02134", "97212.0", "n/a", "97212-3104", "OR 97205"], c.digits_to_number) == [
        97212, 97212, 2134, 972120, None, 972123104, 97205,
    ]
    got = one_col(spark, ["97212.0", "97212", "7", "972l2"], lambda v: c.drop_last_digit(c.digits_to_number(v)))
    assert got == [97212, 9721, None, 972]


def test_strip_brackets(spark):
    assert one_col(spark, ["['A', 'B']", "[]", "[\"C O'D\"]"], c.strip_brackets) == ["'A', 'B'", "", "\"C O'D\""]


def test_parse_decimal(spark):
    got = one_col(spark, ["12.5", "1e3", "$12", "12f", "NaN", "12,99", "^320", "320 pages", "-4", "1.299e+01"], c.parse_decimal)
    assert got == [12.5, 1000.0, None, None, None, None, None, None, -4.0, 12.99]


def test_parse_leading_date(spark):
    got = one_col(
        spark,
        ["2018-1-5", "2018-01-05%", "2018/01/05", "2018-02-30", "2005", "2004-05", "2004-5-7T00:00:00", "03/05/2018"],
        c.parse_leading_date,
    )
    assert got == [dt.date(2018, 1, 5), dt.date(2018, 1, 5), None, None, None, None, dt.date(2004, 5, 7), None]


def test_birth_year(spark):
    assert one_col(spark, ["1984-06-01", "1984", "unknown", "06/01/1984"], c.birth_year) == [1984, 1984, None, None]


def test_page_bucket(spark):
    got = one_col(spark, [200.0, 201.0, 400.0, 400.5, 1000.0, 1001.0, None, 0.0], c.page_bucket, "double")
    assert got == [None, "200-400", "200-400", "401-600", "801-1000", ">1000", None, None]


def test_home_flag_counts_missing_as_outside(spark):
    got = one_col(spark, [97229, 97222, None], lambda v: c.in_set_or_false(v, HOME_POSTAL_CODES), "bigint")
    assert got == [True, False, False]


def test_zip5(spark):
    assert one_col(spark, ["97212.0", "97212-4410", "9721", None, "OR 97205"], c.zip5) == [97212, 97212, None, None, 97205]


def test_whole_number_text(spark):
    assert one_col(spark, [302.7, -5.5, None, 320.0], c.whole_number_text, "double") == ["302", "-6", None, "320"]
