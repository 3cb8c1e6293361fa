"""Column-level cleaning and parsing rules for the lending exports.

Every function maps Column(s) to a Column built only from Spark SQL built-ins,
so the rules stay inside generated JVM code and run wherever the rows are.
Missing input gives missing output unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.config import PAGE_BUCKETS, TITLE_SMALL_WORDS

ColumnOrName = Column | str

# A plain decimal literal: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A leading year-month-day with hyphens; anything after it is ignored.
LEADING_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
# Other ways in which dates were entered, year first or last, without the century.
ENTERED_YMD = r"(?s)^[0-9]{2}([0-9]{2})([-/])([0-9]{1,2})\2([0-9]{1,2}).*"
ENTERED_MDY = r"(?s)^([0-9]{1,2})/([0-9]{1,2})/[0-9]{2}([0-9]{2}).*"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: ColumnOrName) -> Column:
    """Trim spaces and tabs at both ends; empty text and exactly ``NA`` become null."""
    t = F.btrim(_col(c), F.lit(" \t"))
    return F.when((t == "") | (t == "NA"), F.lit(None).cast("string")).otherwise(t)


def is_blank_or_na(c: ColumnOrName) -> Column:
    """True for a non-null value that is empty or ``NA`` once trimmed of spaces and tabs."""
    t = F.btrim(_col(c), F.lit(" \t"))
    return _col(c).isNotNull() & ((t == "") | (t == "NA"))


def collapse_whitespace(c: ColumnOrName) -> Column:
    """Turn each run of white space into one space; does not trim."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def clean_label(c: ColumnOrName) -> Column:
    """Collapse white space and lower-case: the form of titles, names and levels."""
    return F.lower(collapse_whitespace(c))


def title_case(c: ColumnOrName, small_words: Iterable[str] = TITLE_SMALL_WORDS) -> Column:
    """Lower-case, collapse white space, then capitalize each word.

    Words split at spaces and hyphens.  A word from ``small_words`` stays lower
    case unless it is the first word: ``port of the bay`` gives ``Port of the
    Bay`` and ``milbrook-on-the-sound`` gives ``Milbrook-on-the-Sound``.
    """
    text = clean_label(c)
    tokens = F.regexp_extract_all(text, F.lit(r"([^ \-]+|[ \-])"), 1)
    small = F.array(*[F.lit(w) for w in small_words])
    is_sep = F.transform(tokens, lambda t: (t == " ") | (t == "-"))
    first_word = F.array_position(is_sep, False)
    cased = F.transform(
        tokens,
        lambda t, i: F.when((t == " ") | (t == "-"), t)
        .when(
            ((i + 1) == first_word) | ~F.array_contains(small, t),
            F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)),
        )
        .otherwise(t),
    )
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def digits_to_number(c: ColumnOrName) -> Column:
    """Delete every non-digit and read the rest as a whole number; null when no digit remains."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def drop_last_digit(n: ColumnOrName) -> Column:
    """Drop the last decimal digit of a whole number; null for a single digit."""
    n = _col(n)
    return F.when(n >= 10, F.floor(n / 10).cast("bigint"))


def strip_brackets(c: ColumnOrName) -> Column:
    """Delete every ``[`` and ``]``; quotes and commas stay."""
    return F.translate(_col(c), "[]", "")


def is_plain_decimal(c: ColumnOrName) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def parse_decimal(c: ColumnOrName) -> Column:
    """The number spelled by a plain decimal literal, else null (``$12``, ``12,99``, ``NaN``).

    A number too large for a double is none either; as infinity it would spoil every mean.
    """
    number = _col(c).try_cast("double")
    return F.when(is_plain_decimal(c) & (F.abs(number) < float("inf")), number)


def parse_leading_date(c: ColumnOrName) -> Column:
    """The date of a leading ``YYYY-M-D`` (one- or two-digit month and day).

    Trailing text is ignored; another separator, a missing part or an
    impossible date gives null.
    """
    # No match extracts empty text, which try_cast turns into null.
    return F.regexp_extract(_col(c), LEADING_YMD, 0).try_cast("date")


def parse_entered_date(c: ColumnOrName) -> Column:
    """The date of a leading ``Y-M-D``, ``Y/M/D`` or ``M/D/Y``, always in this century.

    ``1818-03-05`` and ``3/5/2118`` are both 5 March 2018, as a mistyped century
    is the likeliest error.
    """
    year_first = F.regexp_replace(_col(c), ENTERED_YMD, "20$1-$3-$4")
    return parse_leading_date(F.regexp_replace(year_first, ENTERED_MDY, "20$3-$1-$2"))


def has_leading_date(c: ColumnOrName) -> Column:
    return parse_leading_date(c).isNotNull()


def birth_year(c: ColumnOrName) -> Column:
    """The first four characters as a year when they are all digits, else null."""
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("bigint"))


def has_digit(c: ColumnOrName) -> Column:
    return _col(c).rlike(r"[0-9]")


def zip5(c: ColumnOrName) -> Column:
    """The first five digits of a text, ignoring non-digits; null with fewer than five."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 5, F.substring(digits, 1, 5).cast("bigint"))


def page_bucket(pages: ColumnOrName, buckets=PAGE_BUCKETS) -> Column:
    """Right-closed book-length bucket; 200 pages or fewer, or none, give null."""
    p = _col(pages)
    expr = None
    for label, lower, upper in buckets:
        cond = p > lower if upper is None else (p > lower) & (p <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def in_set_or_false(c: ColumnOrName, values: Iterable) -> Column:
    """Membership test where a missing value counts as not a member."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def whole_number_text(x: ColumnOrName) -> Column:
    """A number rounded down to a whole number, as text; null for null."""
    x = _col(x)
    big = F.floor(x.try_cast("decimal(38,4)")).cast("string")
    return F.when(F.abs(x) < 1e15, F.floor(x).cast("string")).otherwise(big)
