"""Profiles of loan facts and of the raw exports.

Distribution summaries go through frequency tables (see ``quantiles``), so
their windows run over distinct values, not loans.  Raw-column profiles melt
each table into (column, value) pairs and aggregate them once, which costs
one partially aggregated shuffle per table whatever its width.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.functions.cleaning import (
    birth_year,
    has_digit,
    is_blank_or_na,
    parse_decimal,
    parse_leading_date,
    strip_brackets,
)
from lendlens.operators.components import written
from lendlens.operators.quantiles import approx_quantiles, exact_quantiles, frequencies

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
LOAN_DAY_PERCENTILES = {"p50": 0.5, "p80": 0.8, "p90": 0.9, "p95": 0.95}


def pages_summary(facts: DataFrame) -> DataFrame:
    """Minimum, quartiles, mean and maximum of book pages over loans, and loans without pages."""
    freq = facts.groupBy(F.col("book_pages").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    present = freq.where(F.col("value").isNotNull())
    stats = freq.agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum(F.when(F.col("value").isNotNull(), F.col("cnt")))).alias("mean"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("missing"),
    )
    q = exact_quantiles(present.withColumn("_all", F.lit(1)), ["_all"], QUARTILES)
    return stats.join(q, how="left").select("min", "q1", "median", "q3", "mean", "max", "missing")


def _box_fences(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    freq = frequencies(facts, ["late_return"], "book_pages")
    q = exact_quantiles(freq, ["late_return"], QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        "late_return", "q1", "median", "q3",
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    )
    return freq, fences


def _is_outlier() -> F.Column:
    return (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))


def pages_boxplot_stats(facts: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of book pages for late and on-time loans."""
    freq, fences = _box_fences(facts)
    joined = freq.join(F.broadcast(fences), "late_return")
    inside = ~_is_outlier()
    agg = joined.groupBy("late_return").agg(
        F.sum("cnt").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("value"))).alias("_min_in"),
        F.max(F.when(inside, F.col("value"))).alias("_max_in"),
        F.coalesce(F.sum(F.when(_is_outlier(), F.col("cnt"))), F.lit(0)).alias("outliers"),
    )
    return agg.select(
        "late_return",
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least("q1", "_min_in").alias("lower_whisker"),
        F.greatest("q3", "_max_in").alias("upper_whisker"),
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def pages_boxplot_outliers(facts: DataFrame) -> DataFrame:
    """Page counts outside the box-plot fences of their late or on-time group, with loan counts."""
    freq, fences = _box_fences(facts)
    return (
        freq.join(F.broadcast(fences), "late_return")
        .where(_is_outlier())
        .select("late_return", F.col("value").alias("book_pages"), F.col("cnt").cast("bigint").alias("rows"))
    )


def loan_duration_histogram(facts: DataFrame) -> DataFrame:
    """Loans per loan length in days, with the cumulative share returned by each day."""
    freq = facts.groupBy("date_diff").agg(F.count(F.lit(1)).alias("loans"))
    running = Window.orderBy("date_diff").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return freq.select(
        "date_diff",
        "loans",
        (F.sum("loans").over(running) / F.sum("loans").over(total)).alias("cumulative_share"),
    )


def loan_days_quantiles_by_pages(facts: DataFrame) -> DataFrame:
    """Exact loan-length percentiles per book-length bucket."""
    kept = facts.where(F.col("book_pages_range").isNotNull())
    freq = frequencies(kept, ["book_pages_range"], "date_diff")
    q = exact_quantiles(freq, ["book_pages_range"], LOAN_DAY_PERCENTILES)
    return q.select("book_pages_range", F.col("n").cast("bigint").alias("loans"), *LOAN_DAY_PERCENTILES)


def approx_loan_days_quantiles_by_pages(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate loan-length percentiles per bucket, from a mergeable sketch."""
    kept = facts.where(F.col("book_pages_range").isNotNull())
    q = approx_quantiles(kept, ["book_pages_range"], "date_diff", LOAN_DAY_PERCENTILES, accuracy)
    return q.select(
        "book_pages_range",
        F.col("n").cast("bigint").alias("loans"),
        *[F.col(n).cast("int").alias(n) for n in LOAN_DAY_PERCENTILES],
    )


def _melt(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")


def raw_column_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw column: rows, nulls, blank or ``NA`` markers, distinct values and longest value.

    The columns of an empty table have no rows, and no longest value.
    """
    parts = []
    for name, df in raw.items():
        melted = _melt(df, list(df.columns))
        per_value = melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
        prof = per_value.groupBy("column_name").agg(
            F.sum("cnt").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(is_blank_or_na("value"), F.col("cnt"))), F.lit(0)).alias("blank_or_na"),
            F.count("value").alias("distinct_values"),
            F.max(F.char_length("value")).cast("int").alias("max_length"),
        )
        parts.append(
            prof.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("rows").cast("bigint"),
                F.col("nulls").cast("bigint"),
                F.col("blank_or_na").cast("bigint"),
                F.col("distinct_values").cast("bigint"),
                "max_length",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    columns = [(name, column) for name, df in raw.items() for column in df.columns]
    columns = out.sparkSession.createDataFrame(columns, "table_name string, column_name string")
    counts = ["rows", "nulls", "blank_or_na", "distinct_values"]
    return columns.join(out, ["table_name", "column_name"], "left").na.fill(0, counts)


# Parsed columns and the rule a present value must pass.
PARSE_RULES = (
    ("books", "price", lambda c: parse_decimal(c).isNotNull()),
    ("books", "pages", lambda c: parse_decimal(c).isNotNull()),
    ("books", "publishedDate", lambda c: parse_leading_date(c).isNotNull()),
    ("checkouts", "date_checkout", lambda c: parse_leading_date(c).isNotNull()),
    ("checkouts", "date_returned", lambda c: parse_leading_date(c).isNotNull()),
    ("customers", "zipcode", has_digit),
    ("libraries", "postal_code", has_digit),
    ("customers", "birth_date", lambda c: birth_year(c).isNotNull()),
)


def unparsed_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct present values of each parsed column that fail their rule, with counts."""
    parts = []
    for table, column, rule in PARSE_RULES:
        v = F.col(column)
        parts.append(
            tables[table]
            .where(v.isNotNull() & ~rule(v))
            .groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unpaired_rows(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows left over after pairing them one-to-one with equal ``others``, which have the same text columns.

    Both tables are cut into slices by a hash of the row.  Slices with the same
    number of rows and the same sums of two hashes hold equal rows; only rows of
    the other slices are moved and compared.
    """
    # Spark's hashes skip nulls, so a null stands as text that no value has.
    values = [F.coalesce(F.col(c), F.lit("\u0000")) for c in rows.columns]
    row_hash, most = F.xxhash64(*values), F.lit(2**31 - 1)
    slice_of = F.shiftrightunsigned(row_hash, 48).alias("slice")
    hashes = (F.lit(1), F.pmod(row_hash, most), F.pmod(F.hash(*values).cast("bigint"), most))

    def summed(table: DataFrame, sign: int) -> DataFrame:
        return table.select(slice_of, *[(sign * h).alias(name) for h, name in zip(hashes, "nab")])

    sums = summed(rows, 1).union(summed(others, -1)).groupBy("slice").agg(*[F.sum(name).alias(name) for name in "nab"])
    # At most 65,536 slices.
    differing = F.broadcast(written(sums.where("n != 0 or a != 0 or b != 0").select("slice"), "differing-slices"))
    left, right = (t.select("*", slice_of).join(differing, "slice", "left_semi").select(*rows.columns) for t in (rows, others))
    return left.exceptAll(right)


def repeated_checkout_rows(raw_checkouts: DataFrame) -> DataFrame:
    """Checkout rows exported more than once, with their number of copies."""
    cols = ["id", "patron_id", "library_id", "date_checkout", "date_returned"]
    return (
        raw_checkouts.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def entry_errors_by_library(
    checkouts: DataFrame, libraries: DataFrame, cfg: StudyConfig | None = None
) -> DataFrame:
    """Date-entry errors per branch id of the checkouts, null ids as their own group."""
    from lendlens.operators.dimensions import clean_libraries
    from lendlens.operators.joins import broadcast_if_small

    cfg = cfg or StudyConfig()
    as_of = F.lit(cfg.as_of).cast("date")
    parsed = checkouts.select(
        "library_id",
        F.col("date_checkout").alias("raw_out"),
        F.col("date_returned").alias("raw_back"),
        parse_leading_date("date_checkout").alias("out"),
        parse_leading_date("date_returned").alias("back"),
    )
    out, back = F.col("out"), F.col("back")
    counts = parsed.groupBy("library_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(out.isNull()).alias("bad_checkout"),
        F.count_if(F.col("raw_back").isNull()).alias("not_returned"),
        F.count_if(F.col("raw_back").isNotNull() & back.isNull()).alias("bad_return"),
        F.count_if(back < out).alias("returned_before_checkout"),
        F.count_if((out > as_of) | (back > as_of)).alias("after_as_of"),
        F.count_if(out.isNotNull() & (F.year(out) != cfg.study_year)).alias("outside_2018"),
    )
    names = clean_libraries(libraries, cfg).select("library_id", "library_name")
    names = broadcast_if_small(names, size_of=libraries)
    return counts.join(names, "library_id", "left").select(
        "library_id", "library_name", "loans", "bad_checkout", "not_returned", "bad_return",
        "returned_before_checkout", "after_as_of", "outside_2018",
    )


def category_spelling_variants(books: DataFrame) -> DataFrame:
    """Category texts that differ only in case or white space, grouped by canonical form."""
    cat = strip_brackets("categories")
    spelled = (
        books.select(cat.alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("books"))
        .withColumn("canonical", F.lower(F.regexp_replace("spelling", r"\s", "")))
    )
    grouped = spelled.groupBy("canonical").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("books").alias("books"),
        F.min_by("spelling", F.struct((-F.col("books")).alias("k"), F.col("spelling").alias("s"))).alias("most_common"),
    )
    return grouped.where(F.col("spellings") >= 2).select(
        "canonical", F.col("spellings").cast("bigint"), F.col("books").cast("bigint"), "most_common"
    )


def approx_distinct_patrons_by_library(checkouts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct card holders per branch id, from a HyperLogLog++ sketch.

    The sketch merges partially on every task, so the busiest branch costs no
    more than any other.  ``rsd`` is the relative standard deviation of the
    estimate; 0.01 keeps it well within 5%.
    """
    return checkouts.groupBy("library_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.approx_count_distinct("patron_id", rsd).cast("double").alias("patrons_estimate"),
    )


def open_overdue_loans(checkouts: DataFrame, as_of, late_after_days: int = 28) -> DataFrame:
    """Loans still out more than ``late_after_days`` days at ``as_of``; no join, no year filter."""
    as_of_col = F.lit(as_of).cast("date")
    parsed = checkouts.where(F.col("date_returned").isNull()).select(
        F.col("id").alias("book_id"),
        F.col("patron_id").alias("customer_id"),
        "library_id",
        parse_leading_date("date_checkout").alias("date_checkout"),
    )
    days = F.datediff(as_of_col, F.col("date_checkout"))
    return (
        parsed.where(F.col("date_checkout").isNotNull() & (F.col("date_checkout") <= as_of_col))
        .withColumn("days_out", days)
        .where(F.col("days_out") > late_after_days)
    )

