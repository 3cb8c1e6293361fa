"""Late-return rates over loan facts, grouped along one or more dimensions.

Every report is one grouped aggregate: Spark aggregates partially on each
task before the shuffle, so even a group holding a third of all loans costs
one small partial row per task.  Filters on group keys run before the
aggregate, where they prune rows early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.config import EXCLUDED_LEVELS, LONGEST_BUCKET, StudyConfig
from lendlens.operators.ranking import numbered


def loans_counted(flag: str = "late_return") -> Column:
    """Loans with a known late flag."""
    return F.count(flag).alias("number_of_checkouts")


def share_late(flag: str = "late_return") -> Column:
    """Share of loans with a known flag that came back late; nulls are skipped."""
    return F.avg(F.col(flag).cast("int")).alias("proportion_late")


def share_late_strict(flag: str = "late_return") -> Column:
    """As ``share_late``, but null when any flag of the group is null."""
    return F.when(F.count(flag) == F.count(F.lit(1)), F.avg(F.col(flag).cast("int"))).alias("proportion_late")


def grouped_rate(df: DataFrame, keys: Sequence[str | Column], with_count: bool = True) -> DataFrame:
    """Loan count and late share per group; a null key is a group of its own."""
    aggs = [loans_counted(), share_late()] if with_count else [share_late()]
    return df.groupBy(*keys).agg(*aggs)


def by_rate(keys: Sequence[str]) -> list[Column]:
    """Order: late share descending, ties by the keys ascending, nulls last."""
    return [F.col("proportion_late").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def not_excluded(col: str) -> Column:
    """Drops null, ``others`` and exactly ``NA`` levels (case-sensitive)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(EXCLUDED_LEVELS))


def bucket_without_longest(col: str = "book_pages_range") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != LONGEST_BUCKET)


def late_by_pages(facts: DataFrame) -> DataFrame:
    """Loan count and late share per book-length bucket, ``>1000`` included."""
    keys = ["book_pages_range"]
    return grouped_rate(facts.where(F.col("book_pages_range").isNotNull()), keys).orderBy(*by_rate(keys))


def top_late_titles(facts: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """The ``top_k`` titles with the highest late share; books sharing a title merge."""
    cfg = cfg or StudyConfig()
    keys = ["book_title"]
    rated = grouped_rate(facts.where(F.col("book_title").isNotNull()), keys)
    return rated.orderBy(*by_rate(keys)).limit(cfg.top_k)


def late_by_occupation_pages(facts: DataFrame) -> DataFrame:
    keys = ["customer_occupation", "book_pages_range"]
    return grouped_rate(facts.where(bucket_without_longest() & not_excluded("customer_occupation")), keys)


def late_by_education_pages(facts: DataFrame) -> DataFrame:
    keys = ["customer_education", "book_pages_range"]
    return grouped_rate(facts.where(bucket_without_longest() & not_excluded("customer_education")), keys)


def late_by_education_area_pages(facts: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Groups of at least ``min_group_size`` loans by education, home area and bucket."""
    cfg = cfg or StudyConfig()
    keys = ["customer_education", "portland_postal_code", "book_pages_range"]
    rated = (
        facts.where(F.col("customer_education").isNotNull() & F.col("book_pages_range").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("number_of_books"), share_late_strict())
        .where(F.col("number_of_books") >= cfg.min_group_size)
    )
    return rated.orderBy(*by_rate(keys))


def late_by_category(facts: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Whole category texts whose late share is at least ``min_category_rate``."""
    cfg = cfg or StudyConfig()
    keys = ["book_categories"]
    rated = grouped_rate(facts.where(F.col("book_categories").isNotNull()), keys)
    return rated.where(F.col("proportion_late") >= cfg.min_category_rate).orderBy(*by_rate(keys))


def category_rank(late_categories: DataFrame) -> DataFrame:
    """Chart order of categories: position by late share descending, then category text."""
    rows = late_categories.select("book_categories", "proportion_late")
    ranked = numbered(rows, by_rate(["book_categories"]), "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def late_by_area_pages(facts: DataFrame) -> DataFrame:
    keys = ["portland_postal_code", "book_pages_range"]
    return grouped_rate(facts.where(bucket_without_longest()), keys)


def late_by_education_occupation(facts: DataFrame) -> DataFrame:
    keys = ["customer_education", "customer_occupation"]
    kept = facts.where(not_excluded("customer_education") & not_excluded("customer_occupation"))
    return grouped_rate(kept, keys, with_count=False)


def late_by_postal_pair(facts: DataFrame) -> DataFrame:
    keys = ["library_postal_code", "customer_postal_code"]
    return grouped_rate(facts.where(F.col("library_postal_code").isNotNull()), keys, with_count=False)


def late_by_publisher(facts: DataFrame) -> DataFrame:
    return grouped_rate(facts.where(F.col("book_publisher").isNotNull()), ["book_publisher"])


def late_by_author(facts: DataFrame) -> DataFrame:
    return grouped_rate(facts.where(F.col("book_authors").isNotNull()), ["book_authors"])


def late_by_gender(facts: DataFrame) -> DataFrame:
    return grouped_rate(facts, ["customer_gender"])


def late_by_birth_decade(facts: DataFrame) -> DataFrame:
    decade = (F.floor(F.col("customer_birth_date") / 10) * 10).cast("bigint").alias("birth_decade")
    return grouped_rate(facts, [decade])


def late_by_library(facts: DataFrame) -> DataFrame:
    """Per branch; the name is carried as an aggregate so the group key stays the id."""
    return facts.groupBy("library_id").agg(
        F.min("library_name").alias("library_name"), loans_counted(), share_late()
    )


def late_by_checkout_month(facts: DataFrame) -> DataFrame:
    return grouped_rate(facts, [F.month("date_checkout").cast("int").alias("checkout_month")])


def late_by_library_month(facts: DataFrame) -> DataFrame:
    return grouped_rate(facts, ["library_id", F.month("date_checkout").cast("int").alias("checkout_month")])


def late_by_weekday(facts: DataFrame) -> DataFrame:
    """Per ISO day of week of the checkout: 1 is Monday, 7 is Sunday."""
    day = (F.weekday("date_checkout") + 1).cast("int").alias("checkout_weekday")
    return grouped_rate(facts, [day])


def late_by_price_band(facts: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Per book price band of ``price_band_width``; a band holds prices from its low bound up to its high bound.

    Books without a parsed price form the band whose bounds are null.
    """
    cfg = cfg or StudyConfig()
    width = float(cfg.price_band_width)
    low = (F.floor(F.col("book_price") / width) * width).cast("double").alias("price_band_low")
    rated = grouped_rate(facts, [low])
    return rated.select(
        "price_band_low",
        (F.col("price_band_low") + width).alias("price_band_high"),
        "number_of_checkouts",
        "proportion_late",
    )


def late_by_title_and_branch(facts: DataFrame) -> DataFrame:
    """Per branch and title: tells a title that is slow everywhere from a slow branch."""
    keys = ["library_id", "book_title"]
    return grouped_rate(facts.where(F.col("book_title").isNotNull()), keys)


def late_by_publication_decade(facts: DataFrame) -> DataFrame:
    """Per decade of the book's publication date; books without a parsed date form the null decade."""
    decade = (F.floor(F.year("published_date") / 10) * 10).cast("bigint").alias("publication_decade")
    return grouped_rate(facts, [decade])


def late_by_borrower_age(facts: DataFrame) -> DataFrame:
    """Per card-holder age at checkout: checkout year minus birth year (null when the year is unknown)."""
    age = (F.year("date_checkout") - F.col("customer_birth_date")).cast("bigint").alias("age_at_checkout")
    return grouped_rate(facts, [age])


def overdue_days_distribution(facts: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Late loans per number of days past the loan limit, with the running share of late loans.

    The running share is a window over the aggregated rows, one per distinct
    number of days, which the span of checkout and return dates bounds; no
    loan-level row passes through the window.
    """
    from pyspark.sql import Window

    cfg = cfg or StudyConfig()
    over = (F.col("date_diff") - cfg.late_after_days).cast("int").alias("days_overdue")
    counts = facts.where(F.col("late_return")).groupBy(over).agg(F.count(F.lit(1)).alias("loans"))
    running = Window.orderBy("days_overdue").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return counts.select(
        "days_overdue",
        "loans",
        (F.sum("loans").over(running) / F.sum("loans").over(everything)).alias("cumulative_share"),
    )


def repeat_late_borrowers(facts: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """Card holders with at least ``min_repeat_loans`` loans, late on at least ``repeat_late_share`` of them.

    Each row lists the branches the holder borrowed from, sorted; the list
    is bounded by the branch table, however many loans one holder has.
    """
    cfg = cfg or StudyConfig()
    loans, late = F.col("loans"), F.col("late_loans")
    per_branch = facts.groupBy("customer_id", "library_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("late_return")).alias("late_loans"),
    )
    per_holder = per_branch.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.sum("loans").alias("loans"),
        F.sum("late_loans").alias("late_loans"),
        F.array_sort(F.collect_set("library_id")).alias("library_ids"),
    )
    kept = per_holder.where((loans >= cfg.min_repeat_loans) & (late >= loans * F.lit(cfg.repeat_late_share)))
    return kept.select(
        "customer_id", "customer_name", "loans", "late_loans", (late / loans).alias("proportion_late"), "library_ids"
    )


def late_same_postal_code(facts_with_zip: DataFrame) -> DataFrame:
    """Late share where branch and card holder share a five-digit postal code, and where not.

    The input carries ``library_zip5`` and ``customer_zip5`` from the raw
    postal texts of each loan's matched branch and card holder.
    """
    kept = facts_with_zip.where(F.col("library_zip5").isNotNull() & F.col("customer_zip5").isNotNull())
    same = (F.col("library_zip5") == F.col("customer_zip5")).alias("same_zip")
    return grouped_rate(kept, [same])


CUBE_DIMENSIONS = ("customer_education", "customer_occupation", "portland_postal_code", "book_pages_range")


def late_rate_cube(facts: DataFrame) -> DataFrame:
    """Late share for every subset of education, occupation, home area and bucket.

    ``level`` is Spark's grouping id: bit 8 education, 4 occupation, 2 home
    area, 1 bucket, set when that column is rolled up.
    """
    # Each loan is summed up once; only the sums of its group are repeated for every subset.
    groups = facts.groupBy(*CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("_n"), F.count("late_return").alias("_known"), F.count_if("late_return").alias("_late")
    )
    return (
        groups.cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("_n").alias("number_of_checkouts"),
            F.try_divide(F.sum("_late"), F.sum("_known")).alias("proportion_late"),
        )
        .select(*CUBE_DIMENSIONS, "level", "number_of_checkouts", "proportion_late")
    )


def home_area_summary(facts: DataFrame) -> DataFrame:
    flag = F.col("portland_postal_code")
    return facts.agg(
        F.count_if(flag == F.lit(False)).alias("false_count"),
        F.count_if(flag == F.lit(True)).alias("true_count"),
        F.count_if(flag.isNull()).alias("null_count"),
    )


def customer_late_history(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("late_return")).alias("late_loans"),
        (F.count_if(F.col("late_return")) / F.count(F.lit(1))).alias("proportion_late"),
        F.max("date_diff").alias("max_days"),
        F.max("date_checkout").alias("last_checkout"),
    )


def book_late_history(facts: DataFrame) -> DataFrame:
    return facts.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("late_return")).alias("late_loans"),
        (F.count_if(F.col("late_return")) / F.count(F.lit(1))).alias("proportion_late"),
        F.avg("date_diff").alias("mean_days"),
    )
