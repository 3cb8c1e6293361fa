"""How books move: copies out at once, limits by book length, branches to return to, and what goes with lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.functions.cleaning import zip5
from lendlens.operators.joins import broadcast_if_small

#: What identifies a loan: the exports carry no key of their own.
LOAN_KEY = ("book_id", "customer_id", "library_id", "date_checkout", "date_returned")
#: The bucket whose late share today is the target for all others.
SHORTEST_BUCKET = "200-400"
#: Attributes of book, borrower and branch compared by ``factor_strength``.
FACTORS = (
    "book_pages_range", "book_categories", "book_publisher", "customer_education", "customer_occupation",
    "customer_gender", "portland_postal_code", "library_id",
)


def peak_copies_out(facts: DataFrame) -> DataFrame:
    """The most copies of each book each branch had out on one day, and the first such day.

    A loan keeps a copy out from its first to its last day.  So each distinct
    loan is one more copy on the first day and one less on the day after the
    last; the changes are summed per day, and their running sum is what is out.
    Repeated rows are one loan.
    """
    loans = facts.select(*LOAN_KEY).distinct()
    first = F.struct(F.col("date_checkout").alias("day"), F.lit(1).alias("change"))
    after = F.struct(F.date_add("date_returned", 1).alias("day"), F.lit(-1).alias("change"))
    days = loans.select("library_id", "book_id", F.inline(F.array(first, after))).groupBy("library_id", "book_id", "day")
    days = days.agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("loans"))
    until = Window.partitionBy("library_id", "book_id").orderBy("day")
    days = days.withColumn("out", F.sum("change").over(until))
    earliest = F.struct("out", -F.unix_date("day"))
    return days.groupBy("library_id", "book_id").agg(
        F.sum("loans").alias("loans"), F.max("out").alias("peak_out"), F.max_by("day", earliest).alias("peak_day")
    )


def loan_limits(facts: DataFrame, cfg: StudyConfig | None = None) -> DataFrame:
    """The shortest loan limit per book-length bucket under which it is late no more often than the shortest books today.

    Shares are compared as products of counts, so equal ones are equal.  Without
    a loan of the shortest bucket there is no target, and no limit.
    """
    today = (cfg or StudyConfig()).late_after_days
    loans = facts.where(F.col("book_pages_range").isNotNull())
    late = F.count_if(F.col("date_diff") > today).alias("late_now")
    now = loans.groupBy("book_pages_range").agg(F.count("*").alias("loans"), late)
    target = now.where(F.col("book_pages_range") == SHORTEST_BUCKET).first()

    # Only a length that some loan has can be the first to reach the target, or today's limit.
    days = F.greatest("date_diff", F.lit(today)).alias("limit_days")
    days = loans.groupBy("book_pages_range", days).agg(F.count("*").alias("rows"))
    days = days.union(now.select("book_pages_range", F.lit(today), F.lit(0))).groupBy("book_pages_range", "limit_days").agg(F.sum("rows").alias("rows"))
    until = Window.partitionBy("book_pages_range").orderBy("limit_days")
    days = days.join(now, "book_pages_range").withColumn("late_then", F.col("loans") - F.sum("rows").over(until))
    exact = "decimal(19,0)"
    of_all, of_late = (F.lit(x).cast(exact) for x in ((target["loans"], target["late_now"]) if target else (None, None)))
    enough = F.col("late_then").cast(exact) * of_all <= F.col("loans").cast(exact) * of_late
    best = days.where(enough).groupBy("book_pages_range").agg(F.min(F.struct("limit_days", "late_then")).alias("best"))
    return now.join(best, "book_pages_range", "left").select(
        "book_pages_range", "loans", "late_now", F.col("best.limit_days").cast("int").alias("limit_days"), F.col("best.late_then").alias("late_then")
    )


def return_partners(loans: DataFrame, libraries: DataFrame) -> DataFrame:
    """Loans per lending branch and branch in the borrower's postal code, where the two codes differ.

    ``loans`` has ``library_id``, ``late_return`` and the five-digit codes
    ``library_zip5`` and ``customer_zip5``; a loan counts for every branch with
    the borrower's code.  Loans are summed per branch and code before they meet
    the branches.
    """
    away = F.col("customer_zip5").isNotNull() & ~F.col("customer_zip5").eqNullSafe(F.col("library_zip5"))
    areas = loans.where(away).groupBy("library_id", "customer_zip5")
    areas = areas.agg(F.count("*").alias("loans"), F.count_if("late_return").alias("late_loans"))
    homes = libraries.select(F.col("id").alias("home_library_id"), zip5("postal_code").alias("customer_zip5"))
    pairs = areas.join(broadcast_if_small(homes), "customer_zip5").groupBy("library_id", "home_library_id")
    pairs = pairs.agg(F.sum("loans").alias("loans"), F.sum("late_loans").alias("late_loans"))
    return pairs.withColumn("proportion_late", F.col("late_loans") / F.col("loans"))


def factor_strength(facts: DataFrame, factors: tuple[str, ...] = FACTORS) -> DataFrame:
    """How strongly each of several attributes is tied to late returns.

    One scan counts late and other loans per level of every factor.  Pearson's
    statistic compares these counts with those expected if the factor made no
    difference.  ``strength`` is the share of it per loan beyond what chance
    gives a factor with so many levels, as a root; 0 if nothing is left.  Both
    are null without late or without other loans.
    """
    values = F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("level")) for name in factors])
    levels = facts.select("late_return", F.inline(values)).where(F.col("level").isNotNull()).groupBy("factor", "level")
    levels = levels.agg(F.count("*").alias("n"), F.count_if("late_return").alias("late"))
    totals = levels.groupBy("factor").agg(F.sum("n").alias("loans"), F.count("*").alias("levels"), F.sum("late").alias("all_late"))
    # One row for each factor.
    levels = levels.join(F.broadcast(totals), "factor")

    def cell(seen: str, all_seen: str) -> Column:
        expected = F.col("n") * F.expr(all_seen) / F.col("loans")
        return F.pow(F.expr(seen) - expected, F.lit(2)) / expected

    both = F.col("all_late").between(1, F.col("loans") - 1)
    chi = levels.where(both).groupBy("factor").agg(F.sum(cell("late", "all_late") + cell("n - late", "loans - all_late")).alias("chi_square"))
    named = facts.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    beyond = F.col("chi_square") / F.col("loans") - (F.col("levels") - 1) / (F.col("loans") - 1)
    return named.join(totals, "factor", "left").join(chi, "factor", "left").select(
        "factor",
        F.coalesce("loans", F.lit(0)).alias("loans"),
        F.coalesce("levels", F.lit(0)).alias("levels"),
        "chi_square",
        F.when(F.col("chi_square").isNotNull(), F.sqrt(F.greatest(beyond, F.lit(0.0)))).alias("strength"),
    )


def late_by_checkout_hour(facts: DataFrame, scans: DataFrame) -> DataFrame:
    """Loans and late share per hour of checkout, from the desk scans (``id``, ``patron_id``, ``library_id``, ``scanned_at``).

    A loan's hour is that of its earliest readable scan on the checkout day;
    loans without one form their own group.  Scans are reduced to one per key
    and day first, so repeated scans never multiply loans.
    """
    stamp = F.regexp_extract("scanned_at", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([01][0-9]|2[0-3]):[0-5][0-9]", 0)
    scans = scans.withColumn("stamp", stamp).select(
        F.col("id").alias("book_id"),
        F.col("patron_id").alias("customer_id"),
        "library_id",
        F.substring("stamp", 1, 10).try_cast("date").alias("date_checkout"),
        F.substring("stamp", 12, 2).try_cast("int").alias("hour"),
    )
    keys = ["book_id", "customer_id", "library_id", "date_checkout"]
    scans = scans.dropna().groupBy(*keys).agg(F.min("hour").alias("checkout_hour"))
    hours = facts.select(*keys, "late_return").join(scans, keys, "left").groupBy("checkout_hour")
    return hours.agg(F.count("*").alias("number_of_checkouts"), F.avg(F.col("late_return").cast("int")).alias("proportion_late"))
