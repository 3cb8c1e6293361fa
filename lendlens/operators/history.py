"""What was known about borrower and book when a loan began."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.circulation import LOAN_KEY
from lendlens.operators.components import written

#: Counts of earlier returns that ``with_history`` adds to a loan, the borrower's first.
HISTORY = ("customer_late", "customer_on_time", "book_late", "book_on_time")


def with_returns_before(loans: DataFrame, key: str, name: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each loan, with the late and on-time returns of its ``key`` before its checkout.

    Loans move once, to the others of their ``key``.  There each stands at the day of
    its checkout and again at that of its return, and running counts over the
    days see the returns.  Those of one ``key`` are sorted in one task, on disk if they
    exceed its memory.  Loans that aren't ``counted`` add nothing to others.
    """
    begins = F.explode(F.array(F.lit(True), F.lit(False))).alias("begins")
    days = loans.repartition(key).select("*", begins).select(
        key,
        F.unix_date(F.when(F.col("begins"), F.col("date_checkout")).otherwise(F.col("date_returned"))).alias("day"),
        F.when(~F.col("begins") & F.col("counted"), F.col("late_return")).alias("late"),
        F.when(F.col("begins"), F.struct(*columns)).alias("loan"),
    )
    earlier = Window.partitionBy(key).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    late, on_time = F.count_if("late").over(earlier), F.count_if(~F.col("late")).over(earlier)
    days = days.select("loan", late.alias(f"{name}_late"), on_time.alias(f"{name}_on_time")).where("loan is not null")
    return days.select("loan.*", f"{name}_late", f"{name}_on_time")


def with_history(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of loan rows with the late and on-time returns known at checkout, by their borrower and of their book.

    Repeated rows stay, but count as one loan in the history of others.  A
    return on the day of checkout isn't known yet.
    """
    same = Window.partitionBy(*LOAN_KEY, "late_return").orderBy(F.lit(1))
    loans = rows.repartition("book_id").withColumn("counted", F.row_number().over(same) == 1)
    # Only what the borrower's history and the result need moves on.
    needed = dict.fromkeys(["customer_id", "date_checkout", "date_returned", "late_return", "counted", *columns])
    loans = with_returns_before(loans, "book_id", "book", list(needed))
    return with_returns_before(loans, "customer_id", "customer", [*columns, *HISTORY[2:]]).select(*columns, *HISTORY)


def loan_history(facts: DataFrame) -> DataFrame:
    """Each distinct loan with its outcome and what was known when it began."""
    columns = [*LOAN_KEY, "late_return"]
    loans = facts.select(*columns).repartition("book_id").distinct().withColumn("counted", F.lit(True))
    loans = written(with_returns_before(loans, "book_id", "book", [*columns, "counted"]), "book-history")
    return with_returns_before(loans, "customer_id", "customer", [*columns, *HISTORY[2:]]).select(*columns, *HISTORY)
