"""Loan facts that can be published: no card holder stands out by personal traits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.components import written
from lendlens.operators.joins import broadcast_if_small

#: Personal traits, the first to be hidden first.
TRAITS = ("customer_gender", "birth_decade", "customer_occupation", "customer_education", "portland_postal_code")

#: The columns of the loan facts that ``publishable_loans`` reads.
PUBLISHED_FROM = (
    "customer_id", "customer_gender", "customer_birth_date", "customer_occupation", "customer_education",
    "portland_postal_code", "book_pages", "book_categories", "date_checkout", "date_diff", "late_return",
)


def hidden_traits(holders: DataFrame, least: int) -> DataFrame:
    """How many traits to hide for each combination of them; combinations that stay too rare are left out.

    ``holders`` has one row per card holder and combination.  Whoever shares
    all traits with enough others needs none hidden; the rest are compared again
    with one trait less.
    """
    left, found = written(holders, "trait-groups"), []
    for hidden in range(len(TRAITS) + 1):
        # Nulls inside a struct are equal to each other.
        left = left.withColumn("shown", F.struct(F.lit(hidden), *TRAITS[hidden:]))
        common = left.groupBy("shown").agg(F.count_distinct("customer_id").alias("n")).where(F.col("n") >= least)
        marked = written(left.join(common, "shown", "left"), "trait-groups")
        found.append(marked.where("n is not null").select(*TRAITS, F.lit(hidden).alias("hidden")).distinct())
        left = marked.where("n is null").drop("shown", "n")
    return reduce(DataFrame.union, found)


def publishable_loans(facts: DataFrame, least: int = 10) -> DataFrame:
    """Loans without ids, names, addresses or full dates, each like those of at least ``least`` card holders.

    Traits are hidden one after another until a loan's combination is common
    enough; loans for which even that doesn't help are dropped.
    """
    facts = facts.withColumn("birth_decade", (F.floor(F.col("customer_birth_date") / 10) * 10).cast("bigint"))
    hidden = hidden_traits(facts.select(*TRAITS, "customer_id").distinct(), least)
    hidden = hidden.select(F.struct(*TRAITS).alias("traits"), "hidden")
    rows = facts.withColumn("traits", F.struct(*TRAITS)).join(broadcast_if_small(hidden), "traits")
    shown = [F.when(F.col("hidden") <= place, F.col(trait)).alias(trait) for place, trait in enumerate(TRAITS)]
    return rows.select(*shown, "book_pages", "book_categories", F.month("date_checkout").alias("checkout_month"), "date_diff", "late_return")
