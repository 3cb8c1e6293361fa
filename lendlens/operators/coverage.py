"""Choosing few books that reach many readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.components import written


def widest_reach(loans: DataFrame, picks: int = 20) -> DataFrame:
    """Books picked one after another, each reaching the most card holders whom no earlier pick reaches.

    Ties go to the smallest id.  Picking ends early once everyone is reached.
    Only the picks themselves come to the driver, one row each.  Each card
    holder's books are kept in one row, so that a pick only moves sums per book.
    """
    readers = written(loans.groupBy("customer_id").agg(F.collect_set("book_id").alias("books")), "readers")
    everyone = readers.count()
    picked, new = [], []
    while len(picked) < picks and sum(new) < everyone:
        waiting = readers.where(~F.arrays_overlap("books", F.lit(picked))) if picked else readers
        best = waiting.select(F.explode("books").alias("book_id")).groupBy("book_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "book_id").first()
        picked.append(best["book_id"])
        new.append(best["n"])
    pairs = readers.select(F.explode("books").alias("book_id")).where(F.col("book_id").isin(picked))
    reached = dict(pairs.groupBy("book_id").agg(F.count("*")).collect())
    rows = [(k + 1, book, reached[book], new[k], sum(new[: k + 1]) / everyone) for k, book in enumerate(picked)]
    return loans.sparkSession.createDataFrame(rows, "pick int, book_id string, readers bigint, new_readers bigint, share_reached double")
