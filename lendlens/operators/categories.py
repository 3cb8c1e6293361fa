"""One name per book category, whatever its spelling in the catalogue's lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.cleaning import collapse_whitespace
from lendlens.operators.joins import broadcast_if_small


def list_entries(text: str) -> Column:
    """The entries of a list written as text: what stands between a quote and the next one of its kind.

    A quote without a partner starts no entry.  Text without any entry is one
    itself, once its brackets are deleted.
    """
    quoted = F.regexp_extract_all(text, F.lit("'[^']*'|\"[^\"]*\""), 0)
    entries = F.transform(quoted, lambda x: F.substring(x, F.lit(2), F.length(x) - 2))
    return F.when(F.size(quoted) > 0, entries).otherwise(F.array(F.translate(F.col(text), "[]", "")))


def tidy_categories(books: DataFrame) -> DataFrame:
    """Each book (``id``) with its ``categories``, one row per book and category.

    Entries are one category if they differ only in case and white space.  Its
    name is its most frequent spelling over the whole catalogue (ties: the first
    in code-point order).  Blank entries are left out.
    """
    entries = books.where(F.col("categories").isNotNull()).select(F.col("id").alias("book_id"), F.explode(list_entries("categories")).alias("entry"))
    spelling = F.btrim(collapse_whitespace("entry")).alias("spelling")
    entries = entries.select("book_id", spelling, F.regexp_replace(F.lower("entry"), r"\s+", "").alias("key")).where("key != ''")
    votes = entries.groupBy("key", "spelling").agg(F.count("*").alias("n"))
    names = votes.groupBy("key").agg(F.min(F.struct(-F.col("n"), "spelling")).getField("spelling").alias("category"))
    return entries.select("book_id", "key").distinct().join(broadcast_if_small(names), "key").select("book_id", "category")
