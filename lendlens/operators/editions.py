"""Which books of the catalogue are editions of one work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.operators.categories import list_entries
from lendlens.operators.components import components


def spelling_key(text: str) -> Column:
    """Equal for texts that differ only in case and white space; null for blank ones."""
    return F.nullif(F.regexp_replace(F.lower(text), r"\s+", ""), F.lit(""))


def book_editions(books: DataFrame) -> DataFrame:
    """Each book (``id``) with the smallest id of its work and the number of books in it.

    Books with one title and a common author belong together, also through
    others.  Each such group hangs on its smallest id, so a work of many
    editions never becomes all pairs of them.
    """
    books = books.where(F.col("id").isNotNull()).select(F.col("id").alias("book_id"), "title", "authors")
    entries = books.select("book_id", spelling_key("title").alias("title"), F.explode(list_entries("authors")).alias("author"))
    entries = entries.withColumn("author", spelling_key("author")).dropna().distinct()
    groups = entries.groupBy("title", "author").agg(F.min("book_id").alias("first"))
    links = entries.join(groups, ["title", "author"]).select(F.col("book_id").alias("a"), F.col("first").alias("b"))
    works = components(links).select(F.col("id").alias("book_id"), F.col("component").alias("work_id")).distinct()
    works = books.select("book_id").distinct().join(works, "book_id", "left").withColumn("work_id", F.coalesce("work_id", "book_id"))
    return works.join(works.groupBy("work_id").agg(F.count("*").alias("editions")), "work_id").select("book_id", "work_id", "editions")
