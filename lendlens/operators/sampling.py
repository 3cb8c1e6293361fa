"""Reproducible, exactly sized stratified split of the loan facts.

Each loan gets a key: the MD5 of the seed and the loan's identifying values.
Within each class of the label, the ``ceil(test_fraction * n)`` rows with the
smallest keys form the test set.  Class sizes are exact and membership does
not depend on partitioning or row order (rows with equal keys are
interchangeable).

No row is sorted or moved to find them.  The last test row of each class is
searched by counting: first the rows per start of the key, then the rows per key
at the start where the class reaches its share, and, where only some rows of one
key still fit, the rows per file, block of rows and row.  Each count reads few
columns and is small, even if a third of all loans have one key.  One comparison
with the last test row then flags every loan where it stands.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lendlens.functions.cleaning import whole_number_text

KEY_COLUMNS = ("book_id", "customer_id", "library_id", "date_checkout", "date_returned")

#: What orders the rows of a class, each entry within the one before.
ORDER = (
    "substring(_key, 1, 4)",
    "_key",
    "_metadata.file_path",
    "int(_metadata.row_index div 65536)",
    "int(_metadata.row_index % 65536)",
)


def split_key(seed: str, pages_col: str = "book_pages") -> Column:
    """Lower-case hex MD5 of seed, loan identity and whole pages, joined with ``|``."""
    parts = [F.lit(seed)]
    parts += [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in KEY_COLUMNS]
    parts.append(F.coalesce(whole_number_text(pages_col), F.lit("")))
    return F.md5(F.concat_ws("|", *parts))


def class_quota(n: Column, fraction: float) -> Column:
    """``ceil(fraction * n)`` in exact decimal arithmetic."""
    f = F.lit(Decimal(str(fraction))).cast("decimal(20,10)")
    return F.ceil(f * n.cast("decimal(28,0)")).cast("bigint")


def _of_class(label: str, found: list[Row], name: str) -> Column:
    """The value of ``name`` found for the row's class; null for a class without one."""
    values = [F.when(F.col(label).eqNullSafe(F.lit(row[label])), F.lit(row[name])) for row in found]
    return F.coalesce(*values, F.lit(None))


def _last_group(rows: DataFrame, label: str, group: Column, quota: Column) -> list[Row]:
    """Per class, the group in which its ``quota`` of rows is reached, the group's size and how much of it fits."""
    groups = rows.groupBy(label, group.alias("last")).agg(F.count(F.lit(1)).alias("size"))
    upto = F.sum("size").over(Window.partitionBy(label).orderBy("last"))
    groups = groups.select("*", upto.alias("upto"), quota.alias("quota"))
    groups = groups.withColumn("fits", F.expr("quota - upto + size"))
    return groups.where("fits between 1 and size").select(label, "last", "size", "fits").collect()


def stratified_split(df: DataFrame, label: str, seed: str, test_fraction: float) -> DataFrame:
    """``df`` with ``is_test``: the smallest-keyed ``ceil(test_fraction * n)`` rows of each class.

    ``df`` is a written Parquet table as read, since rows with equal keys are told
    apart by their place in its files.  ``label`` has few values, such as a flag;
    null is one of them.
    """
    rows = df.withColumn("_key", split_key(seed))
    quota = class_quota(F.sum("size").over(Window.partitionBy(label)), test_fraction)
    left, own, last = rows, [], []
    for part in map(F.expr, ORDER):
        found = _last_group(left, label, part, quota)
        own.append(part)
        last.append(_of_class(label, found, "last"))
        if all(row["fits"] == row["size"] for row in found):
            break
        left = left.where(part == last[-1])
        quota = _of_class(label, found, "fits")
    is_test = F.coalesce(F.struct(*own) <= F.struct(*last), F.lit(False))
    return rows.select(*df.columns, is_test.alias("is_test"))
