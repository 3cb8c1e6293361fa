"""Reading the four raw lending exports.

The exports deliver every column as text.  Reading keeps it that way: each
value is trimmed of spaces and tabs, empty text and exactly ``NA`` become null,
and nothing else changes.  Required columns are checked by name so that a file
whose columns come in another order, or carry extras, still reads correctly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.cleaning import normalize_text

REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "checkouts": ("id", "patron_id", "library_id", "date_checkout", "date_returned"),
    "libraries": ("id", "name", "street_address", "city", "region", "postal_code"),
    "books": ("id", "title", "authors", "publisher", "publishedDate", "categories", "price", "pages"),
    "customers": (
        "id", "name", "street_address", "city", "state", "zipcode",
        "birth_date", "gender", "education", "occupation",
    ),
}

TABLE_NAMES: tuple[str, ...] = ("checkouts", "libraries", "books", "customers")
DIMENSION_NAMES: tuple[str, ...] = ("libraries", "books", "customers")


class MissingColumnsError(ValueError):
    """An export lacks columns the study needs."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(name: str, df: DataFrame) -> None:
    missing = [c for c in REQUIRED_COLUMNS[name] if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {name} lacks required columns: {', '.join(missing)}")


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One export exactly as stored, all columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def normalize(name: str, df: DataFrame) -> DataFrame:
    """Check required columns, keep them by name, cast to text and normalize missing markers."""
    check_columns(name, df)
    return df.select(*[normalize_text(F.col(c).cast("string")).alias(c) for c in REQUIRED_COLUMNS[name]])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One export, required columns only, normalized."""
    return normalize(name, read_raw(spark, tables_dir, name))


def read_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of desk scans, which adds the time of day to checkouts, normalized."""
    scans, columns = read_raw(spark, tables_dir, "checkout_times"), ("id", "patron_id", "library_id", "scanned_at")
    return scans.select(*[normalize_text(F.col(c).cast("string")).alias(c) for c in columns])


def read_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All four exports, normalized, keyed by table name."""
    return {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}


def stage_tables(tables: Mapping[str, DataFrame], staging_dir: str) -> DataFrame:
    """Write one staged parquet table per normalized export and summarize what was written.

    Returns one row per table: ``table_name``, ``rows`` (rows written) and
    ``null_ids`` (rows whose first column is null).  The counts come from the
    written tables, so they are what later jobs will read.
    """
    spark = next(iter(tables.values())).sparkSession
    summaries = []
    for name, df in tables.items():
        path = f"{staging_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        first = REQUIRED_COLUMNS[name][0]
        written = spark.read.parquet(path)
        summaries.append(
            written.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(first).isNull()).alias("null_ids"),
            ).select(F.lit(name).alias("table_name"), "rows", "null_ids")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def read_staged(
    spark: SparkSession, staging_dir: str, names: tuple[str, ...] = TABLE_NAMES
) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{staging_dir.rstrip('/')}/{name}") for name in names}
