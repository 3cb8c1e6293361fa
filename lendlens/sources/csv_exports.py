"""Lending exports as delivered: header-first CSV files with quoted fields.

Writing produces the delivery format (comma separators, every non-null value
double-quoted with inner quotes doubled, line breaks kept inside quotes, null
as an empty unquoted field).  Reading takes columns by header name, every
field as text, then applies the same normalizing as the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.sources.exports import normalize


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files that each start with the header row.

    The lines are built here because Spark's own CSV writer either quotes nulls
    too or leaves other values unquoted.
    """
    def quoted(value: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))

    header = F.concat_ws(",", *[quoted(F.lit(name)) for name in df.columns])
    fields = [F.coalesce(quoted(df[f"`{name}`"].cast("string")), F.lit("")) for name in df.columns]
    # The lower 33 bits of the id number the rows of one partition, which becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    line = F.concat_ws(",", *fields)
    lines = df.select(F.when(first, F.concat_ws("\n", header, line)).otherwise(line).alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.range(1).select(header.alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_csv_export(spark: SparkSession, name: str, path: str, multi_line: bool = True) -> DataFrame:
    """Read one CSV export by header name, all fields as text, normalized.

    ``multi_line`` keeps quoted line breaks inside a value.  It reads each file
    in one task; turn it off for exports known to hold no line breaks, so that
    large files split across tasks.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return normalize(name, raw)
