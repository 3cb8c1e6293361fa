"""Run one ready-made job from the command line and write its result as Parquet.

    python -m lendlens JOB TABLES_DIR OUT_DIR

``TABLES_DIR`` holds the four exports (``checkouts``, ``libraries``,
``books``, ``customers``); ``OUT_DIR`` must not exist yet.  ``python -m
lendlens --list`` prints the job names.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from lendlens.plans.catalog import JOBS


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    job, tables_dir, out_dir = argv
    spark = SparkSession.builder.appName(f"lendlens-{job}").getOrCreate()
    try:
        JOBS[job](spark, tables_dir).write.mode("errorifexists").parquet(out_dir)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
