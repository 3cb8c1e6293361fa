"""A study run: the four exports of one folder, one configuration, shared written tables.

``LoanStudy`` reads and normalizes the exports, builds the loan facts and
writes them once into the shared folder; every later report then reads the written
table instead of recomputing the joins.  A report that comes before joins only
the columns it uses.  The branch, book and card-holder
exports are staged (written once, normalized) because many jobs clean and
join them.  The checkouts, which carry nearly all the data, are read straight
from their export and normalized in the scan's projection, so a large,
fact table is never copied before the loan facts are written.  Within one
Spark application, studies over the same unchanged files and configuration
share those written tables; a file that was added, removed, resized or
rewritten makes the inputs new.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from lendlens.config import StudyConfig
from lendlens.operators.facts import LOAN_FACT_COLUMNS, loan_facts
from lendlens.sources.exports import (
    DIMENSION_NAMES,
    TABLE_NAMES,
    read_raw,
    read_staged,
    read_table,
    stage_tables,
    table_path,
)
from lendlens.workspace import files_under, new_run_dir

# Written tables shared between studies of the same inputs in one application.
_WRITTEN: dict[tuple, str] = {}


def inputs_signature(spark: SparkSession, tables_dir: str) -> tuple:
    """Path, size and time of every file of the exports, so a changed file is seen as new input."""
    return tuple(file for name in TABLE_NAMES for file in files_under(spark, table_path(tables_dir, name)))


def settings(cfg: StudyConfig) -> tuple:
    return tuple(sorted((k, repr(v)) for k, v in dataclasses.asdict(cfg).items()))


class LoanStudy:
    """Inputs, configuration and written tables of one late-return study."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: StudyConfig | None = None):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.cfg = cfg or StudyConfig()
        self._tables: dict[str, DataFrame] | None = None

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The normalized exports: staged dimension tables and the checkouts as exported."""
        if self._tables is None:
            tables = read_staged(self.spark, self.staging_dir(), DIMENSION_NAMES)
            tables["checkouts"] = read_table(self.spark, self.tables_dir, "checkouts")
            self._tables = {n: tables[n] for n in TABLE_NAMES}
        return self._tables

    def staging_dir(self) -> str:
        """Write the normalized exports that are staged once and return their folder."""
        key = self._key("staged")
        path = _WRITTEN.get(key)
        if path is None:
            path = new_run_dir(self.spark, "staged")
            fresh = {n: read_table(self.spark, self.tables_dir, n) for n in DIMENSION_NAMES}
            stage_tables(fresh, path)
            _WRITTEN[key] = path
        return path

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

    def _key(self, what: str, *extra) -> tuple:
        app = self.spark.sparkContext.applicationId
        return (app, what, settings(self.cfg), inputs_signature(self.spark, self.tables_dir), extra)

    def has(self, what: str, *extra) -> bool:
        """Whether this application has written ``what`` for these inputs."""
        return self._key(what, *extra) in _WRITTEN

    def written(self, what: str, build, *extra) -> DataFrame:
        """Write ``build()`` once under a fresh folder and read it back."""
        key = self._key(what, *extra)
        path = _WRITTEN.get(key)
        if path is None:
            path = new_run_dir(self.spark, what)
            build().write.mode("errorifexists").parquet(path)
            _WRITTEN[key] = path
        return self.spark.read.parquet(path)

    def adopt(self, what: str, path: str, *extra) -> None:
        """Use an already written table at ``path`` as this study's ``what``."""
        _WRITTEN[self._key(what, *extra)] = path

    def facts(self, *columns: str) -> DataFrame:
        """The written loan facts table, with at least ``columns`` if any are named.

        Where the whole table isn't written yet, only those are joined and written.
        """
        if columns and not self.has("loan_facts"):
            return self.written("loan_facts", lambda: loan_facts(self.tables, self.cfg, columns=columns), *columns)
        return self.written("loan_facts", lambda: loan_facts(self.tables, self.cfg))

    def facts_once(self, *columns: str) -> DataFrame:
        """The loan facts, or at least ``columns`` of them, for a report that reads them once.

        They are read from the written table if there is one, else joined on
        the way, which only moves the columns that the report uses.
        """
        if self.has("loan_facts"):
            return self.facts()
        return loan_facts(self.tables, self.cfg, columns=columns or LOAN_FACT_COLUMNS)

    def facts_path(self) -> str:
        self.facts()
        return _WRITTEN[self._key("loan_facts")]
