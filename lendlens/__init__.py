"""lendlens: late-return analytics for public-library lending data on Apache Spark.

The package turns four raw lending exports (branches, book catalogue, card
holders and checkouts) into one validated loan table, reports late-return
rates along many dimensions, and fits and evaluates logistic models of late
returns.  Every step is a Spark DataFrame plan, so the same code runs on a
laptop in local mode and on a large cluster.

Layout:

* ``functions``  Column -> Column cleaning and parsing rules.
* ``sources``    reading, checking and normalizing the raw exports.
* ``operators``  DataFrame -> DataFrame building blocks (dimensions, loan
                 facts, grouped rates, quantiles, split, models, ROC).
* ``plans``      ready-made jobs of the form ``job(spark, tables_dir)``.
* ``streaming``  Structured Streaming versions of the loan-facts jobs.
"""

from lendlens.config import StudyConfig

__all__ = ["StudyConfig"]
