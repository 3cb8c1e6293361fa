"""The whole late-return study as one resumable job.

Every output is written as its own table under the study folder, each write
going into a fresh attempt folder whose success marker tells a completed
table from an interrupted one.  A restarted study reads the completed tables
as they are and writes only the missing ones, so no table is ever rewritten
or removed.  Later outputs read the written loan facts, split and scores
instead of recomputing them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendlens.config import StudyConfig
from lendlens.operators import facts as facts_ops
from lendlens.operators import profiling, rates
from lendlens.plans import models as model_jobs
from lendlens.plans.study import LoanStudy, inputs_signature, settings
from lendlens.workspace import completed_attempt, list_dirs, new_token, stable_dir, table_done

STUDY_OUTPUTS: tuple[str, ...] = (
    "loan_facts", "loan_quarantine", "pages_summary", "pages_boxplot_stats", "pages_boxplot_outliers",
    "late_by_pages", "top_late_titles", "late_by_occupation_pages", "late_by_education_pages",
    "home_area_summary", "late_by_education_area_pages", "late_by_category", "late_by_area_pages",
    "late_by_education_occupation", "late_by_postal_pair", "model_comparison", "education_segment_models",
)


def current_output(spark: SparkSession, out_dir: str, name: str) -> str | None:
    """Where a refreshed study keeps the current version of an output: the newest complete one."""
    base = f"{out_dir}/{name}"
    done = (f"{base}/{version}" for version in reversed(list_dirs(spark, base)))
    return next((path for path in done if table_done(spark, path)), None)


def _refreshed(spark: SparkSession, out_dir: str, name: str, build: Callable[[], DataFrame], inputs: str) -> str:
    """The current version of an output if it was built from ``inputs``, else a new version.

    A version's folder is named by its number and its inputs, and counts only
    once it is complete.  So a stop halfway leaves the old version current, and
    no version can be taken for one of other inputs.
    """
    current = current_output(spark, out_dir, name)
    if current is None or not current.endswith(f"-{inputs}"):
        numbers = [int(version.split("-")[0]) for version in list_dirs(spark, f"{out_dir}/{name}")]
        current = f"{out_dir}/{name}/{max(numbers, default=0) + 1:08d}-{inputs}"
        build().write.mode("errorifexists").option("compression", "zstd").parquet(current)
    return current


def _written(spark: SparkSession, out_dir: str, name: str, build: Callable[[], DataFrame], inputs: str | None = None) -> str:
    if inputs is not None:
        return _refreshed(spark, out_dir, name, build, inputs)
    base = f"{out_dir}/{name}"
    done = completed_attempt(spark, base)
    if done is None:
        done = f"{base}/{new_token()}"
        build().write.mode("errorifexists").option("compression", "zstd").parquet(done)
    return done


def run_study(
    spark: SparkSession, tables_dir: str, out_dir: str, cfg: StudyConfig | None = None, inputs: str | None = None
) -> DataFrame:
    """Write every study output under ``out_dir`` and count their rows.

    Completed outputs are kept; if ``inputs`` names what they must come from,
    only those built from it.
    """
    cfg = cfg or StudyConfig()

    def ensure(name: str, build: Callable[[], DataFrame]) -> str:
        return _written(spark, out_dir, name, build, inputs)

    study = LoanStudy(spark, tables_dir, cfg)
    paths: dict[str, str] = {}

    paths["loan_facts"] = ensure("loan_facts", lambda: facts_ops.loan_facts(study.tables, cfg))
    study.adopt("loan_facts", paths["loan_facts"])
    facts = spark.read.parquet(paths["loan_facts"])
    paths["loan_quarantine"] = ensure(
        "loan_quarantine",
        lambda: facts_ops.loan_quarantine(study.raw("checkouts"), study.tables, cfg),
    )

    m = model_jobs.ModelStudy(study)
    # The split only repeats what the models read; everything else stands in the loan facts.
    study.adopt("model_rows", ensure("model_rows", m.marked_rows), m.test_fraction)
    scores_path = ensure("late_scores", m.late_scores)
    study.adopt("late_scores", scores_path, m.test_fraction)

    builders: dict[str, Callable[[], DataFrame]] = {
        "pages_summary": lambda: profiling.pages_summary(facts),
        "pages_boxplot_stats": lambda: profiling.pages_boxplot_stats(facts),
        "pages_boxplot_outliers": lambda: profiling.pages_boxplot_outliers(facts),
        "late_by_pages": lambda: rates.late_by_pages(facts),
        "top_late_titles": lambda: rates.top_late_titles(facts, cfg),
        "late_by_occupation_pages": lambda: rates.late_by_occupation_pages(facts),
        "late_by_education_pages": lambda: rates.late_by_education_pages(facts),
        "home_area_summary": lambda: rates.home_area_summary(facts),
        "late_by_education_area_pages": lambda: rates.late_by_education_area_pages(facts, cfg),
        "late_by_category": lambda: rates.late_by_category(facts, cfg),
        "late_by_area_pages": lambda: rates.late_by_area_pages(facts),
        "late_by_education_occupation": lambda: rates.late_by_education_occupation(facts),
        "late_by_postal_pair": lambda: rates.late_by_postal_pair(facts),
        "model_comparison": lambda: m.evaluation("study")["metrics"].select(*model_jobs.METRIC_COLUMNS),
        "education_segment_models": lambda: model_jobs.segment_models(m, "customer_education"),
    }
    for name, build in builders.items():
        paths[name] = ensure(name, build)

    counts = [(name, spark.read.parquet(paths[name]).count()) for name in STUDY_OUTPUTS]
    return spark.createDataFrame(counts, "output string, rows bigint")


def late_return_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole study from the four exports; a rerun on the same inputs resumes it.

    The study folder is named by the files of the exports and the settings, so
    changed exports start a new study.  The folder also keeps the date that
    dates are checked against: a study resumed on a later day goes on with the
    date it began with.
    """
    return resumable_study(spark, tables_dir, StudyConfig())


def resumable_study(spark: SparkSession, tables_dir: str, cfg: StudyConfig) -> DataFrame:
    """``late_return_study`` with given settings; ``as_of`` counts only where the study begins."""
    same = [setting for setting in settings(cfg) if setting[0] != "as_of"]
    out_dir = stable_dir(spark, "late_return_study", repr(inputs_signature(spark, tables_dir)), repr(same))
    begun = _written(spark, out_dir, "as_of", lambda: spark.createDataFrame([(cfg.as_of,)], "as_of date"))
    return run_study(spark, tables_dir, out_dir, cfg.with_(as_of=spark.read.parquet(begun).first()[0]))


def refresh_study(spark: SparkSession, tables_dir: str, out_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Bring the study's outputs at ``out_dir`` up to date with the exports in ``tables_dir``.

    ``out_dir`` stays the same over all runs.  Outputs built from these very
    exports and settings are kept; each other one gets a new version, which
    becomes the current one as soon as it is complete.  Readers find it with
    ``current_output``.  Earlier versions stay until their owner removes them.
    Unchanged exports also keep the date that dates were checked against.
    """
    cfg = cfg or StudyConfig()
    same = [setting for setting in settings(cfg) if setting[0] != "as_of"]
    inputs = hashlib.sha256(repr((inputs_signature(spark, tables_dir), same)).encode()).hexdigest()[:32]
    begun = _refreshed(spark, out_dir, "as_of", lambda: spark.createDataFrame([(cfg.as_of,)], "as_of date"), inputs)
    return run_study(spark, tables_dir, out_dir, cfg.with_(as_of=spark.read.parquet(begun).first()[0]), inputs)
