"""Late-return model jobs: split, fits, scores, ROC, thresholds and comparisons.

The four one-predictor models of the study are ``Model 1`` (book pages),
``Model 2`` (education), ``Model 3`` (occupation) and ``Model 4`` (home area).
Each is fitted on the training rows where its predictor is present and
scored on the test rows.  A score depends on one predictor's value only, so
evaluation counts the test rows per value in one scan and scores those counts;
ROC curves, thresholds and confusion counts all come from that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.config import StudyConfig
from lendlens.operators import backtest, history_model
from lendlens.operators import evaluation as ev
from lendlens.operators.joins import broadcast_if_small
from lendlens.operators.logit import fit_logit_1d, fit_logit_glm, level_rates, predictor_counts, sigmoid
from lendlens.operators.sampling import stratified_split
from lendlens.plans.study import LoanStudy

LABEL = "late_return"
MODELS = (
    ("Model 1", "book_pages", "score_pages"),
    ("Model 2", "customer_education", "score_education"),
    ("Model 3", "customer_occupation", "score_occupation"),
    ("Model 4", "portland_postal_code", "score_home"),
)
PREDICTORS = tuple(predictor for _, predictor, _ in MODELS)
SCORE_KEY = ("book_id", "customer_id", "library_id", "date_checkout", "date_returned", "late_return")
#: What the models read of a loan.
MODEL_COLUMNS = (*SCORE_KEY, *PREDICTORS)
METRIC_COLUMNS = (
    "model", "accuracy", "sensitivity", "specificity", "precision", "recall", "f1",
    "best_threshold", "tp", "fp", "fn", "tn",
)


class ModelStudy:
    """The split and fitted models of one study at one test fraction."""

    def __init__(self, study: LoanStudy, test_fraction: float | None = None):
        self.study = study
        self.cfg = study.cfg
        self.test_fraction = self.cfg.test_fraction if test_fraction is None else test_fraction
        self._fit = None

    @property
    def spark(self) -> SparkSession:
        return self.study.spark

    def split(self) -> DataFrame:
        """Loan facts with ``is_test`` (written once)."""
        return self.study.written("train_test_split", self.marked, self.test_fraction)

    def marked(self, *columns: str) -> DataFrame:
        """The written loan facts, or at least ``columns`` of them, with ``is_test``."""
        return stratified_split(self.study.facts(*columns), LABEL, self.cfg.split_seed, self.test_fraction)

    def rows(self) -> DataFrame:
        """What the models read of the split loans, written once unless the whole split is."""
        if self.study.has("train_test_split", self.test_fraction):
            return self.split()
        return self.study.written("model_rows", self.marked_rows, self.test_fraction)

    def marked_rows(self) -> DataFrame:
        """What the models read of the loans, with ``is_test``."""
        return self.marked(*MODEL_COLUMNS).select(*MODEL_COLUMNS, "is_test")

    def counts(self, is_test: bool) -> DataFrame:
        """How many (``times``) training or test loans have each outcome and combination of predictors, written once.

        Fits and evaluations only need these few rows, so loans aren't written again with their part of the split.
        """
        def build():
            whole = self.study.has("train_test_split", self.test_fraction) or self.study.has("model_rows", self.test_fraction)
            rows = self.rows() if whole else self.marked_rows()
            return rows.groupBy("is_test", LABEL, *PREDICTORS).agg(F.count(F.lit(1)).alias("times"))
        return self.study.written("model_counts", build, self.test_fraction).where(F.col("is_test") == is_test)

    def train(self) -> DataFrame:
        return self.rows().where(~F.col("is_test"))

    def test(self) -> DataFrame:
        return self.rows().where(F.col("is_test"))

    def pages_fit(self) -> DataFrame:
        """Intercept, slope, rows used and convergence of the pages model."""
        return fit_logit_1d(predictor_counts(self.counts(is_test=False), "book_pages", LABEL, times="times"))

    def pages_coefficients(self) -> tuple[float | None, float | None]:
        if self._fit is None:
            r = self.pages_fit().collect()
            self._fit = (r[0]["intercept"], r[0]["slope"]) if r else (None, None)
        return self._fit

    def pages_score(self, pages: str = "book_pages"):
        b0, b1 = self.pages_coefficients()
        if b0 is None:
            return F.lit(None).cast("double")
        return sigmoid(F.lit(b0) + F.lit(b1) * F.col(pages))

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """``rows``, which hold the four predictors, with the four model scores."""
        train = self.counts(is_test=False)
        out = rows.withColumn("score_pages", self.pages_score())
        for _, col, score in MODELS[1:]:
            rates = level_rates(train, col, LABEL, "times").select(col, F.col("fitted_probability").alias(score))
            out = out.join(broadcast_if_small(rates), col, "left")
        return out

    def late_scores(self) -> DataFrame:
        """Every test row with the four model scores."""
        rows = self.test().select(*SCORE_KEY, *PREDICTORS)
        return self.with_scores(rows).select(*SCORE_KEY, *[s for _, _, s in MODELS])

    def score_counts(self) -> DataFrame:
        """Late and on-time test rows per model and score (written once)."""
        def build():
            values = ev.outcomes(self.counts(is_test=True), PREDICTORS, times="times")
            pairs = ", ".join(f"'{m}', {s}" for m, _, s in MODELS)
            long = self.with_scores(values).selectExpr(f"stack({len(MODELS)}, {pairs}) AS (model, score)", "pos", "neg")
            return summed(long)
        return self.study.written("score_counts", build, self.test_fraction)

    def evaluation(self, convention: str = "study") -> dict[str, DataFrame]:
        return evaluate(self.score_counts(), ["model"], convention)


def summed(counts: DataFrame) -> DataFrame:
    """``counts`` added up per model and score."""
    return counts.groupBy("model", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def evaluate(counts: DataFrame, by: list[str], convention: str = "study") -> dict[str, DataFrame]:
    """ROC curve, AUC, best thresholds, confusion counts and metrics from late and on-time rows per score.

    Rows without a score only tell that their model exists.
    """
    scored = counts.where(F.col("score").isNotNull())
    roc = ev.roc_curve(scored, by)
    best = ev.best_thresholds(roc, by)
    conf = ev.confusion(scored, best, by)
    models = counts.select(*by).distinct()
    best = models.join(best, by, "left")
    conf = models.join(conf, by, "left").select(
        *by, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")]
    )
    table = ev.metrics(conf, convention).join(best.select(*by, "best_threshold"), by, "left")
    return {"roc": roc, "auc": models.join(ev.auc(roc, by), by, "left"), "best": best, "confusion": conf, "metrics": table}


def _models(spark: SparkSession, tables_dir: str, test_fraction: float | None = None) -> ModelStudy:
    return ModelStudy(LoanStudy(spark, tables_dir), test_fraction)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan facts with ``is_test``: 80% of each late-return class, by seeded key, is test."""
    return _models(spark, tables_dir).split()


def pages_logit_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book-pages logistic model fitted on the training rows."""
    return _models(spark, tables_dir).pages_fit().select("intercept", "slope", "rows_used", "converged")


def education_logit_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The education model's fitted probability per level: the level's training late share."""
    return level_rates(_models(spark, tables_dir).train(), "customer_education", LABEL)


def late_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test loan scored by the four one-predictor models."""
    m = _models(spark, tables_dir)
    return m.study.written("late_scores", m.late_scores, m.test_fraction)


def roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _models(spark, tables_dir).evaluation()
    return e["roc"].select("model", "threshold", "direction", "sensitivity", "specificity")


def model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).evaluation()["auc"]


def best_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).evaluation()["best"]


def confusion_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).evaluation()["confusion"]


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four models compared on the test rows with the study's metric labels."""
    return _models(spark, tables_dir).evaluation("study")["metrics"].select(*METRIC_COLUMNS)


def model_comparison_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four models trained on 80% of each class and compared with textbook metrics."""
    return _models(spark, tables_dir, test_fraction=0.2).evaluation("standard")["metrics"].select(*METRIC_COLUMNS)


def segment_models(m: ModelStudy, segment: str, convention: str = "study") -> DataFrame:
    """Per level of ``segment`` in the training rows: a pages model fitted and evaluated on that level."""
    train = m.counts(is_test=False).where(F.col(segment).isNotNull())
    fits = fit_logit_1d(predictor_counts(train, "book_pages", LABEL, [segment], "times"), [segment])
    model_name = F.concat(F.lit("Model "), F.col(segment)).alias("model")
    test = ev.outcomes(m.counts(is_test=True), [segment, "book_pages"], times="times")
    test = test.join(broadcast_if_small(fits.select(segment, "intercept", "slope")), segment, "inner")
    score = sigmoid(F.col("intercept") + F.col("slope") * F.col("book_pages")).alias("score")
    scored = summed(test.select(model_name, score, "pos", "neg"))
    names = train.select(model_name).distinct()
    result = evaluate(scored, ["model"], convention)["metrics"]
    return names.join(result, "model", "left").select(
        "model", "accuracy", "sensitivity", "specificity", "precision", "recall", "f1", "best_threshold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
    )


def education_segment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_models(_models(spark, tables_dir), "customer_education")


def occupation_segment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_models(_models(spark, tables_dir), "customer_occupation")


def home_area_segment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages model fitted and evaluated separately for holders inside and outside the home area."""
    return segment_models(_models(spark, tables_dir), "portland_postal_code")


def combined_predictor_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One logistic model on pages, education, occupation and home area together."""
    train = _models(spark, tables_dir).train()
    return fit_logit_glm(
        train, LABEL, ["book_pages"], ["customer_education", "customer_occupation"], ["portland_postal_code"]
    )


def score_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid loan scored by the pages model and flagged at its best threshold; written."""
    m = _models(spark, tables_dir)
    best = m.evaluation()["best"].where(F.col("model") == "Model 1").collect()
    threshold = best[0]["best_threshold"] if best else None

    def build():
        facts = m.study.facts(*MODEL_COLUMNS)
        score = m.pages_score()
        out = facts.select(
            "book_id", "customer_id", "library_id", "date_checkout", "date_returned", "book_pages",
            score.alias("score"),
        )
        flag = F.col("score") > F.lit(threshold) if threshold is not None else F.lit(None).cast("boolean")
        return out.withColumn("predicted_late", flag)

    return m.study.written("score_loans", build, m.test_fraction)


def late_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how well the pages model predicts when fitted only on outcomes known by then."""
    study = LoanStudy(spark, tables_dir)
    return backtest.late_model_backtest(study.facts(), study.cfg)


def late_model_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better late returns are predicted when earlier returns are known, not only the page count."""
    return history_model.late_model_with_history(_models(spark, tables_dir).marked(*SCORE_KEY, "book_pages"))
