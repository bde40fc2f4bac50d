"""The recession study: logistic models of the labelled panel, a stratified
train-test split, penalised fits, held-out scores, accuracy, ROC and AUC.

Three predictor sets are compared: market (index, sentiment, oil), spread
(the yield spread alone) and all four. The unpenalised fit on every labelled
row gives inference and AIC; the penalised fit on the training rows gives the
held-out metrics. The two fits differ on purpose.

The labelled panel is staged once per study (a reliable checkpoint), so every
Newton pass and every metric reads the same rows without recomputing them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.operators.expanding import coefficient_table, fit_expanding
from cyclescope.operators.metrics import (
    accuracy,
    model_names,
    roc_auc as auc_table,
    roc_auc_binned as binned_auc_table,
    roc_points,
)
from cyclescope.operators.models import (
    INTERCEPT,
    Z_95,
    LogitFit,
    LogitSpec,
    chi2_sf,
    fit_logit_arrays,
    fit_logits,
    normal_two_sided_p,
    probability,
)
from cyclescope.operators.ordering import ordered_positions
from cyclescope.plans.panel import LABELLED_PANEL_CTE, labelled_panel
from cyclescope.sources.store import default_target, input_fingerprint, stage

LABEL = "recession"
# The three predictor sets compared by the study, by name.
MODELS = {
    "market": ("avg_sp500_close", "avg_consumer_sentiment", "avg_oil"),
    "spread": ("avg_yield_spread",),
    "all": ("avg_sp500_close", "avg_consumer_sentiment", "avg_oil", "avg_yield_spread"),
}
TEST_SIZE = 0.3
SPLIT_SEED = 42
# Inverse penalty strength of the penalised fits.
RIDGE_C = 1.0
# Lags, in quarter rows, of the spread in the lead-lag model.
SPREAD_LAGS = range(0, 5)


def model_specs() -> list[LogitSpec]:
    return [LogitSpec(name, feats) for name, feats in MODELS.items()]


# --- split ------------------------------------------------------------------------


def class_quotas(counts: dict[int, int], test_size: float = TEST_SIZE) -> dict[int, int]:
    """Test rows per class: n_test = ceil(test_size * n); training rows shared by
    class size, rounded down, the rest going to the largest fractional parts."""
    n = sum(counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(Fraction(str(test_size)) * n)
    n_train = n - n_test
    train = {c: (m * n_train) // n for c, m in counts.items()}
    frac = {c: (m * n_train) % n for c, m in counts.items()}
    left = n_train - sum(train.values())
    for c in sorted(counts, key=lambda c: (-frac[c], c))[:left]:
        train[c] += 1
    return {c: counts[c] - train[c] for c in counts}


def split_panel(panel: DataFrame, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('train' or 'test'): per class, the rows with the smallest
    MD5 digests of 'seed|area_id|quarter' are test, up to the class quota."""
    counts = {int(r[LABEL]): int(r["n"]) for r in panel.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_size)
    digest = F.md5(F.concat(F.lit(f"{seed}|"), F.col("area_id"), F.lit("|"), F.col("quarter")))
    ranked = ordered_positions(panel.withColumn("_digest", digest), ["_digest"], keys=[LABEL],
                               out="_rank")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(LABEL) == c, F.lit(q)).otherwise(quota)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_digest", "_rank")


# --- the study --------------------------------------------------------------------


@dataclass
class Study:
    """Staged inputs and fits shared by every study output."""

    spark: SparkSession
    panel: DataFrame
    split: DataFrame
    full_fits: dict[str, LogitFit]
    ridge_fits: dict[str, LogitFit]

    @property
    def models(self) -> DataFrame:
        return model_names(self.spark, list(MODELS))

    def test_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")

    def scores(self) -> DataFrame:
        """Held-out probability and predicted class per penalised model and test row."""
        test = self.test_rows()
        parts = []
        for name, feats in MODELS.items():
            fit = self.ridge_fits[name]
            p = probability(fit.coef if fit.converged else None, feats)
            parts.append(test.select(
                F.lit(name).alias("model"), "area_id", "quarter", F.col(LABEL).alias(LABEL),
                p.alias("probability"),
            ))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.withColumn(
            "predicted", F.when(F.col("probability").isNotNull(),
                                (F.col("probability") > 0.5).cast("int"))
        )

    def scored(self) -> DataFrame:
        return self.scores().select(
            "model", F.col("probability").alias("score"), F.col(LABEL).alias("label"),
            "predicted",
        )


# Studies already built in this session, by input fingerprint (see build_study).
_STUDIES: dict[tuple, Study] = {}
STUDY_INPUTS = ("index_quotes", "yield_curves", "observations", "series_catalog", "recession_flags")


def build_study(spark: SparkSession, data_dir: str, ridge: bool = True) -> Study:
    """Stage the labelled panel, fit the unpenalised models, split, fit the penalised ones.

    A study is reused by later queries of the same session while its input
    files are unchanged (same paths, sizes and modification times), so the
    outputs of one study all describe the same fits.
    """
    key = (spark.sparkContext.applicationId, input_fingerprint(spark, data_dir, STUDY_INPUTS))
    found = _STUDIES.get(key)
    if found is not None and (found.ridge_fits or not ridge):
        return found
    study = _build_study(spark, data_dir, ridge)
    _STUDIES.clear()
    _STUDIES[key] = study
    return study


def _build_study(spark: SparkSession, data_dir: str, ridge: bool) -> Study:
    panel = stage(labelled_panel(spark, data_dir))
    if not ridge:
        return Study(spark, panel, panel, fit_logits(panel, model_specs(), LABEL), {})
    split = stage(split_panel(panel))
    # Unpenalised fits on every row and penalised fits on the training rows run
    # together: each Newton pass is one aggregation for all six models.
    train = F.col("split") == "train"
    ridge_specs = [
        LogitSpec(f"ridge:{s.name}", s.features, train, penalty=1.0 / RIDGE_C, max_iter=100)
        for s in model_specs()
    ]
    fits = fit_logits(split, model_specs() + ridge_specs, LABEL)
    full = {s.name: fits[s.name] for s in model_specs()}
    ridge_fits = {s.name: fits[f"ridge:{s.name}"] for s in model_specs()}
    for name, fit in ridge_fits.items():
        fit.name = name
    return Study(spark, panel, split, full, ridge_fits)


def staged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled panel, from this session's study if there is one."""
    key = (spark.sparkContext.applicationId, input_fingerprint(spark, data_dir, STUDY_INPUTS))
    return _STUDIES[key].panel if key in _STUDIES else stage(labelled_panel(spark, data_dir))


# --- outputs ----------------------------------------------------------------------


def _inference_rows(fit: LogitFit) -> list[tuple]:
    rows = []
    se = fit.std_errors()
    for i, term in enumerate(fit.terms):
        if fit.converged and se is not None:
            b, s = float(fit.coef[i]), float(se[i])
            z = b / s
            rows.append((fit.name, term, b, s, z, normal_two_sided_p(z), b - Z_95 * s,
                         b + Z_95 * s, True))
        else:
            rows.append((fit.name, term, None, None, None, None, None, None, False))
    return rows


INFERENCE_SCHEMA = (
    "model string, term string, estimate double, std_error double, z double, "
    "p_value double, ci_low double, ci_high double, converged boolean"
)


def logit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logit of the label on each predictor set, with coefficient inference."""
    study = build_study(spark, data_dir)
    rows = [r for fit in study.full_fits.values() for r in _inference_rows(fit)]
    return spark.createDataFrame(rows, INFERENCE_SCHEMA)


def _fit_statistics(fit: LogitFit) -> tuple:
    k, n = fit.k, fit.n
    ll, ll0 = fit.log_likelihood, fit.null_log_likelihood
    if fit.converged and ll is not None and ll0 is not None:
        r2 = 1.0 - ll / ll0
        llr_p = chi2_sf(2.0 * (ll - ll0), k - 1)
        aic = 2.0 * k - 2.0 * ll
        return (fit.name, n, k - 1, n - k, ll, ll0, r2, llr_p, aic, True)
    return (fit.name, n, k - 1, n - k, None, None, None, None, None, False)


FIT_STATS_SCHEMA = (
    "model string, n bigint, df_model int, df_resid bigint, log_likelihood double, "
    "null_log_likelihood double, pseudo_r2 double, llr_p_value double, aic double, "
    "converged boolean"
)


def logit_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods, pseudo R-squared, likelihood-ratio p-value and AIC per model."""
    study = build_study(spark, data_dir)
    return spark.createDataFrame([_fit_statistics(f) for f in study.full_fits.values()],
                                 FIT_STATS_SCHEMA)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 split of the labelled panel that keeps class shares: the split
    the held-out evaluation of the study uses."""
    return build_study(spark, data_dir).split.select("area_id", "quarter", LABEL, "split")


def ridge_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised (C = 1) logit coefficients per model, fitted on the training rows."""
    study = build_study(spark, data_dir)
    rows = []
    for name, fit in study.ridge_fits.items():
        for i, term in enumerate(fit.terms):
            rows.append((name, term, float(fit.coef[i]) if fit.converged else None))
    return spark.createDataFrame(rows, "model string, term string, coefficient double")


def recession_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probability and predicted class from each penalised model."""
    return build_study(spark, data_dir).scores().select(
        "model", "area_id", "quarter", LABEL, "probability", "predicted"
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out rows each penalised model classes correctly."""
    study = build_study(spark, data_dir)
    return accuracy(study.scored(), study.models)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every penalised model on the held-out rows."""
    study = build_study(spark, data_dir)
    return roc_points(study.scored(), study.models)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under each penalised model's held-out ROC curve."""
    study = build_study(spark, data_dir)
    return auc_table(study.scored(), study.models)


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve from scores grouped into ``bins`` bins per model."""
    study = build_study(spark, data_dir)
    return binned_auc_table(study.scored(), study.models, bins=bins)


def recession_model_comparison(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Job: per predictor set, AIC of the unpenalised fit, held-out accuracy and AUC.

    The ROC points of all models are kept as one table in ``target``.
    """
    target = target or default_target(spark, "roc_points", data_dir)
    study = build_study(spark, data_dir)
    scored = stage(study.scored())
    stats = spark.createDataFrame(
        [
            (name, len(MODELS[name]), s[8], s[9])
            for name, s in ((f.name, _fit_statistics(f)) for f in study.full_fits.values())
        ],
        "model string, predictors int, aic double, converged boolean",
    )
    roc_points(scored, study.models).write.mode("overwrite").parquet(target)
    acc = accuracy(scored, study.models).select("model", "accuracy")
    auc = auc_table(scored, study.models)
    return stats.join(acc, "model", "left").join(auc, "model", "left").select(
        "model", "predictors", "aic", "converged", "accuracy", "auc"
    )


# --- per-area and lagged fits ------------------------------------------------------

PER_AREA_SCHEMA = (
    "area_id string, term string, n bigint, estimate double, std_error double, "
    "z double, p_value double, converged boolean"
)


def _fit_area(pdf: pd.DataFrame) -> pd.DataFrame:
    area = pdf["area_id"].iloc[0]
    fit = fit_logit_arrays(
        pdf["avg_yield_spread"].to_numpy(dtype=float),
        pdf[LABEL].to_numpy(dtype=float),
        name=area,
        terms=[INTERCEPT, "avg_yield_spread"],
    )
    se = fit.std_errors()
    rows = []
    for i, term in enumerate(fit.terms):
        if fit.converged:
            b, s = float(fit.coef[i]), float(se[i])
            rows.append((area, term, fit.n, b, s, b / s, normal_two_sided_p(b / s), True))
        else:
            rows.append((area, term, fit.n, np.nan, np.nan, np.nan, np.nan, False))
    return pd.DataFrame(rows, columns=["area_id", "term", "n", "estimate", "std_error", "z",
                                       "p_value", "converged"])


def per_area_logit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spread-only logit fitted separately for every area, in parallel.

    Each area's rows are its labelled quarters (a calendar-bounded group), so
    the per-area Newton solve runs inside one task per group of areas.
    """
    panel = labelled_panel(spark, data_dir).select("area_id", "avg_yield_spread", LABEL)
    fitted = panel.groupBy("area_id").applyInPandas(_fit_area, PER_AREA_SCHEMA)
    # NaN from the pandas side means "no estimate"; report it as null.
    return fitted.select(
        "area_id", "term", "n",
        *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("estimate", "std_error", "z", "p_value")],
        "converged",
    )


def lagged_spread_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread-only logit with the spread taken 0 to 4 quarter rows earlier, per lag.

    All lags are fitted together: the rows are stacked once with a lag column
    and every Newton pass sums all five models in one job.
    """
    panel = stage(labelled_panel(spark, data_dir).select("area_id", "quarter",
                                                          "avg_yield_spread", LABEL))
    w = Window.partitionBy("area_id").orderBy("quarter")
    lagged = panel.select(
        LABEL, *[F.lag("avg_yield_spread", lag).over(w).alias(f"x{lag}") for lag in SPREAD_LAGS]
    )
    staged = stage(lagged)
    specs = [LogitSpec(str(lag), (f"x{lag}",)) for lag in SPREAD_LAGS]
    fits = fit_logits(staged, specs, LABEL)
    rows = []
    for lag in SPREAD_LAGS:
        fit = fits[str(lag)]
        if fit.converged:
            b, s = float(fit.coef[1]), float(fit.std_errors()[1])
            rows.append((lag, fit.n, b, s, normal_two_sided_p(b / s),
                         4.0 - 2.0 * fit.log_likelihood, True))
        else:
            rows.append((lag, fit.n, None, None, None, None, False))
    return spark.createDataFrame(
        rows,
        "lag int, n bigint, estimate double, std_error double, p_value double, aic double, "
        "converged boolean",
    )


def spread_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a falling spread lead recessions: the label regressed on the change of the
    yield spread over the previous quarter row, taken one and two rows earlier.

    Per area in quarter order, change = spread(row - lag) - spread(row - lag - 1);
    rows without both earlier rows are left out for that lag. All lags are fitted
    together, one aggregation per Newton pass.
    """
    panel = stage(labelled_panel(spark, data_dir).select(
        "area_id", "quarter", "avg_yield_spread", LABEL))
    w = Window.partitionBy("area_id").orderBy("quarter")
    lags = (1, 2)
    changes = panel.select(LABEL, *[
        (F.lag("avg_yield_spread", lag).over(w) - F.lag("avg_yield_spread", lag + 1).over(w))
        .alias(f"d{lag}") for lag in lags
    ])
    fits = fit_logits(stage(changes), [LogitSpec(str(lag), (f"d{lag}",)) for lag in lags], LABEL)
    rows = []
    for lag in lags:
        fit = fits[str(lag)]
        if fit.converged:
            b, se = float(fit.coef[1]), float(fit.std_errors()[1])
            rows.append((lag, fit.n, b, se, normal_two_sided_p(b / se),
                         4.0 - 2.0 * fit.log_likelihood, True))
        else:
            rows.append((lag, fit.n, None, None, None, None, False))
    return spark.createDataFrame(
        rows,
        "lag int, n bigint, estimate double, std_error double, p_value double, aic double, "
        "converged boolean",
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per penalised model and year, how well the model fitted on all earlier years classed the year's quarters.

    Unlike the random split, no score here uses figures from after the year that it judges.
    """
    return backtest_years(staged_panel(spark, data_dir).withColumn("year", F.substring("quarter", 1, 4).cast("int")))


def backtest_years(panel: DataFrame) -> DataFrame:
    """``walk_forward_backtest`` of rows that have their ``year``."""
    features = MODELS["all"]
    fits = fit_expanding(panel, MODELS, LABEL, "year", penalty=1.0 / RIDGE_C)
    weights = coefficient_table(panel.sparkSession, fits, features)
    score = F.col("intercept")
    for f in features:
        score = score + F.col(f"w_{f}") * F.col(f)
    p = 1 / (1 + F.exp(-score))
    # One row per model and year: as many as the calendar has, whatever the panel's size.
    tested = panel.join(F.broadcast(weights), F.col("year") == F.col("period")).withColumn("p", p)
    right = (F.col("p") > 0.5) == (F.col(LABEL) == 1)
    return tested.groupBy("model", "year", "train_rows", "train_positives").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col(LABEL) == 1).alias("test_positives"),
        F.sum(right.cast("bigint")).alias("correct"), F.avg((F.col("p") - F.col(LABEL)) ** 2).alias("brier"))


# --- reference SQL (DuckDB) over the raw tables -----------------------------------

STRATIFIED_SPLIT_SQL = f"""WITH {LABELLED_PANEL_CTE},
counts AS (SELECT recession, count(*) AS m FROM labelled_panel GROUP BY recession),
tot AS (SELECT sum(m)::BIGINT AS n, (sum(m) - ceil(sum(m) * 3 / 10))::BIGINT AS n_train FROM counts),
base AS (
  SELECT c.recession, c.m, (c.m * t.n_train) // t.n AS tr, (c.m * t.n_train) % t.n AS frac, t.n_train
  FROM counts c CROSS JOIN tot t
),
extra AS (
  SELECT *, row_number() OVER (ORDER BY frac DESC, recession) AS pr, n_train - sum(tr) OVER () AS leftover
  FROM base
),
quota AS (SELECT recession, m - (tr + CASE WHEN pr <= leftover THEN 1 ELSE 0 END) AS n_test FROM extra),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY recession ORDER BY md5('42|' || area_id || '|' || quarter)) - 1 AS rk
  FROM labelled_panel p
)
SELECT area_id, quarter, r.recession, CASE WHEN rk < q.n_test THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quota q USING (recession)"""
