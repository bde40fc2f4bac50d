"""Registered study, profile and web queries checked against brute-force recomputation.

The labelled panel is small (one row per area and quarter), so it is collected
here and every number is recomputed with NumPy from the same rows.
"""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from inputs import DATA_ROOT
from cyclescope.operators.models import fit_logit_arrays
from cyclescope.plans import reports, study, web
from cyclescope.plans.panel import labelled_panel
from cyclescope.sources.html import table_rows

DATA = os.path.join(DATA_ROOT, "sf0.1")


@pytest.fixture(scope="module")
def split(spark):
    return study.stratified_split(spark, DATA).toPandas()


@pytest.fixture(scope="module")
def panel(spark):
    return labelled_panel(spark, DATA).toPandas()


def _design(pdf, feats):
    return pdf[list(feats)].to_numpy(float), pdf["recession"].to_numpy(float)


def test_inference_and_statistics(spark, panel):
    inference = {(r.model, r.term): r for r in study.logit_inference(spark, DATA).collect()}
    stats = {r.model: r for r in study.logit_fit_statistics(spark, DATA).collect()}
    for name, feats in study.MODELS.items():
        x, y = _design(panel, feats)
        fit = fit_logit_arrays(x, y)
        assert fit.converged and stats[name].converged
        for i, term in enumerate(["intercept", *feats]):
            row = inference[(name, term)]
            assert row.estimate == pytest.approx(fit.coef[i], rel=1e-6, abs=1e-12)
            assert row.std_error == pytest.approx(fit.std_errors()[i], rel=1e-6)
        p = y.mean()
        ll0 = len(y) * (p * math.log(p) + (1 - p) * math.log(1 - p))
        assert stats[name].n == len(y)
        assert stats[name].null_log_likelihood == pytest.approx(ll0, rel=1e-9)
        assert stats[name].aic == pytest.approx(2 * fit.k - 2 * fit.log_likelihood, rel=1e-9)


def test_split_keeps_class_shares(split):
    n = len(split)
    test = split[split["split"] == "test"]
    assert len(test) == math.ceil(0.3 * n - 1e-9)
    for label, group in split.groupby("recession"):
        share = (group["split"] == "test").mean()
        assert abs(share - 0.3) < 0.05


def test_penalised_fits_scores_and_metrics(spark, split):
    coefs = {}
    for r in study.ridge_logit_fit(spark, DATA).collect():
        coefs.setdefault(r.model, []).append(r.coefficient)
    scores = study.recession_probability_scores(spark, DATA).toPandas()
    accuracy = {r.model: r.accuracy for r in study.holdout_accuracy(spark, DATA).collect()}
    auc = {r.model: r.auc for r in study.roc_auc(spark, DATA).collect()}
    binned = {r.model: r.auc for r in study.roc_auc_binned(spark, DATA).collect()}
    points = study.roc_curve_points(spark, DATA).toPandas()
    train, test = split[split["split"] == "train"], split[split["split"] == "test"]
    # Measures are one per (area, quarter); the split keeps every copy of a row.
    measures = labelled_panel(spark, DATA).toPandas().drop_duplicates()
    train_rows = train.merge(measures, on=["area_id", "quarter", "recession"])
    for name, feats in study.MODELS.items():
        x, y = _design(train_rows, feats)
        fit = fit_logit_arrays(x, y, penalty=1.0, max_iter=100)
        assert np.allclose(coefs[name], fit.coef, rtol=1e-6, atol=1e-9)
        mine = scores[scores["model"] == name]
        assert len(mine) == len(test)
        p, t = mine["probability"].to_numpy(), mine["recession"].to_numpy()
        assert accuracy[name] == pytest.approx(np.mean((p > 0.5).astype(int) == t))
        pos, neg = p[t == 1], p[t == 0]
        brute = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
        assert auc[name] == pytest.approx(brute, abs=1e-12)
        assert abs(binned[name] - brute) < 0.01
        curve = points[points["model"] == name].sort_values("point")
        assert curve["point"].tolist() == list(range(len(curve)))
        fpr, tpr = curve["fpr"].to_numpy(), curve["tpr"].to_numpy()
        assert np.sum(np.diff(fpr) * (tpr[1:] + tpr[:-1]) / 2) == pytest.approx(brute, abs=1e-12)


def test_per_area_and_lagged_fits(spark, panel):
    per_area = {(r.area_id, r.term): r for r in study.per_area_logit_inference(spark, DATA).collect()}
    for area, rows in panel.groupby("area_id"):
        fit = fit_logit_arrays(rows["avg_yield_spread"].to_numpy(float), rows["recession"].to_numpy(float))
        got = per_area[(area, "avg_yield_spread")]
        assert got.n == len(rows) and got.converged == fit.converged
        if fit.converged:
            assert got.estimate == pytest.approx(fit.coef[1], rel=1e-6)
    lagged = {r.lag: r for r in study.lagged_spread_model(spark, DATA).collect()}
    ordered = panel.sort_values(["area_id", "quarter"], kind="stable")
    for lag in range(5):
        x = ordered.groupby("area_id")["avg_yield_spread"].shift(lag).to_numpy()
        keep = ~np.isnan(x)
        fit = fit_logit_arrays(x[keep], ordered["recession"].to_numpy(float)[keep])
        assert lagged[lag].n == keep.sum()
        assert lagged[lag].aic == pytest.approx(4 - 2 * fit.log_likelihood, rel=1e-9)


def test_table_profile_counts(spark):
    got = {(r.table_name, r.column_name): r for r in reports.table_profile(spark, DATA).collect()}
    for name in ("roster", "housing_sheets", "yield_curves"):
        table = pq.read_table(os.path.join(DATA, f"{name}.parquet"))
        for i, column in enumerate(table.column_names):
            row = got[(name, column)]
            assert row.ordinal == i + 1 and row.rows == table.num_rows
            assert row.non_null == table.num_rows - table.column(column).null_count


def test_web_queries_round_trip(spark):
    pages = pq.read_table(os.path.join(DATA, "html_pages.parquet")).to_pylist()
    expected = sorted((p["page_id"], i, tuple(h), tuple(c))
                      for p in pages for i, h, c in table_rows(p["html"]))
    got = sorted((r.page_id, r.row_idx, tuple(r.headers), tuple(r.cells))
                 for r in web.html_table_rows(spark, DATA).collect())
    assert got == expected
    extracted = web.html_series_extract(spark, DATA).count()
    rejected = web.html_series_rejects(spark, DATA).count()
    valid = sum(1 for _, _, _, c in expected if len(c) >= 2 and c[0] != "")
    assert extracted + rejected == valid
