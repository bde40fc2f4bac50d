"""Fits on all earlier years, compared with fits on each training set by itself."""

import numpy as np
import pytest

from inputs import data_dir
from cyclescope.operators.models import fit_logit_arrays
from cyclescope.plans.study import MODELS, backtest_years, walk_forward_backtest
from cyclescope.plans.panel import labelled_panel


def year_by_year(rows):
    """The same from arrays, one model and year after the other."""
    years, out = sorted({r["year"] for r in rows}), {}
    for name, features in MODELS.items():
        x = np.array([[r[f] for f in features] for r in rows], float)
        y = np.array([r["recession"] for r in rows], float)
        t = np.array([r["year"] for r in rows])
        for year in years[1:]:
            train, test = t < year, t == year
            fit = fit_logit_arrays(x[train], y[train], penalty=1.0, max_iter=100)
            right = brier = None
            if fit.converged:
                # At the optimum the penalised gradient is zero, whichever way it was reached.
                p = 1 / (1 + np.exp(-(fit.coef[0] + x[train] @ fit.coef[1:])))
                assert abs(x[train].T @ (p - y[train]) + fit.coef[1:]).max() < 1e-4 * np.abs(x).max()
                p = 1 / (1 + np.exp(-(fit.coef[0] + x[test] @ fit.coef[1:])))
                right, brier = int(((p > 0.5) == (y[test] == 1)).sum()), ((p - y[test]) ** 2).mean()
            out[name, year] = (int(train.sum()), int(y[train].sum()), int(test.sum()), int(y[test].sum()), right, brier)
    return out


def compare(got, expected):
    got = {(r.model, r.year): tuple(r)[2:] for r in got.collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key][:5] == values[:5], key
        assert got[key][5] == (None if values[5] is None else pytest.approx(values[5], rel=1e-6)), key


def test_every_year_is_judged_by_earlier_ones(spark):
    panel = labelled_panel(spark, data_dir("sf0.1")).toPandas()
    panel["year"] = panel.quarter.str[:4].astype(int)
    expected = year_by_year(panel.to_dict("records"))
    assert any(v[4] is not None for v in expected.values())
    compare(walk_forward_backtest(spark, data_dir("sf0.1")), expected)


def test_later_years_change_nothing_and_one_class_gives_no_score(spark):
    draw = np.random.default_rng(4)
    rows = [dict(zip(MODELS["all"], map(float, draw.normal(size=4))), year=2000 + i // 50, recession=int(i >= 90 and draw.random() < 0.4))
            for i in range(300)]
    schema = ", ".join(f"{f} double" for f in MODELS["all"]) + ", year int, recession int"
    make = lambda some: spark.createDataFrame([tuple(r.values()) for r in some], schema)
    whole, early = backtest_years(make(rows + rows[:3])), backtest_years(make([r for r in rows if r["year"] < 2004] + rows[:3]))
    expected = year_by_year(rows + rows[:3])
    assert expected["all", 2001][4:] == (None, None)
    compare(whole, expected)
    compare(early, {key: value for key, value in expected.items() if key[1] < 2004})
    assert backtest_years(make([])).collect() == []
